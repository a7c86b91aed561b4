"""Readers and writers."""

from cohortlens.sources.tables import read_table

__all__ = ["read_table"]
