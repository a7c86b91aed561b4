"""Incremental ingestion of export files as they arrive."""

from cohortlens.streaming.deliveries import take_in_deliveries
from cohortlens.streaming.ingest import ingest_new_exports

__all__ = ["ingest_new_exports", "take_in_deliveries"]
