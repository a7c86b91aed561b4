"""Reference SQL kept beside the jobs.

Each ``<job>.sql`` file in this package states, in DuckDB SQL over the
raw tables (one view per table name), what the job of the same name
returns.  The tests run both and compare them row by row.
"""

from __future__ import annotations

from importlib import resources


def load_reference_sql() -> dict[str, str]:
    """Map of job name to its reference SQL text."""
    out: dict[str, str] = {}
    for entry in resources.files("cohortlens.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))


ORACLE_SQL: dict[str, str] = load_reference_sql()
