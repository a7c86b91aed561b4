"""cohortlens: programme-outcome evaluation as Spark DataFrame jobs.

The library turns messy behavioural-health programme exports (client
profiles, discharge episodes, item-level questionnaires, outcome forms,
satisfaction surveys and grant master files) into clean tables, scores
standard instruments, pairs each client's first and follow-up
assessments, and reports indicators, suppressed tables, statistical
tests and data-quality audits.

Layout:

* ``functions``  - ``Column`` expressions (text, dates, IDs, codebooks).
* ``sources``    - readers and writers (Parquet tables, CSV exports, rosters).
* ``operators``  - reusable ``DataFrame -> DataFrame`` building blocks
  (de-duplication, pairing, tabulation, suppression, statistics, sampling).
* ``plans``      - the named jobs, each a function of ``(spark, data_dir)``.
* ``streaming``  - incremental ingestion of newly arrived exports.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
