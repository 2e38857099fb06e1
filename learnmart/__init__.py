"""learnmart: Spark jobs for learning-portal activity marts and workforce skills inference.

The package is organised by what a data team touches:

* ``sources``   - declared schemas and readers for the raw and stored tables (Parquet, CSV, JDBC).
* ``functions`` - column expressions shared by many jobs (text parsing, code labels, exact ratios).
* ``operators`` - DataFrame-in, DataFrame-out building blocks (cleaning, reports, per-pair metrics,
  ranking, merges, set division, constraint checks).
* ``plans``     - whole jobs composed from operators (marts, refresh policies, skills inference,
  learned models) and the snapshot publisher that writes them all-or-nothing.
* ``streaming`` - Structured Streaming versions of the ingest and mart-maintenance jobs.
* ``jobs``      - one callable per named query, ``fn(spark, tables_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
