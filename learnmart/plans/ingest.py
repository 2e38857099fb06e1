"""Ingest and cleaning jobs that write tables.

* ``ingest_user_logs_job`` - raw export (CSV or Parquet) -> raw log table, unchanged.
* ``archive_exports_job`` - raw rows -> archive of deliveries by day.
* ``ingest_departments_job`` - dictionary with key checks -> dimension table.
* ``clean_user_logs_job`` - raw log table -> clean table + quarantine table, with counts.
* ``latest_log_export_job`` - clean table -> one row per student, course and week.

Each output is published as a snapshot (``plans.publish``) or written to a new folder with
``errorifexists``, so a failed run never leaves a partial table where a reader looks.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnmart.operators import cleaning
from learnmart.operators.constraints import ConstraintViolation
from learnmart.session import cut_lineage

log = logging.getLogger(__name__)


def validate_departments(depts: DataFrame) -> DataFrame:
    """Return the dictionary unchanged after proving ids unique and non-NULL, names non-NULL.

    Raises ``ConstraintViolation`` otherwise, before anything is published.
    """
    stats = (depts.groupBy("id").agg(F.count(F.lit(1)).alias("n"),
                                     F.count_if(F.col("name").isNull()).alias("null_names"))
             .agg(F.count_if(F.col("id").isNull()).alias("null_ids"),
                  F.count_if(F.col("n") > 1).alias("dup_ids"),
                  F.sum("null_names").alias("null_names"))
             .first())
    problems = {k: stats[k] for k in ("null_ids", "dup_ids", "null_names") if stats[k]}
    if problems:
        raise ConstraintViolation(f"departments: {problems}")
    return depts.select("id", "name")


def ingest_user_logs_job(raw: DataFrame, out_path: str) -> int:
    """Write the raw export as the raw log table (all columns, so every field is checked).

    Returns the loaded row count, read back from the written files.
    """
    raw.write.mode("errorifexists").parquet(out_path)
    loaded = raw.sparkSession.read.parquet(out_path).count()
    log.info("loaded %d log rows", loaded)
    return loaded


def archive_exports_job(raw: DataFrame, path: str) -> None:
    """Append deliveries to an archive of the raw log with one folder per day (``export_day``).

    Jobs that need the newest deliveries alone then read only their folders. Rows are spread within a
    day, as one delivery may hold most of them.
    """
    (raw.withColumn("export_day", F.col("exported_at").cast("date"))
     .repartitionByRange("export_day", "userid", "courseid", "num_week")
     .write.mode("append").partitionBy("export_day").parquet(path))


def ingest_departments_job(depts: DataFrame, out_path: str) -> int:
    """Validate and write the department dictionary; returns its row count."""
    checked = validate_departments(depts)
    checked.write.mode("errorifexists").parquet(out_path)
    return depts.sparkSession.read.parquet(out_path).count()


def clean_user_logs_job(spark: SparkSession, raw: DataFrame, clean_path: str,
                        quarantine_path: str) -> dict:
    """Write the clean log table and the quarantine table with each row's reason.

    The raw rows are parsed once and stored; both outputs come from there. The counts are read back
    from what was written, so ``loaded == clean + quarantined`` checks the split.
    """
    parsed = cut_lineage(cleaning.parsed_log_rows(raw), "parsed-logs")
    clean, quarantined = cleaning.split_parsed_rows(parsed)
    clean.write.mode("errorifexists").parquet(clean_path)
    quarantined.write.mode("errorifexists").parquet(quarantine_path)
    counts = {"loaded": parsed.count(),
              "clean": spark.read.parquet(clean_path).count(),
              "quarantined": spark.read.parquet(quarantine_path).count()}
    if counts["loaded"] != counts["clean"] + counts["quarantined"]:
        raise RuntimeError(f"cleaning lost rows: {counts}")
    log.info("log rows: %s", counts)
    return counts


def latest_log_export_job(clean: DataFrame, out_path: str) -> int:
    """Write the deduplicated log table (latest export per student, course and week)."""
    cleaning.latest_log_export(clean).write.mode("errorifexists").parquet(out_path)
    return clean.sparkSession.read.parquet(out_path).count()
