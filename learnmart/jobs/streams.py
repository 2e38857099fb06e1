"""Streaming queries, run to completion over the export feed derived from ``user_logs``.

Each call stages the log table as a feed folder in the shared checkpoint folder (sorted by
export time), runs the stream until the feed is consumed, and returns the table the stream
maintained.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from learnmart.jobs.oracle import with_clean
from learnmart.session import scratch_path
from learnmart.sources.tables import read_table
from learnmart.streaming import exports

FILES_PER_BATCH = 8


def _feed(spark: SparkSession, tables_dir: str, purpose: str) -> tuple[str, DataFrame]:
    root = scratch_path(spark, purpose)
    landing = os.path.join(root, "feed")
    exports.stage_exports(read_table(spark, tables_dir, "user_logs"), landing)
    return root, exports.read_feed(spark, landing, FILES_PER_BATCH)


def export_replay_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored logs as a feed in export order; returns its manifest, a row per day."""
    return exports.replay_feed(read_table(spark, tables_dir, "user_logs"), scratch_path(spark, "replay"))


def stream_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean log rows as ingested by the stream, each input row exactly once."""
    root, feed = _feed(spark, tables_dir, "ingest")
    q = exports.start_log_ingest(feed, os.path.join(root, "out"), os.path.join(root, "checkpoint"))
    q.awaitTermination()
    return (exports.read_appended(spark, os.path.join(root, "out", "clean"))
            .select("userid", "courseid", "num_week", "s_all", "grade", "depart_id", "exported_at"))


def stream_course_week_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course and week totals after the whole feed, late rows included."""
    root, feed = _feed(spark, tables_dir, "course-week")
    out = os.path.join(root, "out")
    q = exports.start_course_week_totals(feed, out, os.path.join(root, "checkpoint"))
    q.awaitTermination()
    return exports.latest_per_key(spark.read.parquet(out), ["courseid", "num_week"]).select(
        "courseid", "num_week", "log_rows", "total_events")


def stream_student_mart_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored student mart after upserting every export batch."""
    root, feed = _feed(spark, tables_dir, "mart-upsert")
    out = os.path.join(root, "out")
    q = exports.start_student_mart_upserts(feed, out, os.path.join(root, "checkpoint"))
    q.awaitTermination()
    prior = read_table(spark, tables_dir, "prior_student_mart")
    return exports.student_mart_with_upserts(prior, spark.read.parquet(out)).select(
        "student_id", "course_id", "department_id", "semester", "course_year", "final_grade", "last_update")


# DuckDB SQL: once the feed is consumed, the streams equal their batch counterparts.

EXPORT_REPLAY_FEED_SQL = (
    "SELECT CAST(exported_at AS DATE) AS export_day, count(*) AS log_rows, min(exported_at) AS first_exported_at, "
    "max(exported_at) AS last_exported_at FROM user_logs GROUP BY 1")

STREAM_LOG_INGEST_SQL = with_clean(
    "SELECT userid, courseid, num_week, s_all, grade, depart_id, exported_at FROM clean_logs")

STREAM_COURSE_WEEK_TOTALS_SQL = with_clean(
    "SELECT courseid, num_week, count(*) AS log_rows, CAST(sum(s_all) AS BIGINT) AS total_events "
    "FROM clean_logs WHERE courseid IS NOT NULL AND num_week IS NOT NULL GROUP BY courseid, num_week")
