"""Streaming jobs over the weekly export feed.

The feed is a folder of Parquet files, one or more per export delivery, read with the declared
raw schema. Every job keeps its progress in a checkpoint folder and writes each micro-batch to
a folder named after the batch id with overwrite semantics, so a batch that is re-run after a
crash or restart replaces its own output instead of adding to it: each input row lands exactly
once. A handler that reads its batch twice persists it for the duration of the batch, so the
parse or the stateful step runs once per batch.

* ``start_log_ingest`` - cleans each row once; clean rows and quarantined rows are appended.
* ``start_course_week_totals`` - running per course and week totals kept in Spark's state
  store; each batch writes the groups it changed (late rows update their own week).
* ``start_student_mart_upserts`` - running per pair maxima in the state store; each batch
  upserts the pairs it touched whose highest grade is valid.

Tables written as per-batch change sets are read back with ``latest_per_key``: the newest
version of each key wins (a merge-on-read table), so no batch rewrites the whole table.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from learnmart.operators import cleaning
from learnmart.operators.cleaning import VALID_GRADES
from learnmart.sources.schemas import RAW_USER_LOGS

BATCH_COLUMN = "batch_id"
ROWS_PER_FILE = 1_000_000  # some tens of megabytes
MILLISECONDS_APART = 10


def stage_exports(raw: DataFrame, landing: str, files: int | None = None) -> None:
    """Write the raw export as a feed folder that a stream reads in export order.

    There is one file for every ``ROWS_PER_FILE`` rows unless ``files`` says otherwise; a delivery of any
    size is spread over several. Streams take files by modification time, which parallel tasks leave in
    no order, so the times are set afterwards, in the order of the exports. The folder appears under its
    name once it is complete. This takes a file system with settable times and whole-folder renames.
    """
    files = files or 1 + raw.count() // ROWS_PER_FILE
    staging = f"{landing.rstrip('/')}-{uuid.uuid4().hex[:8]}.unfinished"
    (raw.repartitionByRange(files, "exported_at", "userid", "courseid", "num_week").sortWithinPartitions("exported_at")
     .write.mode("errorifexists").parquet(staging))
    system, path = _file_system(raw.sparkSession, staging)
    parts = {int(f.getPath().getName().split("-")[1]): f.getPath() for f in system.listStatus(path)
             if f.getPath().getName().startswith("part-")}
    start = int(time.time() * 1000) - MILLISECONDS_APART * len(parts)
    for place, number in enumerate(sorted(parts)):
        system.setTimes(parts[number], start + MILLISECONDS_APART * place, -1)
    if not system.rename(path, _file_system(raw.sparkSession, landing)[1]):
        raise FileExistsError(f"cannot move the feed to {landing}")


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for a path, and the path in its terms."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def replay_feed(raw: DataFrame, root: str) -> DataFrame:
    """The stored logs as a feed under ``<root>/feed``, and its manifest, which is returned.

    The manifest has a row per day with deliveries: ``export_day``, ``log_rows`` and the earliest and
    latest ``exported_at``. What an earlier run finished is left as it is.
    """
    spark, feed, manifest = raw.sparkSession, os.path.join(root, "feed"), os.path.join(root, "manifest")
    finished = lambda path: (lambda system, where: system.exists(where))(*_file_system(spark, path))
    if not finished(feed):
        stage_exports(raw, feed)
    if not finished(os.path.join(manifest, "_SUCCESS")):
        (spark.read.schema(RAW_USER_LOGS).parquet(feed).groupBy(F.col("exported_at").cast("date").alias("export_day"))
         .agg(F.count(F.lit(1)).alias("log_rows"), F.min("exported_at").alias("first_exported_at"),
              F.max("exported_at").alias("last_exported_at"))
         .write.mode("overwrite").parquet(manifest))
    return spark.read.parquet(manifest)


def read_feed(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The export feed as a stream with the declared raw schema (no inference)."""
    reader = spark.readStream.schema(RAW_USER_LOGS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(path, f"{BATCH_COLUMN}={batch_id}"))


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool,
           output_mode: str = "append") -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_log_ingest(feed: DataFrame, out: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Clean every arriving row once: ``<out>/clean`` and ``<out>/quarantine`` per batch."""
    annotated = cleaning.annotate_parse(feed)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _write_batch(cleaning._clean_projection(batch.where(F.col("bad_column").isNull())),
                         os.path.join(out, "clean"), batch_id)
            _write_batch(batch.where(F.col("bad_column").isNotNull())
                         .select("userid", "courseid", "num_week", "exported_at", "bad_column", "bad_value"),
                         os.path.join(out, "quarantine"), batch_id)
        finally:
            batch.unpersist()

    return _start(annotated, handle, checkpoint, available_now)


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """All rows appended by the batches of a stream, without the batch column."""
    return spark.read.parquet(path).drop(BATCH_COLUMN)


def start_course_week_totals(feed: DataFrame, out: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Running rows and events per course and week; each batch writes its changed groups."""
    clean = cleaning.clean_user_logs(feed).where(
        F.col("courseid").isNotNull() & F.col("num_week").isNotNull())
    totals = (clean.groupBy("courseid", "num_week")
              .agg(F.count(F.lit(1)).alias("log_rows"), F.sum("s_all").alias("total_events")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out, batch_id)

    return _start(totals, handle, checkpoint, available_now, output_mode="update")


def latest_per_key(changes: DataFrame, keys: list[str], order_col: str = BATCH_COLUMN) -> DataFrame:
    """Merge-on-read: for each key, the row written by the newest batch."""
    values = [c for c in changes.columns if c not in keys and c != order_col]
    return (changes.groupBy(*keys)
            .agg(F.max(F.struct(order_col, *values)).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values]))


def start_student_mart_upserts(feed: DataFrame, out: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Keep the highest-grade student mart current.

    The state store holds each pair's running maxima over graded rows; a batch emits only the
    pairs it touched. Each is written with a ``valid`` flag: a valid highest grade upserts the
    pair, an invalid one (a grade above 5 arrived) withdraws any earlier streamed value so the
    stored row applies again. Rows are stamped with the latest export time of the batch, which
    is deterministic, so a re-run batch writes the same rows.
    """
    graded = cleaning.clean_user_logs(feed).where(
        F.col("userid").isNotNull() & F.col("courseid").isNotNull() & F.col("grade").isNotNull())
    maxima = (graded.groupBy("userid", "courseid")
              .agg(F.max("depart_id").alias("department_id"), F.max("num_sem").alias("semester"),
                   F.max("kurs").alias("course_year"), F.max("grade").alias("final_grade"),
                   F.max("exported_at").alias("_seen")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _upsert_batch(batch, batch_id)
        finally:
            batch.unpersist()

    def _upsert_batch(batch: DataFrame, batch_id: int) -> None:
        stamp = batch.agg(F.max("_seen")).first()[0]
        if stamp is None:
            return
        rows = batch.select(F.col("userid").alias("student_id"), F.col("courseid").alias("course_id"),
                            "department_id", "semester", "course_year", "final_grade",
                            F.lit(stamp.isoformat(sep=" ")).cast("timestamp_ntz").alias("last_update"),
                            F.col("final_grade").isin(list(VALID_GRADES)).alias("valid"))
        _write_batch(rows, out, batch_id)

    return _start(maxima, handle, checkpoint, available_now, output_mode="update")


def student_mart_with_upserts(prior: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored mart with the streamed changes applied: per key the newest change wins; a
    valid change replaces the stored row, a withdrawn one leaves the stored row (if any)."""
    keys = ["student_id", "course_id"]
    latest = latest_per_key(changes, keys)
    upserts = latest.where(F.col("valid")).drop("valid")
    return prior.join(upserts.select(*keys), keys, "left_anti").unionByName(upserts)
