"""Streams survive restarts without losing or repeating rows, and end equal to the batch jobs."""

import os

from pyspark.sql import functions as F

from learnmart.operators import cleaning, reports
from learnmart.plans import marts
from learnmart.sources.tables import read_table
from learnmart.streaming import exports


def _split_feed(spark, raw, root):
    """Stage the feed in two deliveries: the first half of the export files, then the rest."""
    full = os.path.join(root, "staged")
    exports.stage_exports(raw, full, files=8)
    files = sorted(f for f in os.listdir(full) if f.endswith(".parquet"))
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    return full, files, landing


def _deliver(full, files, landing):
    for f in files:
        os.link(os.path.join(full, f), os.path.join(landing, f))


def test_ingest_and_totals_survive_restart(spark, sf_dir, tmp_path):
    raw = read_table(spark, sf_dir, "user_logs")
    full, files, landing = _split_feed(spark, raw, str(tmp_path))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    tot, tck = str(tmp_path / "tot"), str(tmp_path / "tck")
    half = len(files) // 2
    _deliver(full, files[:half], landing)
    exports.start_log_ingest(exports.read_feed(spark, landing, 2), out, ck).awaitTermination()
    exports.start_course_week_totals(exports.read_feed(spark, landing, 2), tot, tck).awaitTermination()
    _deliver(full, files[half:], landing)
    # Restart from the recorded progress, twice: the second run finds nothing new.
    for _ in range(2):
        exports.start_log_ingest(exports.read_feed(spark, landing, 2), out, ck).awaitTermination()
        exports.start_course_week_totals(exports.read_feed(spark, landing, 2), tot, tck).awaitTermination()
    got = exports.read_appended(spark, os.path.join(out, "clean"))
    want = cleaning.clean_user_logs(raw)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    q = exports.read_appended(spark, os.path.join(out, "quarantine"))
    assert q.count() + got.count() == raw.count()
    cols = ["courseid", "num_week", "log_rows", "total_events"]
    t = exports.latest_per_key(spark.read.parquet(tot), ["courseid", "num_week"]).select(*cols)
    e = reports.course_week_engagement(want).select(*cols)
    assert t.exceptAll(e).count() == 0 and e.exceptAll(t).count() == 0


def test_mart_upserts_end_equal_to_nightly_refresh(spark, sf_dir, tmp_path):
    raw = read_table(spark, sf_dir, "user_logs")
    full, files, landing = _split_feed(spark, raw, str(tmp_path))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _deliver(full, files[:3], landing)
    exports.start_student_mart_upserts(exports.read_feed(spark, landing, 1), out, ck).awaitTermination()
    _deliver(full, files[3:], landing)
    exports.start_student_mart_upserts(exports.read_feed(spark, landing, 1), out, ck).awaitTermination()
    prior = read_table(spark, sf_dir, "prior_student_mart")
    got = exports.student_mart_with_upserts(prior, spark.read.parquet(out))
    want = marts.refresh_student_mart(prior, cleaning.clean_user_logs(raw), marts.default_run_ts(raw))
    cols = ["student_id", "course_id", "department_id", "semester", "course_year", "final_grade"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0


def test_a_stream_reads_the_feed_in_export_order(spark, sf_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(exports, "ROWS_PER_FILE", 500)
    raw = read_table(spark, sf_dir, "user_logs")
    manifest = exports.replay_feed(raw, str(tmp_path)).collect()
    feed = str(tmp_path / "feed")
    files = {f: os.stat(os.path.join(feed, f)).st_mtime_ns for f in os.listdir(feed)}
    assert len([f for f in files if f.endswith(".parquet")]) == 1 + raw.count() // 500
    seen = []

    def note(batch, _):
        seen.append(batch.agg(F.min("exported_at"), F.max("exported_at"), F.count("*")).first())

    exports._start(exports.read_feed(spark, feed, 1), note, str(tmp_path / "ck"), True).awaitTermination()
    assert len(seen) > 5 and all(a[1] <= b[0] for a, b in zip(seen, seen[1:]))
    assert sum(s[2] for s in seen) == raw.count() == sum(r.log_rows for r in manifest)
    assert exports.replay_feed(raw, str(tmp_path)).collect() == manifest  # a second run changes nothing
    assert files == {f: os.stat(os.path.join(feed, f)).st_mtime_ns for f in os.listdir(feed)}
    back = spark.read.schema(raw.schema).parquet(feed)
    assert back.exceptAll(raw).isEmpty() and raw.exceptAll(back).isEmpty()
