"""The student mart's change history and its upkeep from new exports, on deliveries made up for the test."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from learnmart.operators.cleaning import clean_user_logs
from learnmart.plans import history, marts, runs
from learnmart.plans.ingest import archive_exports_job
from tests.builders import log_rows

DAY = datetime.datetime(2026, 3, 2, 3, 0)


def day(n, hour=3):
    return DAY.replace(hour=hour) + datetime.timedelta(days=n)


# (delivered on day, userid, grade, department)
DELIVERIES = [
    (0, 1, 3, 1), (0, 1, 3, 1), (1, 1, 2, 1), (2, 1, 4, 1), (3, 1, 4, 2),   # repeats and lower grades change nothing
    (0, 2, 5, 1), (2, 2, 6, 1), (3, 2, 5, 9),                               # above 5: the last row ends for good
    (0, 3, 1, 1), (2, 3, 2, 1),                                             # below 2 until the third day
    (1, 4, None, 1), (3, 5, 4, None)]


@pytest.fixture(scope="module")
def raw(spark):
    parts = [log_rows(spark, [(user, 6, 1, grade, depart)], exported_at=day(n)) for n, user, grade, depart in DELIVERIES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def test_versions_and_periods(raw):
    got = sorted((r.student_id, r.valid_from, r.valid_to, r.department_id, r.final_grade)
                 for r in history.student_mart_history(clean_user_logs(raw)).collect())
    assert got == [(1, day(0), day(2), 1, 3), (1, day(2), day(3), 1, 4), (1, day(3), None, 2, 4), (2, day(0), day(2), 1, 5),
                   (3, day(2), None, 1, 2), (5, day(3), None, None, 4)]


def test_rows_that_still_hold_are_the_student_mart(spark, sf_dir):
    clean = clean_user_logs(spark.read.parquet(f"{sf_dir}/user_logs.parquet"))
    columns = [c for c in marts.STUDENT_MART_COLUMNS if c != "last_update"]
    now = history.student_mart_history(clean).where("valid_to IS NULL").select(columns)
    mart = marts.student_mart(clean, DAY).select(columns)
    assert now.count() == mart.count() and now.exceptAll(mart).isEmpty()


@pytest.mark.parametrize("delivered,night", [
    (day(0, 2), day(0, 2)), (day(0, 3), day(1, 2)), (day(0, 0), day(0, 2)), (day(0, 2) + datetime.timedelta(microseconds=1), day(1, 2))])
def test_night_that_first_sees_a_delivery(spark, delivered, night):
    row = spark.createDataFrame([(delivered,)], "at timestamp_ntz").select(history.night_of(F.col("at"))).first()
    assert row[0] == night


def rows(df):
    return sorted(df.collect(), key=str)


def test_nightly_merges_equal_one_catching_up(spark, raw, tmp_path):
    archive_exports_job(raw, str(tmp_path / "exports"))
    exports = spark.read.parquet(str(tmp_path / "exports"))
    nightly, late = str(tmp_path / "nightly"), str(tmp_path / "late")
    for n in range(1, 6):
        runs.incremental_student_mart_job(spark, exports, nightly, day(n, 2))
    runs.incremental_student_mart_job(spark, exports, late, day(5, 2))
    got = rows(runs.incremental_student_mart(spark, nightly))
    assert got == rows(runs.incremental_student_mart(spark, late))
    assert {r.student_id: (r.final_grade, r.last_update) for r in got} == {
        1: (4, day(4, 2)), 2: (5, day(1, 2)), 3: (2, day(3, 2)), 5: (4, day(4, 2))}


def test_a_merged_night_is_neither_read_nor_published_again(spark, raw, tmp_path):
    archive_exports_job(raw.where(F.col("exported_at") < F.lit(day(2))), str(tmp_path / "old"))
    archive_exports_job(raw.where(F.col("exported_at") >= F.lit(day(2))), str(tmp_path / "new"))
    archive_exports_job(raw, str(tmp_path / "all"))
    split, whole = str(tmp_path / "split"), str(tmp_path / "whole")
    versions = lambda: len(os.listdir(f"{runs.student_mart_state_table(spark, split).root}/versions"))
    runs.incremental_student_mart_job(spark, spark.read.parquet(str(tmp_path / "old")), split, day(2, 2))
    before = versions()
    runs.incremental_student_mart_job(spark, spark.read.parquet(str(tmp_path / "old")), split, day(2, 23))
    assert versions() == before
    # The second archive lacks the merged days, and the result is still whole.
    runs.incremental_student_mart_job(spark, spark.read.parquet(str(tmp_path / "new")), split, day(5, 2))
    runs.incremental_student_mart_job(spark, spark.read.parquet(str(tmp_path / "all")), whole, day(5, 2))
    assert rows(runs.incremental_student_mart(spark, split)) == rows(runs.incremental_student_mart(spark, whole))


def test_student_summary_weighs_courses_the_same(spark):
    first = log_rows(spark, [(1, 6, 5, 2, 1), (1, 7, 5, 3, 1), (1, 8, None, None, 1), (2, 6, None, None, 1)], course=1)
    second = log_rows(spark, [(1, 6, 7, 2, 1), (1, 6, 7, 2, 1), (1, 7, 1, 6, None), (3, 6, 1, 2, 1)], course=2)
    third = log_rows(spark, [(1, 6, 0, 2, 1)], course=3)
    got = {r.student_id: tuple(r)[1:] for r in marts.student_summary_mart(
        clean_user_logs(first.unionByName(second).unionByName(third))).collect()}
    assert got == {1: (3, 2, 1, 2.5, 25), 2: (1, 0, 0, None, None), 3: (1, 1, 1, 2.0, 1)}
