"""Mart edge cases worked out by hand: latest against highest grade, duplicate weeks, NULL
counters and totals, unknown departments, and the three refresh policies."""

import decimal

import pytest
from pyspark.sql import functions as F

from learnmart.operators.cleaning import clean_user_logs
from learnmart.plans import marts, runs
from tests.builders import T0, T1, departments, log_rows

# (userid, num_week, s_all, grade, depart), all in course 1.
EDGE_ROWS = [
    (1, 1, 10, 5, 2), (1, 2, 0, 3, 1), (1, 3, 10, None, 1),
    (2, 1, 4, 4, 1), (2, 1, 4, 4, 1), (2, 2, 6, 4, 1),
    (3, 1, 0, 2, 99), (3, 2, 0, 2, 99),
    (4, 1, 50, None, 1),
    (5, 1, None, 3, 1), (5, 2, 7, 6, 1),
    (6, 1, None, 5, 2),
]
D = decimal.Decimal


@pytest.fixture(scope="module")
def clean(spark):
    return clean_user_logs(log_rows(spark, EDGE_ROWS))


def by_student(df, key="student_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_student_mart_takes_independent_maxima(spark, clean):
    m = by_student(marts.student_mart(clean, T0))
    assert set(m) == {1, 2, 3, 6}
    assert (m[1]["final_grade"], m[1]["department_id"]) == (5, 2)
    assert (m[2]["final_grade"], m[2]["department_id"]) == (4, 1)
    assert (m[3]["final_grade"], m[3]["department_id"]) == (2, 99)
    assert (m[6]["final_grade"], m[6]["department_id"]) == (5, 2)
    assert all(r["last_update"] == T0 for r in m.values())


def test_performance_mart_values(spark, clean):
    m = by_student(marts.performance_mart(clean, departments(spark), T0))
    assert set(m) == {1, 2, 3, 5, 6}
    expect = {
        1: (3, 1, "D1", 20, D("6.67"), 1, D("0.67"), "средняя"),
        2: (4, 1, "D1", 14, D("7.00"), 2, D("1.00"), "средняя"),
        3: (2, 99, None, 0, D("0.00"), 1, D("0.00"), "низкая"),
        5: (6, 1, "D1", 7, D("3.50"), 1, D("0.50"), "низкая"),
        6: (5, 2, "D2", None, None, 1, D("0.00"), "высокая"),
    }
    for sid, (grade, dep, name, total, mean, peak, cons, band) in expect.items():
        r = m[sid]
        assert (r["final_grade"], r["department_id"], r["department_name"]) == (grade, dep, name), sid
        assert (r["total_events"], r["avg_weekly_events"], r["peak_activity_week"]) == (total, mean, peak), sid
        assert (r["consistency_score"], r["activity_category"]) == (cons, band), sid


def test_fused_mart_equals_its_parts(spark, clean):
    from learnmart.operators import metrics
    fused = marts.performance_mart(clean, departments(spark), T0)
    parts = (metrics.latest_graded_record(clean)
             .join(metrics.activity_totals(clean), ["userid", "courseid"])
             .join(metrics.avg_weekly_events(clean), ["userid", "courseid"])
             .join(metrics.consistency_score(clean), ["userid", "courseid"])
             .join(metrics.peak_activity_week(clean), ["userid", "courseid"])
             .join(metrics.education_profile(clean), ["userid", "courseid"]))
    cols = ["department_id", "final_grade", "total_events", "avg_weekly_events", "consistency_score",
            "peak_activity_week", "education_level", "education_base"]
    a = fused.select(F.col("student_id").alias("userid"), F.col("course_id").alias("courseid"), *cols)
    b = parts.select("userid", "courseid", *cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def second_logs(spark):
    rows = [r for r in EDGE_ROWS if r[0] != 3] + [(2, 3, 1, 5, 1), (7, 1, 2, 4, 1)]
    return clean_user_logs(log_rows(spark, rows, exported_at=T1))


def test_refresh_policies(spark, clean, second_logs):
    depts = departments(spark)
    # Upsert (nightly job).
    m0 = marts.student_mart(clean, T0)
    m2 = by_student(marts.refresh_student_mart(m0, second_logs, T1))
    assert (m2[2]["final_grade"], m2[2]["last_update"]) == (5, T1)
    assert m2[3]["last_update"] == T0
    assert m2[7]["last_update"] == T1
    # Rebuild.
    m3 = by_student(marts.performance_mart(second_logs, depts, T1))
    assert (m3[2]["final_grade"], m3[2]["total_events"], m3[2]["last_update"]) == (5, 15, T1)
    assert 3 not in m3 and m3[7]["last_update"] == T1
    # Insert-and-update.
    p0 = marts.performance_mart(clean, depts, T0)
    m4 = by_student(marts.refresh_performance_mart(p0, second_logs, depts, T1))
    assert (m4[2]["final_grade"], m4[2]["total_events"], m4[2]["last_update"]) == (4, 15, T0)
    assert (m4[3]["total_events"], m4[3]["last_update"]) == (0, T0)
    assert m4[7]["last_update"] == T1
    assert len(m4) == 7 - 1  # students 1, 2, 3, 5, 6, 7


def test_refresh_of_empty_mart_equals_rebuild(spark, clean):
    depts = departments(spark)
    empty = spark.createDataFrame([], marts.PERFORMANCE_MART)
    a = marts.refresh_performance_mart(empty, clean, depts, T0)
    b = marts.performance_mart(clean, depts, T0)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_is_idempotent(spark, clean, second_logs):
    m0 = marts.student_mart(clean, T0)
    once = marts.refresh_student_mart(m0, second_logs, T1)
    twice = marts.refresh_student_mart(once, second_logs, T1)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_publish_jobs(spark, tmp_path):
    wh = str(tmp_path / "warehouse")
    raw0 = log_rows(spark, EDGE_ROWS)
    assert runs.rebuild_performance_mart_job(spark, raw0, departments(spark), wh, T0) == 5
    res = runs.nightly_student_mart_job(spark, raw0, wh, T0)
    assert res["rows"] == 4 and res["upserted"] == 4
    # A second run with the same timestamp publishes the same table.
    res2 = runs.nightly_student_mart_job(spark, raw0, wh, T0)
    assert res2["rows"] == 4
    assert runs.student_mart_table(spark, wh).read().count() == 4
