"""Student marts: the nightly highest-grade mart and the 19-column performance mart.

Both are keyed on (student_id, course_id) and built from one aggregate of the clean logs per
pair (``operators.metrics.pair_profile``), so each build reads the logs once and shuffles them
once. The performance mart then needs the global activity band, which is computed from the
histogram of ``total_events`` (``operators.ranking``) after the unranked mart has been
checkpointed, so the expensive aggregate is not recomputed for the histogram.

Three refresh policies exist and deliberately disagree:

* ``refresh_student_mart`` - upsert: recomputed pairs overwrite, the rest stay (nightly job).
* ``performance_mart`` - full rebuild, published as a new snapshot.
* ``refresh_performance_mart`` - insert new pairs, keep stored grades and timestamps, refresh
  metrics where logs exist, re-rank everything.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.operators.cleaning import VALID_GRADES
from learnmart.operators.joins import lookup_department_name
from learnmart.operators.merge import insert_missing, update_from, upsert
from learnmart.operators.metrics import (PAIR, TOTALS, avg_weekly_events_expr, consistency_expr,
                                         education_labels, pair_profile)
from learnmart.operators.ranking import with_activity_band
from learnmart.session import cut_lineage
from learnmart.sources.schemas import PERFORMANCE_MART, STUDENT_MART

MART_KEYS = ["student_id", "course_id"]
STUDENT_MART_COLUMNS = [f.name for f in STUDENT_MART.fields]
PERFORMANCE_MART_COLUMNS = [f.name for f in PERFORMANCE_MART.fields]


def default_run_ts(raw_logs: DataFrame) -> datetime.datetime:
    """The build time used when none is given: the latest export seen in the logs."""
    return raw_logs.agg(F.max("exported_at")).first()[0]


def timestamp(run_ts: datetime.datetime) -> F.Column:
    """A zone-less timestamp literal, built from text so no session or local time zone applies."""
    return F.lit(run_ts.isoformat(sep=" ")).cast("timestamp_ntz")


def highest_grade_profile(clean: DataFrame) -> DataFrame:
    """Per pair, independent maxima of department, semester, year and grade over graded rows."""
    graded = clean.where(F.col("userid").isNotNull() & F.col("courseid").isNotNull()
                         & F.col("grade").isNotNull())
    return graded.groupBy(*PAIR).agg(F.max("depart_id").alias("department_id"),
                                     F.max("num_sem").alias("semester"),
                                     F.max("kurs").alias("course_year"),
                                     F.max("grade").alias("final_grade"))


def student_mart(clean: DataFrame, run_ts) -> DataFrame:
    """Highest-grade mart: per pair the maxima over graded rows (values may come from different
    rows); pairs whose maximum grade is outside 2..5 are dropped after the maxima."""
    return (highest_grade_profile(clean)
            .where(F.col("final_grade").isin(list(VALID_GRADES)))
            .select(F.col("userid").alias("student_id"), F.col("courseid").alias("course_id"),
                    "department_id", "semester", "course_year", "final_grade",
                    timestamp(run_ts).alias("last_update")))


def refresh_student_mart(existing: DataFrame, clean: DataFrame, run_ts) -> DataFrame:
    """Nightly refresh: recompute the mart from all logs and upsert it into ``existing``.

    Recomputed keys take the new values and ``run_ts`` even if unchanged; stored keys that no
    longer qualify keep their values and old timestamp; nothing is deleted.
    """
    return upsert(existing.select(*STUDENT_MART_COLUMNS), student_mart(clean, run_ts), MART_KEYS)


def insert_missing_pairs(existing: DataFrame, clean: DataFrame, run_ts) -> DataFrame:
    """Stored rows untouched plus freshly computed rows for keys the store lacks."""
    return insert_missing(existing.select(*STUDENT_MART_COLUMNS), student_mart(clean, run_ts),
                          MART_KEYS)


def _profile_columns(p: DataFrame) -> list:
    """Metric columns of the performance mart computed from a pair profile."""
    return [*education_labels(F.col("edu")),
            *[F.col(c) for c in TOTALS],
            avg_weekly_events_expr().alias("avg_weekly_events"),
            F.col("peak_activity_week"),
            consistency_expr().alias("consistency_score")]


def unranked_performance_mart(clean: DataFrame, depts: DataFrame, run_ts) -> DataFrame:
    """Performance-mart rows before banding: one per pair with at least one graded row."""
    p = pair_profile(clean).where(F.col("latest").isNotNull())
    rows = p.select(F.col("userid").alias("student_id"), F.col("courseid").alias("course_id"),
                    F.col("latest.depart_id").alias("department_id"),
                    F.col("latest.num_sem").alias("semester"),
                    F.col("latest.kurs").alias("course_year"),
                    F.col("latest.grade").alias("final_grade"),
                    *_profile_columns(p),
                    timestamp(run_ts).alias("last_update"))
    return lookup_department_name(rows, depts)


def performance_mart(clean: DataFrame, depts: DataFrame, run_ts,
                     materialize: bool = True) -> DataFrame:
    """The 19-column performance mart, banded by the global rank of ``total_events``."""
    rows = unranked_performance_mart(clean, depts, run_ts)
    if materialize:
        rows = cut_lineage(rows)
    return with_activity_band(rows).select(*PERFORMANCE_MART_COLUMNS)


def refresh_performance_mart(existing: DataFrame, clean: DataFrame, depts: DataFrame, run_ts,
                             materialize: bool = True) -> DataFrame:
    """Re-run of the mart build on a filled mart.

    Stored rows keep department id, semester, year, grade and ``last_update``; new pairs with a
    graded row are added with their latest graded values and ``run_ts``. Department names are
    refreshed where the id is known (else the stored name stays); labels and metrics where the
    pair has log rows; the band is recomputed over all rows. One outer join on the pair key
    does the whole merge.
    """
    p = pair_profile(clean)
    src = p.select(F.col("userid").alias("student_id"), F.col("courseid").alias("course_id"),
                   F.col("latest").alias("_latest"),
                   *[col.alias(f"_new_{name}") for name, col in zip(_METRIC_NAMES, _profile_columns(p))],
                   F.lit(True).alias("_has_logs"))
    old = existing.select(*PERFORMANCE_MART_COLUMNS).withColumn("_stored", F.lit(True))
    j = old.join(src, MART_KEYS, "full_outer").where(
        F.col("_stored").isNotNull() | F.col("_latest").isNotNull())
    is_new = F.col("_stored").isNull()
    cols = {}
    for name, field in (("department_id", "depart_id"), ("semester", "num_sem"),
                        ("course_year", "kurs"), ("final_grade", "grade")):
        cols[name] = F.when(is_new, F.col(f"_latest.{field}")).otherwise(F.col(name))
    cols["last_update"] = F.when(is_new, timestamp(run_ts)).otherwise(F.col("last_update"))
    for name in _METRIC_NAMES:
        cols[name] = F.when(F.col("_has_logs").isNotNull(), F.col(f"_new_{name}")).otherwise(F.col(name))
    named = update_from(j.withColumns(cols), depts.toDF("department_id", "department_name"),
                        ["department_id"], ["department_name"])
    rows = named.select(*[c for c in PERFORMANCE_MART_COLUMNS if c != "activity_category"])
    if materialize:
        rows = cut_lineage(rows)
    return with_activity_band(rows).select(*PERFORMANCE_MART_COLUMNS)


_METRIC_NAMES = ["education_level", "education_base", *TOTALS, "avg_weekly_events",
                 "peak_activity_week", "consistency_score"]


def student_summary_mart(clean: DataFrame) -> DataFrame:
    """One row per student over all courses: courses taken, graded and failed, mean grade, events.

    Grades are the latest one of each course, if in 2..5, and each course weighs the same. The courses
    of a student come from the aggregate per pair, so nothing is read or counted twice.
    """
    grade = F.when(F.col("latest.grade").isin(list(VALID_GRADES)), F.col("latest.grade"))
    return (pair_profile(clean).groupBy(F.col("userid").alias("student_id"))
            .agg(F.count(F.lit(1)).alias("courses"), F.count(grade).alias("graded_courses"),
                 F.count_if(grade == 2).alias("failed_courses"), F.avg(grade).alias("mean_grade"),
                 F.sum("total_events").alias("total_events")))


def latest_vs_stored_grades(existing: DataFrame, latest: DataFrame) -> DataFrame:
    """Drift of final grades between a stored mart and freshly computed latest grades.

    ``latest`` has (student_id, course_id, final_grade). One row per key in only one side
    ("added" / "removed") or in both with different grades (NULL equals NULL).
    """
    old = existing.select(*MART_KEYS, F.col("final_grade").alias("old_grade"),
                          F.lit(True).alias("_old"))
    new = latest.select(*MART_KEYS, F.col("final_grade").alias("new_grade"),
                        F.lit(True).alias("_new"))
    j = old.join(new, MART_KEYS, "full_outer")
    status = (F.when(F.col("_old").isNull(), F.lit("added"))
              .when(F.col("_new").isNull(), F.lit("removed"))
              .when(~F.col("old_grade").eqNullSafe(F.col("new_grade")), F.lit("grade_changed")))
    return (j.withColumn("status", status).where(F.col("status").isNotNull())
            .select(*MART_KEYS, "status", "old_grade", "new_grade"))


def mart_drift_report(existing: DataFrame, clean: DataFrame) -> DataFrame:
    """Stored performance mart versus a rebuild, on keys and final grade.

    A rebuild's keys and grades are exactly the latest graded records, so the rebuild's
    metrics and ranking are not computed for this report.
    """
    p = pair_profile(clean).where(F.col("latest").isNotNull())
    latest = p.select(F.col("userid").alias("student_id"), F.col("courseid").alias("course_id"),
                      F.col("latest.grade").alias("final_grade"))
    return latest_vs_stored_grades(existing, latest)


def highest_vs_latest_grade(clean: DataFrame) -> DataFrame:
    """Pairs where the highest valid grade and the latest grade differ.

    Both grades come out of the same aggregate per pair.
    """
    p = pair_profile(clean).where(F.col("latest").isNotNull())
    return (p.where(F.col("max_grade").isin(list(VALID_GRADES))
                    & (F.col("max_grade") != F.col("latest.grade")))
            .select(F.col("userid").alias("student_id"), F.col("courseid").alias("course_id"),
                    F.col("max_grade").alias("highest_grade"),
                    F.col("latest.grade").alias("latest_grade")))
