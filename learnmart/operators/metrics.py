"""Per student-and-course metrics of the performance mart, fused into one aggregate.

Every metric is an aggregate over the rows of one (student, course) pair, so all of them are
computed by a single ``groupBy(pair)``: one shuffle on a high-cardinality key, with map-side
partial aggregation. Row choices ("latest graded row", "busiest row") are a ``max`` over a
struct key that spells out the tie-breaks and contains the chosen values (cheaper than
``max_by``, and also partial). Distinct week counts use ``collect_set`` of week numbers, whose
size is bounded by the number of weeks in a year, not by the data size.

The individual metric functions project from ``pair_profile``; Catalyst prunes the aggregate
expressions a projection does not use, so each one only computes what it returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnmart.functions.labels import FUNDING_LABELS, LEVEL_LABELS, label_or_other
from learnmart.functions.ratios import rounded_ratio

PAIR = ["userid", "courseid"]

TOTALS = {
    "total_events": "s_all",
    "total_course_views": "s_course_viewed",
    "total_quiz_views": "s_q_attempt_viewed",
    "total_module_views": "s_a_course_module_viewed",
    "total_submissions": "s_a_submission_status_viewed",
}


def _week_latest_key(*then: str) -> Column:
    """Ordering key: a NULL week counts as later than any week, then the week, then ``then``
    columns descending with NULL last (struct ordering puts NULL fields lowest)."""
    return F.struct(F.col("num_week").isNull().alias("week_missing"), F.col("num_week"),
                    *[F.col(c) for c in then])


def latest_graded_expr() -> Column:
    """Struct with department, semester, year and grade of the latest graded row.

    The chosen values are part of the ordering key, so the choice is a plain ``max`` of the key
    (cheaper than ``max_by``); ties on the whole key are identical rows.
    """
    return F.max(F.when(F.col("grade").isNotNull(),
                        _week_latest_key("grade", "depart_id", "num_sem", "kurs")))


def education_expr() -> Column:
    """Struct with the level and funding codes of the latest row (ties: codes descending)."""
    return F.max(_week_latest_key("leveled", "name_osno"))


def peak_key_expr() -> Column:
    """Key of the single row with the largest ``s_all`` (NULL above every number); ties go to
    the earliest week, a NULL week last. ``peak_week`` turns it back into the week."""
    return F.max(F.struct(F.col("s_all").isNull().alias("s_all_missing"), F.col("s_all"),
                          F.col("num_week").isNotNull().alias("week_present"),
                          (-F.col("num_week").cast("long")).alias("neg_week")))


def peak_week(key: Column) -> Column:
    """The week held in a ``peak_key_expr`` key (NULL when the busiest row has no week)."""
    return (-key["neg_week"]).cast("int")


def pair_profile(rows: DataFrame) -> DataFrame:
    """All per-pair aggregates in one pass over the clean log rows.

    Columns: the pair, ``latest`` (struct or NULL when never graded), ``edu`` (struct), the five
    totals, ``weeks`` and ``active_weeks`` (distinct non-NULL weeks, all and with ``s_all > 0``)
    ``peak_activity_week`` and ``max_grade`` (highest grade of any graded row).
    """
    aggs = [latest_graded_expr().alias("latest"), education_expr().alias("edu")]
    aggs += [F.sum(src).alias(dst) for dst, src in TOTALS.items()]
    aggs += [F.size(F.collect_set("num_week")).alias("weeks"),
             F.size(F.collect_set(F.when(F.col("s_all") > 0, F.col("num_week")))).alias("active_weeks"),
             peak_key_expr().alias("_peak"),
             F.max("grade").alias("max_grade")]
    return (rows.where(F.col("userid").isNotNull() & F.col("courseid").isNotNull())
            .groupBy(*PAIR).agg(*aggs)
            .withColumn("peak_activity_week", peak_week(F.col("_peak"))).drop("_peak"))


def avg_weekly_events_expr() -> Column:
    return rounded_ratio(F.col("total_events"), F.col("weeks"), 10)


def consistency_expr() -> Column:
    return rounded_ratio(F.col("active_weeks"), F.col("weeks"), 5)


def education_labels(edu: Column) -> list[Column]:
    return [label_or_other(edu["leveled"], LEVEL_LABELS).alias("education_level"),
            label_or_other(edu["name_osno"], FUNDING_LABELS).alias("education_base")]


def activity_totals(clean: DataFrame) -> DataFrame:
    """Sums of the five counters per pair over all its rows (a sum of only NULLs is NULL)."""
    return pair_profile(clean).select(*PAIR, *TOTALS)


def avg_weekly_events(clean: DataFrame) -> DataFrame:
    """Total events over distinct weeks present, exact, rounded half away from zero."""
    return pair_profile(clean).select(*PAIR, avg_weekly_events_expr().alias("avg_weekly_events"))


def consistency_score(clean: DataFrame) -> DataFrame:
    """Share of present weeks with any activity, exact, two places."""
    return pair_profile(clean).select(*PAIR, consistency_expr().alias("consistency_score"))


def latest_graded_record(clean: DataFrame) -> DataFrame:
    """Department, semester, year and grade together from each pair's latest graded row."""
    return (pair_profile(clean).where(F.col("latest").isNotNull())
            .select(*PAIR,
                    F.col("latest.depart_id").alias("department_id"),
                    F.col("latest.num_sem").alias("semester"),
                    F.col("latest.kurs").alias("course_year"),
                    F.col("latest.grade").alias("final_grade")))


def education_profile(rows: DataFrame) -> DataFrame:
    """Education level and funding labels of each pair's latest row (graded or not).

    Only needs the pair, week and the two code columns, so it runs on raw or clean rows.
    """
    return (rows.where(F.col("userid").isNotNull() & F.col("courseid").isNotNull())
            .groupBy(*PAIR).agg(education_expr().alias("edu"))
            .select(*PAIR, *education_labels(F.col("edu"))))


def peak_activity_week(clean: DataFrame) -> DataFrame:
    """Week of each pair's busiest single row."""
    return pair_profile(clean).select(*PAIR, "peak_activity_week")


def engagement_streaks(clean: DataFrame) -> DataFrame:
    """Per pair: active weeks (``s_all > 0``) and the longest run of consecutive active weeks.

    Each pair's active weeks are collected (bounded by the weeks of a year), sorted, and folded
    with a higher-order ``aggregate`` that tracks the current and the longest run, so no window
    sort over log rows is needed.
    """
    weeks = (clean.where(F.col("userid").isNotNull() & F.col("courseid").isNotNull())
             .groupBy(*PAIR)
             .agg(F.array_sort(F.collect_set(F.when(F.col("s_all") > 0, F.col("num_week")))).alias("w")))
    init = F.struct(F.lit(None).cast("int").alias("prev"), F.lit(0).alias("run"), F.lit(0).alias("best"))

    def step(acc, wk):
        run = F.when(acc["prev"].isNotNull() & (wk == acc["prev"] + 1), acc["run"] + 1).otherwise(F.lit(1))
        return F.struct(wk.alias("prev"), run.alias("run"), F.greatest(acc["best"], run).alias("best"))

    return weeks.select(*PAIR, F.size("w").alias("active_weeks"),
                        F.aggregate("w", init, step)["best"].alias("longest_streak"))


def grade_transitions(clean: DataFrame) -> DataFrame:
    """How grades change between consecutive graded weeks of the same student and course.

    Each (pair, week) first collapses to one grade (the highest of that week, as the latest
    graded row prefers), so repeated deliveries never reach the window; the window then orders
    each pair's graded weeks, which are bounded by the weeks of a year. Output: from_grade,
    to_grade, transitions (consecutive week pairs) and students (distinct students).
    """
    weekly = (clean.where(F.col("userid").isNotNull() & F.col("courseid").isNotNull()
                          & F.col("num_week").isNotNull() & F.col("grade").isNotNull())
              .groupBy(*PAIR, "num_week").agg(F.max("grade").alias("grade")))
    w = Window.partitionBy(*PAIR).orderBy("num_week")
    steps = (weekly.withColumn("from_grade", F.lag("grade").over(w))
             .where(F.col("from_grade").isNotNull())
             .select("userid", "from_grade", F.col("grade").alias("to_grade")))
    return (steps.groupBy("from_grade", "to_grade")
            .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("userid").alias("students")))
