"""The student mart over time: its change history, and its upkeep from new exports alone.

Both rest on the same fact: the mart holds maxima per student and course, and a maximum over all rows
seen so far follows from earlier maxima and the new rows.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnmart.operators.cleaning import VALID_GRADES

NIGHTLY_RUN = datetime.time(2, 0)
KEYS = ["student_id", "course_id"]
MAXIMA = {"department_id": "depart_id", "semester": "num_sem", "course_year": "kurs", "final_grade": "grade"}


def _valid(grade: Column) -> Column:
    return grade.isin(list(VALID_GRADES))


def _graded(clean: DataFrame) -> DataFrame:
    return (clean.where("userid IS NOT NULL AND courseid IS NOT NULL AND grade IS NOT NULL AND exported_at IS NOT NULL")
            .select(F.col("userid").alias("student_id"), F.col("courseid").alias("course_id"), "exported_at",
                    *[F.col(source).alias(name) for name, source in MAXIMA.items()]))


def student_mart_history(clean: DataFrame) -> DataFrame:
    """Every version of each student-course row of the student mart, and the period in which it held.

    ``valid_from`` is the delivery that brought the version about, ``valid_to`` the one that changed or
    ended it (NULL while it holds). Rows delivered at the same instant count together, deliveries that
    change nothing start no version, and a highest grade outside 2..5 leaves a gap or an end. The graded
    rows are shuffled once, by student and course; a pair has a few dozen deliveries at most.
    """
    so_far = Window.partitionBy(*KEYS).orderBy("exported_at").rowsBetween(Window.unboundedPreceding, 0)
    in_order = Window.partitionBy(*KEYS).orderBy("exported_at")
    deliveries = (_graded(clean).repartition(*KEYS).groupBy(*KEYS, "exported_at")
                  .agg(*[F.max(name).alias(name) for name in MAXIMA]))
    states = deliveries.select(*KEYS, "exported_at", *[F.max(name).over(so_far).alias(name) for name in MAXIMA])
    state = F.when(_valid(F.col("final_grade")), F.struct(*MAXIMA))
    changes = (states.select(*KEYS, "exported_at", state.alias("state"))
               .withColumn("before", F.lag("state").over(in_order)).where(~F.col("state").eqNullSafe(F.col("before"))))
    return (changes.withColumn("valid_to", F.lead("exported_at").over(in_order)).where("state IS NOT NULL")
            .select(*KEYS, F.col("exported_at").alias("valid_from"), "valid_to", "state.*"))


def night_of(exported_at: Column) -> Column:
    """The nightly run that first sees a delivery: the first 02:00 at or after it."""
    since_run = exported_at - F.expr(f"INTERVAL '{NIGHTLY_RUN.hour}' HOUR")
    day = since_run.cast("date").cast("timestamp_ntz")
    return F.when(day == since_run, exported_at).otherwise(
        day + F.expr("INTERVAL '1' DAY") + F.expr(f"INTERVAL '{NIGHTLY_RUN.hour}' HOUR"))


def last_run(moment: datetime.datetime) -> datetime.datetime:
    """The latest nightly run at or before a moment."""
    run = datetime.datetime.combine(moment.date(), NIGHTLY_RUN)
    return run if run <= moment else run - datetime.timedelta(days=1)


def merge_exports(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The stored mart state after the nights that ``new_rows`` (clean log rows) were delivered for.

    The state has the mart's columns and, as ``seen_*``, each pair's maxima over all rows so far. Pairs
    that never had a valid highest grade are kept with NULL mart columns, as later rows may need their
    maxima. A pair's mart row comes from the last night that touched it and found a valid grade, so one
    run over many nights gives the same rows as a run every night.
    """
    seen = [f"seen_{name}" for name in MAXIMA]
    new = (_graded(new_rows).groupBy(*KEYS, night_of(F.col("exported_at")).alias("night"))
           .agg(*[F.max(name).alias(f"seen_{name}") for name in MAXIMA]))
    row = F.when(F.col("last_update").isNotNull(), F.struct(*MAXIMA, "last_update"))
    both = (stored.select(*KEYS, F.lit(None).cast("timestamp_ntz").alias("night"), *seen, row.alias("row"))
            .unionByName(new, allowMissingColumns=True))
    so_far = Window.partitionBy(*KEYS).orderBy(F.asc_nulls_first("night")).rowsBetween(Window.unboundedPreceding, 0)
    states = both.select(*KEYS, "night", "row", *[F.max(name).over(so_far).alias(name) for name in seen])
    fresh = F.when(F.col("night").isNotNull() & _valid(F.col("seen_final_grade")), F.struct("night", *seen))
    merged = states.groupBy(*KEYS).agg(F.max(F.struct("night", *seen)).alias("last"), F.max(fresh).alias("fresh"), F.max("row").alias("row"))
    is_fresh = F.col("fresh").isNotNull()
    return merged.select(
        *KEYS, *[F.when(is_fresh, F.col(f"fresh.seen_{name}")).otherwise(F.col(f"row.{name}")).alias(name) for name in MAXIMA],
        F.when(is_fresh, F.col("fresh.night")).otherwise(F.col("row.last_update")).alias("last_update"),
        *[F.col(f"last.{name}") for name in seen])
