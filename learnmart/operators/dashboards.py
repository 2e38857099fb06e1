"""Aggregates for dashboards: activity with all subtotals, and activity before the exam."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnmart.functions.labels import FUNDING_LABELS, label_or_passthrough
from learnmart.functions.parsing import trimmed
from learnmart.operators.joins import lookup_department_name
from learnmart.session import cut_lineage

FIRST_MONDAY = "2025-12-29"  # of ISO week 1 of 2026, the year of the exports


DIMENSIONS = {"department_name": "by_department", "funding": "by_funding", "num_week": "by_week"}


def activity_cube(clean: DataFrame, depts: DataFrame) -> DataFrame:
    """Students, courses and events by department name, funding and week, with every subtotal.

    ``by_department``, ``by_funding`` and ``by_week`` tell which dimensions a row keeps; a dropped one is
    NULL, as is an unknown value. Rows are summed up per student and course and stored. Each subtotal then
    reads them in tasks of its own, so that no task holds a row once for every subtotal.
    """
    funding = label_or_passthrough(F.col("name_osno"), FUNDING_LABELS).alias("funding")
    summed = (clean.groupBy("depart_id", funding, "num_week", "userid", "courseid")
              .agg(F.sum("s_all").alias("events"), F.count("s_all").alias("counted")))
    rows = cut_lineage(lookup_department_name(summed, depts, "depart_id")
                       .select(*DIMENSIONS, "userid", "courseid", "events", "counted"), "activity")

    def subtotal(kept: tuple[bool, ...]) -> DataFrame:
        flags = [F.lit(keep).alias(flag) for keep, flag in zip(kept, DIMENSIONS.values(), strict=True)]
        values = [F.col(name) if keep else F.lit(None).cast(rows.schema[name].dataType).alias(name)
                  for keep, name in zip(kept, DIMENSIONS, strict=True)]
        return rows.groupBy(*flags, *values).agg(
            F.count_distinct("userid").alias("students"), F.count_distinct("courseid").alias("courses"),
            F.sum("events").alias("total_events"), F.sum("counted").alias("counted"))

    return (reduce(DataFrame.union, map(subtotal, product((True, False), repeat=len(DIMENSIONS))))
            .select(*DIMENSIONS.values(), *DIMENSIONS, "students", "courses",
                    "total_events", F.when(F.col("counted") > 0, F.col("total_events") / F.col("counted")).alias("avg_events")))


def exam_date(text: Column) -> Column:
    """A day written as 2026-06-15 or 15.06.2026, white space around it aside; NULL for other text."""
    iso = F.regexp_replace(trimmed(text), r"^(\d{2})\.(\d{2})\.(\d{4})$", "$3-$2-$1")
    return F.when(iso.rlike(r"^\d{4}-\d{2}-\d{2}$"), iso.try_cast("date"))


def exam_run_up(clean: DataFrame) -> DataFrame:
    """Mean weekly activity by funding and calendar weeks left until a student's exam in a course.

    The exam date is the latest one on any row of the pair; pairs without one, rows after the exam week
    and rows without a real week drop out.
    """
    own_exam = F.max(exam_date(F.col("date_vatt"))).over(Window.partitionBy("userid", "courseid"))
    monday = F.date_add(F.lit(FIRST_MONDAY).cast("date"), (F.col("num_week") - 1) * 7)
    return (clean.where("userid IS NOT NULL AND courseid IS NOT NULL")
            .select("userid", "num_week", "s_all", "s_course_viewed", "s_q_attempt_viewed",
                    label_or_passthrough(F.col("name_osno"), FUNDING_LABELS).alias("funding"), own_exam.alias("exam"))
            .where("exam IS NOT NULL AND num_week BETWEEN 1 AND 53")
            .withColumn("weeks_before", (F.datediff(F.trunc("exam", "week"), monday) / 7).cast("int"))
            .where("weeks_before >= 0").groupBy("funding", "weeks_before")
            .agg(F.count_distinct("userid").alias("students"),
                 *[F.avg(c).alias(f"avg_{c}") for c in ("s_all", "s_course_viewed", "s_q_attempt_viewed")]))
