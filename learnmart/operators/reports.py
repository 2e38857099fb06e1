"""Reports over the clean activity logs: counts, leaders and weekly averages.

Each report pre-aggregates to the grain it needs before any join or sort, so shuffles carry
partial aggregates rather than log rows, and the department dictionary is only ever joined to
already-reduced data.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnmart.functions.labels import FUNDING_LABELS, LEVEL_LABELS, label_or_other, label_or_passthrough
from learnmart.operators.cleaning import VALID_GRADES
from learnmart.session import cut_lineage


def row_count(raw: DataFrame) -> DataFrame:
    """Number of rows, repeats and NULL-bearing rows included."""
    return raw.agg(F.count(F.lit(1)).alias("n"))


def average_activity(clean: DataFrame) -> DataFrame:
    """Mean of the cleaned overall weekly mean (``s_all_avg``); NULL when there is none."""
    return clean.agg(F.avg("s_all_avg").alias("average_activity"))


def department_count(clean: DataFrame) -> DataFrame:
    """Distinct non-NULL department codes used in the logs, known or not."""
    return clean.agg(F.count_distinct("depart_id").alias("n"))


def student_count(logs: DataFrame) -> DataFrame:
    """Distinct non-NULL students."""
    return logs.agg(F.count_distinct("userid").alias("n"))


def _dept_names(depts: DataFrame) -> DataFrame:
    return depts.select(F.col("id").alias("depart_id"), "name")


def courses_per_department(clean: DataFrame, depts: DataFrame) -> DataFrame:
    """Distinct courses per department name, largest first, then name in binary order.

    Two ids with one name form one row; a course used by several departments counts in each. A
    department whose rows name no course counts 0.
    """
    used = (clean.select("depart_id", "courseid")
            .where(F.col("depart_id").isNotNull())
            .distinct())
    return (used.join(_dept_names(depts), "depart_id")
            .groupBy("name").agg(F.count_distinct("courseid").alias("course_count"))
            .orderBy(F.desc("course_count"), F.asc("name")))


def top_department_by_courses(clean: DataFrame, depts: DataFrame) -> DataFrame:
    """The department name with the most distinct courses; ties go to the smallest name."""
    return courses_per_department(clean, depts).limit(1)


def _course_departments(clean: DataFrame) -> DataFrame:
    return (clean.select("courseid", "depart_id")
            .where(F.col("courseid").isNotNull() & F.col("depart_id").isNotNull())
            .distinct())


def shared_courses(clean: DataFrame) -> DataFrame:
    """Courses whose rows carry more than one distinct department code (unknown codes count)."""
    return (_course_departments(clean).groupBy("courseid").count()
            .where(F.col("count") > 1).select("courseid"))


def logs_of_shared_courses(clean: DataFrame) -> DataFrame:
    """Every log row of a shared course, repeats kept.

    The shared courses are stored first. Spark then knows how small that table is and broadcasts it,
    so log rows are not shuffled by course, where one mass course holds a large share of them.
    """
    return (clean.join(cut_lineage(shared_courses(clean), "shared-courses"), "courseid", "left_semi")
            .select("userid", "courseid", "num_week", "depart_id"))


def shared_course_departments(clean: DataFrame, depts: DataFrame) -> DataFrame:
    """For each shared course with a known department: its distinct department names, sorted
    in binary order and joined by ", ".

    One pass: the logs are reduced to distinct (course, department code) pairs, the dictionary
    is looked up on those, and one aggregate per course counts the codes (unknown ones too) and
    collects the names. The name list is bounded by the dictionary size.
    """
    pairs = _course_departments(clean).join(_dept_names(depts), "depart_id", "left")
    return (pairs.groupBy("courseid")
            .agg(F.count(F.lit(1)).alias("_codes"), F.collect_set("name").alias("_names"))
            .where((F.col("_codes") > 1) & (F.size("_names") > 0))
            .select("courseid", F.array_join(F.array_sort("_names"), ", ").alias("departments")))


def shared_course_count(clean: DataFrame, depts: DataFrame) -> DataFrame:
    """Number of rows of the shared-course report."""
    return shared_course_departments(clean, depts).agg(F.count(F.lit(1)).alias("n"))


def students_per_grade(clean: DataFrame, grades=VALID_GRADES) -> DataFrame:
    """Distinct students per valid grade, in grade order."""
    return (clean.where(F.col("grade").isin(list(grades)))
            .groupBy(F.col("grade").alias("namer_level"))
            .agg(F.count_distinct("userid").alias("count"))
            .orderBy("namer_level"))


def weekly_average_events(clean: DataFrame) -> DataFrame:
    """Mean ``s_all`` per week over rows, NULL week as its own group, in week order."""
    return (clean.groupBy("num_week").agg(F.avg("s_all").alias("avg_s_all"))
            .orderBy(F.asc_nulls_last("num_week")))


def _funding_week_groups(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("name_osno", "num_week")
            .agg(F.avg("s_all").alias("avg_s_all"),
                 F.avg("s_course_viewed").alias("avg_s_course_viewed"),
                 F.avg("s_q_attempt_viewed").alias("avg_s_q_attempt_viewed")))


def _label_funding_weeks(groups: DataFrame) -> DataFrame:
    return groups.select(
        label_or_passthrough(F.col("name_osno"), FUNDING_LABELS).alias("name_osno"),
        F.col("num_week").alias("week_number"),
        "avg_s_all", "avg_s_course_viewed", "avg_s_q_attempt_viewed")


def funding_week_activity(clean: DataFrame) -> DataFrame:
    """Three mean counters per raw funding code and week; the code is then labelled in words
    (unknown codes pass through, NULL stays NULL)."""
    return _label_funding_weeks(_funding_week_groups(clean))


def peak_funding_weeks(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` funding-by-week groups with the highest mean activity, in week order.

    A NULL mean ranks first; ties go to the raw funding code (NULL last), then the week. The
    selection is a bounded top-k (no global sort of the groups).
    """
    top = (_funding_week_groups(clean)
           .orderBy(F.desc_nulls_first("avg_s_all"), F.asc_nulls_last("name_osno"),
                    F.asc_nulls_last("num_week"))
           .limit(k))
    return (_label_funding_weeks(top)
            .orderBy(F.asc_nulls_last("week_number"), F.asc_nulls_last("name_osno")))


def decode_education(raw: DataFrame) -> DataFrame:
    """Education level and funding labels with a catch-all; codes match exactly."""
    return raw.select(
        "userid", "courseid", "num_week",
        label_or_other(F.col("leveled"), LEVEL_LABELS).alias("education_level"),
        label_or_other(F.col("name_osno"), FUNDING_LABELS).alias("education_base"))


def decode_funding(raw: DataFrame) -> DataFrame:
    """Funding labels, unknown codes passed through, NULL kept."""
    return raw.select(
        "userid", "courseid", "num_week", "name_osno",
        label_or_passthrough(F.col("name_osno"), FUNDING_LABELS).alias("name_osno_text"))


def preview_rows(joined: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` smallest rows of the log-department join by (student, course, name); a bounded
    top-n, with NULLs ordered last (as SQL orders them ascending by default)."""
    return (joined.select("userid", "courseid", "department_name")
            .orderBy(F.asc_nulls_last("userid"), F.asc_nulls_last("courseid"),
                     F.asc_nulls_last("department_name"))
            .limit(n))


def most_active_student(clean: DataFrame) -> DataFrame:
    """The student with the largest single-row ``s_all``; an all-NULL maximum ranks first, ties go
    to the smallest id."""
    per_student = (clean.where(F.col("userid").isNotNull())
                   .groupBy("userid").agg(F.max("s_all").alias("m")))
    return (per_student.orderBy(F.desc_nulls_first("m"), F.asc("userid"))
            .limit(1).select("userid"))


def top_department_by_grade(clean: DataFrame, depts: DataFrame, grades=(5, 2)) -> DataFrame:
    """Per asked grade, the department name with the most distinct students at that grade.

    Ties go to the smallest name; two ids sharing a name count as one department. A grade that only
    rows without a student carry has a count of 0.
    """
    counts = (clean.where(F.col("grade").isin(list(grades)))
              .select("grade", "depart_id", "userid").distinct()
              .join(_dept_names(depts), "depart_id")
              .groupBy("grade", "name").agg(F.count_distinct("userid").alias("student_count")))
    w = Window.partitionBy("grade").orderBy(F.desc("student_count"), F.asc("name"))
    return (counts.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("grade", "name", "student_count"))


def department_grade_distribution(clean: DataFrame, depts: DataFrame,
                                  grades=VALID_GRADES) -> DataFrame:
    """Distinct students per department name and valid grade."""
    return (clean.where(F.col("grade").isin(list(grades)))
            .select("grade", "depart_id", "userid").distinct()
            .join(_dept_names(depts), "depart_id")
            .groupBy("name", "grade").agg(F.count_distinct("userid").alias("students")))


def course_week_engagement(clean: DataFrame) -> DataFrame:
    """Per course and week: rows, distinct students with activity, and total events."""
    return (clean.where(F.col("courseid").isNotNull() & F.col("num_week").isNotNull())
            .groupBy("courseid", "num_week")
            .agg(F.count(F.lit(1)).alias("log_rows"),
                 F.count_distinct(F.when(F.col("s_all") > 0, F.col("userid"))).alias("active_students"),
                 F.sum("s_all").alias("total_events")))


def top_courses_by_activity(clean: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` courses with the most total events (ties to the smaller id)."""
    return (clean.where(F.col("courseid").isNotNull())
            .groupBy("courseid").agg(F.sum("s_all").alias("total_events"))
            .where(F.col("total_events").isNotNull())
            .orderBy(F.desc("total_events"), F.asc("courseid"))
            .limit(k))


def late_export_share(raw: DataFrame, year: int = 2026) -> DataFrame:
    """Per week, rows and rows delivered after that week's regular export.

    The regular export of ISO week ``w`` closes at 00:00 on the Tuesday after the week ends,
    i.e. eight days after the week's Monday.
    """
    first_monday = datetime.date.fromisocalendar(year, 1, 1)
    deadline = F.date_add(F.lit(first_monday), F.col("num_week") * 7 + 1).cast("timestamp_ntz")
    return (raw.where(F.col("num_week").between(1, 53))
            .groupBy("num_week")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("exported_at") >= deadline).alias("late_rows")))


def department_weekly_trend(clean: DataFrame, depts: DataFrame, window_weeks: int = 4) -> DataFrame:
    """Per department name and week: students with activity, total events, and the mean of
    total events over the last ``window_weeks`` weeks present for that department.

    The logs are first reduced to (department, week) totals; the moving average is a window
    over those few rows per department, never over log rows.
    """
    per = (clean.where(F.col("num_week").isNotNull())
           .join(_dept_names(depts), "depart_id")
           .groupBy("name", "num_week")
           .agg(F.count_distinct(F.when(F.col("s_all") > 0, F.col("userid"))).alias("active_students"),
                F.sum("s_all").alias("total_events")))
    w = Window.partitionBy("name").orderBy("num_week").rowsBetween(-(window_weeks - 1), 0)
    return per.withColumn("moving_avg_events", F.avg("total_events").over(w))


def course_retention(clean: DataFrame) -> DataFrame:
    """Per course and week: students active that week and students whose last active week it is.

    A student's last active week in a course is the greatest week with ``s_all > 0``; the
    per-course count of students dropping out after each week shows where courses lose people.
    The logs are read once: each student's active weeks in a course are gathered (at most 53), then
    both counts come from one aggregate over those weeks.
    """
    weeks = (clean.where(F.col("userid").isNotNull() & F.col("courseid").isNotNull()
                         & F.col("num_week").isNotNull() & (F.col("s_all") > 0))
             .groupBy("courseid", "userid").agg(F.collect_set("num_week").alias("weeks")))
    return (weeks.select("courseid", F.explode("weeks").alias("num_week"), F.array_max("weeks").alias("last"))
            .groupBy("courseid", "num_week")
            .agg(F.count(F.lit(1)).alias("active_students"),
                 F.count_if(F.col("num_week") == F.col("last")).alias("last_seen_students")))
