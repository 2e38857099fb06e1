"""Queries that keep, trace, summarise and check the student marts over time."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnmart.jobs.oracle import with_clean
from learnmart.operators.cleaning import clean_user_logs
from learnmart.operators.constraints import check_constraints
from learnmart.plans import history, marts, runs
from learnmart.plans.ingest import archive_exports_job
from learnmart.session import scratch_path
from learnmart.sources.tables import read_table


def student_mart_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every version of each student-course row of the student mart, with its period; returns them."""
    warehouse = scratch_path(spark, "warehouse")
    runs.student_mart_history_job(spark, read_table(spark, tables_dir, "user_logs"), warehouse)
    return runs.student_mart_history_table(spark, warehouse).read()


def incremental_mart_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the student mart current from new exports alone; returns it after the last night.

    The logs are archived by delivery day first, as daily loads would leave them. One run catches up on
    all nights but the last; the last night then merges its own deliveries only.
    """
    folder = scratch_path(spark, "incremental")
    archive_exports_job(read_table(spark, tables_dir, "user_logs"), f"{folder}/exports")
    exports = spark.read.parquet(f"{folder}/exports")
    last_night = exports.agg(F.max(history.night_of(F.col("exported_at")))).first()[0]
    if last_night is not None:
        for until in (last_night - datetime.timedelta(days=1), last_night):
            runs.incremental_student_mart_job(spark, exports, folder, until)
    else:
        runs.student_mart_state_table(spark, folder).create_if_absent()
    return runs.incremental_student_mart(spark, folder)


def student_summary_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a mart with one row per student: courses taken, graded and failed, mean grade, events."""
    warehouse = scratch_path(spark, "warehouse")
    runs.student_summary_job(spark, read_table(spark, tables_dir, "user_logs"), warehouse)
    return runs.student_summary_table(spark, warehouse).read()


def check_performance_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows of the refreshed performance mart break each rule that publishing enforces."""
    raw = read_table(spark, tables_dir, "user_logs")
    refreshed = marts.refresh_performance_mart(read_table(spark, tables_dir, "prior_performance_mart"), clean_user_logs(raw),
                                               read_table(spark, tables_dir, "departments"), marts.default_run_ts(raw))
    return check_constraints(refreshed, marts.MART_KEYS, checks=runs.text_lengths())


_GRADED = ", graded AS (SELECT * FROM clean_logs WHERE userid IS NOT NULL AND courseid IS NOT NULL AND grade IS NOT NULL)"

# The state at each delivery is worked out anew from all rows up to it.
STUDENT_MART_HISTORY_SQL = with_clean(
    _GRADED + ", moments AS (SELECT DISTINCT userid, courseid, exported_at FROM graded), "
    "states AS (SELECT m.userid, m.courseid, m.exported_at, max(g.depart_id) AS department_id, max(g.num_sem) AS semester, "
    "max(g.kurs) AS course_year, max(g.grade) AS final_grade FROM moments m JOIN graded g ON g.userid = m.userid "
    "AND g.courseid = m.courseid AND g.exported_at <= m.exported_at GROUP BY ALL), "
    "named AS (SELECT *, CASE WHEN final_grade IN (2, 3, 4, 5) THEN concat_ws('/', coalesce(department_id, -1), coalesce(semester, -1), "
    "coalesce(course_year, -1), final_grade) ELSE 'none' END AS state FROM states), "
    "changes AS (SELECT * FROM (SELECT *, lag(state, 1, 'none') OVER (PARTITION BY userid, courseid ORDER BY exported_at) AS before "
    "FROM named) WHERE state <> before), "
    "periods AS (SELECT *, lead(exported_at) OVER (PARTITION BY userid, courseid ORDER BY exported_at) AS valid_to FROM changes) "
    "SELECT userid AS student_id, courseid AS course_id, exported_at AS valid_from, valid_to, department_id, semester, course_year, "
    "final_grade FROM periods WHERE state <> 'none'")

# Every night on which a pair got a graded row, the pair is worked out anew from all rows up to that night.
INCREMENTAL_MART_REFRESH_SQL = with_clean(
    _GRADED + ", timed AS (SELECT *, CAST(CAST(exported_at - INTERVAL 2 HOUR - INTERVAL 1 MICROSECOND AS DATE) AS TIMESTAMP) "
    "+ INTERVAL 26 HOUR AS night FROM graded), "
    "nights AS (SELECT DISTINCT userid, courseid, night FROM timed), "
    "marts AS (SELECT n.userid AS student_id, n.courseid AS course_id, max(t.depart_id) AS department_id, max(t.num_sem) AS semester, "
    "max(t.kurs) AS course_year, max(t.grade) AS final_grade, n.night AS last_update FROM nights n JOIN timed t ON t.userid = n.userid "
    "AND t.courseid = n.courseid AND t.night <= n.night GROUP BY ALL HAVING max(t.grade) IN (2, 3, 4, 5)) "
    "SELECT * FROM marts QUALIFY row_number() OVER (PARTITION BY student_id, course_id ORDER BY last_update DESC) = 1")

STUDENT_SUMMARY_MART_SQL = with_clean(
    ", logs AS (SELECT * FROM clean_logs WHERE userid IS NOT NULL AND courseid IS NOT NULL), "
    "final AS (SELECT userid, grade FROM (SELECT *, row_number() OVER (PARTITION BY userid, courseid "
    "ORDER BY num_week DESC NULLS FIRST, grade DESC) AS place FROM logs WHERE grade IS NOT NULL) WHERE place = 1 AND grade IN (2, 3, 4, 5)), "
    "grades AS (SELECT userid, count(*) AS graded, count(*) FILTER (WHERE grade = 2) AS failed, avg(grade) AS mean FROM final GROUP BY userid) "
    "SELECT l.userid AS student_id, count(DISTINCT courseid) AS courses, coalesce(any_value(graded), 0) AS graded_courses, "
    "coalesce(any_value(failed), 0) AS failed_courses, any_value(mean) AS mean_grade, CAST(sum(s_all) AS BIGINT) AS total_events "
    "FROM logs l LEFT JOIN grades g USING (userid) GROUP BY l.userid")
