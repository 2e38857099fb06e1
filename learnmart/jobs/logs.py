"""Queries over the raw and clean activity logs: ingest, cleaning and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnmart.jobs.oracle import with_clean
from learnmart.operators import cleaning, reports
from learnmart.operators.joins import logs_with_department as _logs_with_department
from learnmart.operators.joins import lookup_department_name as _lookup_department_name
from learnmart.plans.ingest import (clean_user_logs_job, ingest_departments_job, ingest_user_logs_job,
                                    latest_log_export_job)
from learnmart.session import scratch_path
from learnmart.sources.tables import read_table


def _raw(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "user_logs")


def _clean(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.clean_user_logs(_raw(spark, d))


def _depts(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "departments")


def ingest_user_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the export into a raw log table, every row and value unchanged; returns that table."""
    path = scratch_path(spark, "user-logs")
    ingest_user_logs_job(_raw(spark, tables_dir), path)
    return spark.read.parquet(path)


def ingest_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the department dictionary, if ids are unique and no id or name is NULL; returns the table."""
    path = scratch_path(spark, "departments")
    ingest_departments_job(_depts(spark, tables_dir), path)
    return spark.read.parquet(path)


def clean_user_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write typed log rows, and those failing a cast to a quarantine table; returns the typed ones."""
    folder = scratch_path(spark, "clean-logs")
    clean_user_logs_job(spark, _raw(spark, tables_dir), f"{folder}/clean", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/clean")


def quarantine_bad_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows the cleaning casts reject, with the first failing column and its text."""
    return cleaning.quarantine_bad_log_rows(_raw(spark, tables_dir))


def normalize_decimal_commas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five weekly-mean text columns with every comma turned into a dot."""
    return (cleaning.normalize_decimal_commas(_raw(spark, tables_dir))
            .select("userid", "courseid", "num_week", "exported_at", *cleaning.AVG_COLUMNS))


def retype_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict casts of grade, department and overall weekly mean; fails on any bad value."""
    return cleaning.retype_columns(_raw(spark, tables_dir))


_ROW_COLUMNS = ["userid", "courseid", "num_week", "grade", "depart_id", "s_all", "exported_at"]


def graded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows carrying any grade."""
    return cleaning.graded_rows(_clean(spark, tables_dir)).select(*_ROW_COLUMNS)


def filter_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows with a valid grade (2..5)."""
    return cleaning.filter_grades(_clean(spark, tables_dir)).select(*_ROW_COLUMNS)


def latest_log_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a log table with the latest export's row per student, course and week; returns it."""
    path = scratch_path(spark, "latest-logs")
    latest_log_export_job(_clean(spark, tables_dir), path)
    return spark.read.parquet(path)


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of rows in the raw export."""
    return reports.row_count(_raw(spark, tables_dir))


def average_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the cleaned overall weekly mean over all clean rows."""
    return reports.average_activity(_clean(spark, tables_dir))


def department_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct department codes used in the clean logs, known or not."""
    return reports.department_count(_clean(spark, tables_dir))


def student_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct students in the raw export."""
    return reports.student_count(_raw(spark, tables_dir))


def courses_per_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct courses per department name, largest first."""
    return reports.courses_per_department(_clean(spark, tables_dir), _depts(spark, tables_dir))


def top_department_by_courses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The department name with the most distinct courses."""
    return reports.top_department_by_courses(_clean(spark, tables_dir), _depts(spark, tables_dir))


def shared_course_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each course used by several departments, its department names."""
    return reports.shared_course_departments(_clean(spark, tables_dir), _depts(spark, tables_dir))


def shared_course_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of courses in the shared-course report."""
    return reports.shared_course_count(_clean(spark, tables_dir), _depts(spark, tables_dir))


def logs_of_shared_courses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows of courses used under more than one department code."""
    return reports.logs_of_shared_courses(_clean(spark, tables_dir))


def students_per_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct students per valid grade, in grade order."""
    return reports.students_per_grade(_clean(spark, tables_dir))


def weekly_average_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean weekly event count per week number."""
    return reports.weekly_average_events(_clean(spark, tables_dir))


def funding_week_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean events, course views and quiz views per funding code and week."""
    return reports.funding_week_activity(_clean(spark, tables_dir))


def peak_funding_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten funding-by-week groups with the highest mean activity, in week order."""
    return reports.peak_funding_weeks(_clean(spark, tables_dir))


def logs_with_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows of known departments with the department name."""
    return (_logs_with_department(_clean(spark, tables_dir), _depts(spark, tables_dir))
            .select("userid", "courseid", "department_name"))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten smallest rows of the log-department join, as a smoke check."""
    return reports.preview_rows(_logs_with_department(_clean(spark, tables_dir),
                                                      _depts(spark, tables_dir)))


def lookup_department_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored performance-mart rows with their department name filled in."""
    mart = read_table(spark, tables_dir, "prior_performance_mart")
    return (_lookup_department_name(mart.select("student_id", "course_id", "department_id"),
                                    _depts(spark, tables_dir)))


def decode_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Education level and funding labels of every raw row, with a catch-all label."""
    return reports.decode_education(_raw(spark, tables_dir))


def decode_funding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funding labels of every raw row; unknown codes pass through."""
    return reports.decode_funding(_raw(spark, tables_dir))


def most_active_student(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The student with the largest single-row event count."""
    return reports.most_active_student(_clean(spark, tables_dir))


def top_department_by_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department with the most distinct students at grade 5 and at grade 2."""
    return reports.top_department_by_grade(_clean(spark, tables_dir), _depts(spark, tables_dir))


def department_grade_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct students per department name and valid grade."""
    return reports.department_grade_distribution(_clean(spark, tables_dir), _depts(spark, tables_dir))


def course_week_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course and week: rows, distinct students with activity and total events."""
    return reports.course_week_engagement(_clean(spark, tables_dir))


def top_courses_by_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty courses with the most total events."""
    return reports.top_courses_by_activity(_clean(spark, tables_dir))


def course_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course and week: active students and students last seen active that week."""
    return reports.course_retention(_clean(spark, tables_dir))


def department_weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly activity per department name with a four-week moving average of events."""
    return reports.department_weekly_trend(_clean(spark, tables_dir), _depts(spark, tables_dir))


def late_export_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week, rows and rows delivered after the regular weekly export."""
    return reports.late_export_share(_raw(spark, tables_dir))


# DuckDB SQL (tables as views under their names) stating what the queries return.

CLEAN_USER_LOGS_SQL = with_clean("SELECT * FROM clean_logs")

QUARANTINE_BAD_LOG_ROWS_SQL = with_clean(
    "SELECT userid, courseid, num_week, exported_at, bad_column, bad_value "
    "FROM parsed_logs WHERE bad_column IS NOT NULL")

INGEST_USER_LOGS_SQL = "SELECT * FROM user_logs"

INGEST_DEPARTMENTS_SQL = "SELECT id, name FROM departments"

NORMALIZE_DECIMAL_COMMAS_SQL = (
    "SELECT userid, courseid, num_week, exported_at, "
    "replace(s_all_avg, ',', '.') AS s_all_avg, replace(s_course_viewed_avg, ',', '.') AS s_course_viewed_avg, "
    "replace(s_q_attempt_viewed_avg, ',', '.') AS s_q_attempt_viewed_avg, "
    "replace(s_a_course_module_viewed_avg, ',', '.') AS s_a_course_module_viewed_avg, "
    "replace(s_a_submission_status_viewed_avg, ',', '.') AS s_a_submission_status_viewed_avg FROM user_logs")

GRADED_ROWS_SQL = with_clean(
    "SELECT userid, courseid, num_week, grade, depart_id, s_all, exported_at FROM clean_logs "
    "WHERE grade IS NOT NULL")

FILTER_GRADES_SQL = with_clean(
    "SELECT userid, courseid, num_week, grade, depart_id, s_all, exported_at FROM clean_logs "
    "WHERE grade IN (2, 3, 4, 5)")

ROW_COUNT_SQL = "SELECT count(*) AS n FROM user_logs"

AVERAGE_ACTIVITY_SQL = with_clean("SELECT avg(s_all_avg) AS average_activity FROM clean_logs")

DEPARTMENT_COUNT_SQL = with_clean("SELECT count(DISTINCT depart_id) AS n FROM clean_logs")

STUDENT_COUNT_SQL = "SELECT count(DISTINCT userid) AS n FROM user_logs"

COURSES_PER_DEPARTMENT_SQL = with_clean(
    "SELECT d.name, count(DISTINCT l.courseid) AS course_count FROM clean_logs l "
    "JOIN departments d ON l.depart_id = d.id GROUP BY d.name ORDER BY course_count DESC, d.name")

TOP_DEPARTMENT_BY_COURSES_SQL = with_clean(
    "SELECT d.name, count(DISTINCT l.courseid) AS course_count FROM clean_logs l "
    "JOIN departments d ON l.depart_id = d.id GROUP BY d.name ORDER BY course_count DESC, d.name LIMIT 1")

_SHARED = ("shared AS (SELECT courseid FROM clean_logs WHERE depart_id IS NOT NULL "
           "GROUP BY courseid HAVING count(DISTINCT depart_id) > 1)")

SHARED_COURSE_DEPARTMENTS_SQL = with_clean(
    f", {_SHARED} SELECT l.courseid, array_to_string(list_sort(list(DISTINCT d.name)), ', ') AS departments "
    "FROM clean_logs l JOIN departments d ON l.depart_id = d.id "
    "WHERE l.courseid IN (SELECT courseid FROM shared) GROUP BY l.courseid")

SHARED_COURSE_COUNT_SQL = with_clean(
    f", {_SHARED} SELECT count(*) AS n FROM (SELECT l.courseid FROM clean_logs l "
    "JOIN departments d ON l.depart_id = d.id WHERE l.courseid IN (SELECT courseid FROM shared) "
    "GROUP BY l.courseid)")

LOGS_OF_SHARED_COURSES_SQL = with_clean(
    f", {_SHARED} SELECT userid, courseid, num_week, depart_id FROM clean_logs "
    "WHERE courseid IN (SELECT courseid FROM shared)")

STUDENTS_PER_GRADE_SQL = with_clean(
    "SELECT grade AS namer_level, count(DISTINCT userid) AS count FROM clean_logs "
    "WHERE grade IN (2, 3, 4, 5) GROUP BY grade ORDER BY grade")

WEEKLY_AVERAGE_EVENTS_SQL = with_clean(
    "SELECT num_week, avg(s_all) AS avg_s_all FROM clean_logs GROUP BY num_week "
    "ORDER BY num_week NULLS LAST")

_FUNDING_LABEL = ("CASE WHEN name_osno = '1' THEN 'бюджет' WHEN name_osno = '2' THEN 'контракт' "
                  "ELSE name_osno END")

FUNDING_WEEK_ACTIVITY_SQL = with_clean(
    f"SELECT {_FUNDING_LABEL} AS name_osno, num_week AS week_number, avg(s_all) AS avg_s_all, "
    "avg(s_course_viewed) AS avg_s_course_viewed, avg(s_q_attempt_viewed) AS avg_s_q_attempt_viewed "
    "FROM clean_logs GROUP BY name_osno, num_week")

PEAK_FUNDING_WEEKS_SQL = with_clean(
    ", g AS (SELECT name_osno AS raw, num_week, avg(s_all) AS avg_s_all, "
    "avg(s_course_viewed) AS avg_s_course_viewed, avg(s_q_attempt_viewed) AS avg_s_q_attempt_viewed "
    "FROM clean_logs GROUP BY name_osno, num_week), "
    "top AS (SELECT * FROM g ORDER BY avg_s_all DESC NULLS FIRST, raw ASC NULLS LAST, num_week ASC NULLS LAST LIMIT 10) "
    "SELECT CASE WHEN raw = '1' THEN 'бюджет' WHEN raw = '2' THEN 'контракт' ELSE raw END AS name_osno, "
    "num_week AS week_number, avg_s_all, avg_s_course_viewed, avg_s_q_attempt_viewed FROM top "
    "ORDER BY week_number NULLS LAST, name_osno NULLS LAST")

LOGS_WITH_DEPARTMENT_SQL = with_clean(
    "SELECT l.userid, l.courseid, d.name AS department_name FROM clean_logs l "
    "JOIN departments d ON l.depart_id = d.id")

PREVIEW_ROWS_SQL = with_clean(
    "SELECT l.userid, l.courseid, d.name AS department_name FROM clean_logs l "
    "JOIN departments d ON l.depart_id = d.id "
    "ORDER BY userid NULLS LAST, courseid NULLS LAST, department_name NULLS LAST LIMIT 10")

LOOKUP_DEPARTMENT_NAME_SQL = (
    "SELECT m.student_id, m.course_id, m.department_id, d.name AS department_name "
    "FROM prior_performance_mart m LEFT JOIN departments d ON m.department_id = d.id")

DECODE_EDUCATION_SQL = (
    "SELECT userid, courseid, num_week, "
    "CASE WHEN leveled = '1' THEN 'бакалавриат' WHEN leveled = '2' THEN 'магистратура' ELSE 'иное' END "
    "AS education_level, "
    "CASE WHEN name_osno = '1' THEN 'бюджет' WHEN name_osno = '2' THEN 'контракт' ELSE 'иное' END "
    "AS education_base FROM user_logs")

DECODE_FUNDING_SQL = (
    f"SELECT userid, courseid, num_week, name_osno, {_FUNDING_LABEL} AS name_osno_text FROM user_logs")

MOST_ACTIVE_STUDENT_SQL = with_clean(
    "SELECT userid FROM (SELECT userid, max(s_all) AS m FROM clean_logs WHERE userid IS NOT NULL "
    "GROUP BY userid) ORDER BY m DESC NULLS FIRST, userid LIMIT 1")

TOP_DEPARTMENT_BY_GRADE_SQL = with_clean(
    ", c AS (SELECT l.grade, d.name, count(DISTINCT l.userid) AS student_count FROM clean_logs l "
    "JOIN departments d ON l.depart_id = d.id WHERE l.grade IN (5, 2) GROUP BY l.grade, d.name) "
    "SELECT grade, name, student_count FROM (SELECT *, row_number() OVER "
    "(PARTITION BY grade ORDER BY student_count DESC, name) AS rn FROM c) WHERE rn = 1"
)

DEPARTMENT_GRADE_DISTRIBUTION_SQL = with_clean(
    "SELECT d.name, l.grade, count(DISTINCT l.userid) AS students FROM clean_logs l "
    "JOIN departments d ON l.depart_id = d.id WHERE l.grade IN (2, 3, 4, 5) GROUP BY d.name, l.grade")

COURSE_WEEK_ENGAGEMENT_SQL = with_clean(
    "SELECT courseid, num_week, count(*) AS log_rows, "
    "count(DISTINCT CASE WHEN s_all > 0 THEN userid END) AS active_students, "
    "CAST(sum(s_all) AS BIGINT) AS total_events FROM clean_logs "
    "WHERE courseid IS NOT NULL AND num_week IS NOT NULL GROUP BY courseid, num_week")

TOP_COURSES_BY_ACTIVITY_SQL = with_clean(
    "SELECT courseid, CAST(sum(s_all) AS BIGINT) AS total_events FROM clean_logs "
    "WHERE courseid IS NOT NULL GROUP BY courseid HAVING sum(s_all) IS NOT NULL "
    "ORDER BY total_events DESC, courseid LIMIT 20")

LATE_EXPORT_SHARE_SQL = (
    "SELECT num_week, count(*) AS rows, "
    "count(*) FILTER (WHERE exported_at >= CAST(DATE '2025-12-29' + 7 * num_week + 1 AS TIMESTAMP)) "
    "AS late_rows FROM user_logs WHERE num_week BETWEEN 1 AND 53 GROUP BY num_week")

LATEST_LOG_EXPORT_SQL = with_clean(
    "SELECT userid, courseid, num_week, s_all, grade, depart_id, exported_at FROM ("
    "SELECT *, row_number() OVER (PARTITION BY userid, courseid, num_week ORDER BY exported_at DESC, "
    "s_all DESC NULLS LAST, grade DESC NULLS LAST, depart_id DESC NULLS LAST) AS rn FROM clean_logs "
    "WHERE userid IS NOT NULL AND courseid IS NOT NULL AND num_week IS NOT NULL) WHERE rn = 1")

DEPARTMENT_WEEKLY_TREND_SQL = with_clean(
    ", per AS (SELECT d.name, l.num_week, count(DISTINCT CASE WHEN l.s_all > 0 THEN l.userid END) AS active_students, "
    "CAST(sum(l.s_all) AS BIGINT) AS total_events FROM clean_logs l JOIN departments d ON l.depart_id = d.id "
    "WHERE l.num_week IS NOT NULL GROUP BY d.name, l.num_week) "
    "SELECT name, num_week, active_students, total_events, avg(total_events) OVER (PARTITION BY name "
    "ORDER BY num_week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS moving_avg_events FROM per")

COURSE_RETENTION_SQL = with_clean(
    ", act AS (SELECT DISTINCT courseid, num_week, userid FROM clean_logs WHERE userid IS NOT NULL "
    "AND courseid IS NOT NULL AND num_week IS NOT NULL AND s_all > 0), "
    "last AS (SELECT courseid, max(num_week) AS num_week FROM act GROUP BY courseid, userid) "
    "SELECT a.courseid, a.num_week, count(*) AS active_students, "
    "(SELECT count(*) FROM last l WHERE l.courseid = a.courseid AND l.num_week = a.num_week) AS last_seen_students "
    "FROM act a GROUP BY a.courseid, a.num_week")
