"""Queries over the student marts and the per-pair metrics that fill them.

Mart builds take a ``run_ts`` (the ``last_update`` stamp). These entry points use the latest
export time found in the logs, so a rebuild over the same logs is reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnmart.jobs.oracle import RUN_TS, ratio2, with_clean
from learnmart.operators import cleaning, metrics
from learnmart.operators.constraints import check_constraints
from learnmart.operators.ranking import with_percent_rank
from learnmart.plans import marts, runs
from learnmart.session import cut_lineage, scratch_path
from learnmart.sources.tables import read_table


def _raw(spark, d):
    return read_table(spark, d, "user_logs")


def _inputs(spark: SparkSession, d: str):
    raw = _raw(spark, d)
    return cleaning.clean_user_logs(raw), marts.default_run_ts(raw)


def activity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student and course, the sums of the five activity counters."""
    return metrics.activity_totals(cleaning.clean_user_logs(_raw(spark, tables_dir)))


def avg_weekly_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student and course, total events over distinct weeks present, two places."""
    return metrics.avg_weekly_events(cleaning.clean_user_logs(_raw(spark, tables_dir)))


def consistency_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student and course, the share of present weeks with any activity."""
    return metrics.consistency_score(cleaning.clean_user_logs(_raw(spark, tables_dir)))


def latest_graded_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student and course, department, semester, year and grade of the latest graded row."""
    return metrics.latest_graded_record(cleaning.clean_user_logs(_raw(spark, tables_dir)))


def education_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student and course, the education level and funding labels of the latest row."""
    return metrics.education_profile(_raw(spark, tables_dir))


def peak_activity_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student and course, the week of the busiest single row."""
    return metrics.peak_activity_week(cleaning.clean_user_logs(_raw(spark, tables_dir)))


def grade_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of grade changes between consecutive graded weeks, per from and to grade."""
    return metrics.grade_transitions(cleaning.clean_user_logs(_raw(spark, tables_dir)))


def engagement_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student and course: active weeks and the longest run of consecutive active weeks."""
    return metrics.engagement_streaks(cleaning.clean_user_logs(_raw(spark, tables_dir)))


def activity_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-graded pairs with their total events, exact global percent rank and band."""
    p = metrics.pair_profile(cleaning.clean_user_logs(_raw(spark, tables_dir)))
    rows = p.where(F.col("latest").isNotNull()).select("userid", "courseid", "total_events")
    rows = cut_lineage(rows)
    return with_percent_rank(rows, "total_events").select(
        "userid", "courseid", "total_events", "percent_rank", "activity_category")


def student_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest-grade student mart over graded rows, valid grades only."""
    clean, run_ts = _inputs(spark, tables_dir)
    return marts.student_mart(clean, run_ts)


def nightly_student_mart_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the recomputed mart into the stored student mart and publish it; returns the new version."""
    warehouse, raw = scratch_path(spark, "warehouse"), _raw(spark, tables_dir)
    table = runs.student_mart_table(spark, warehouse)
    table.publish(read_table(spark, tables_dir, "prior_student_mart"), checks=runs.grade_check())
    runs.nightly_student_mart_job(spark, raw, warehouse, marts.default_run_ts(raw))
    return table.read()


def insert_missing_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored student mart plus freshly computed rows for keys it lacks."""
    clean, run_ts = _inputs(spark, tables_dir)
    return marts.insert_missing_pairs(read_table(spark, tables_dir, "prior_student_mart"), clean, run_ts)


def check_mart_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation counts of the stored student mart's key, NOT NULL and grade rules."""
    mart = read_table(spark, tables_dir, "prior_student_mart")
    return check_constraints(mart, marts.MART_KEYS,
                             checks={"final_grade_check": F.col("final_grade").isin(2, 3, 4, 5)})


def performance_mart_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the 19-column student performance mart from all logs and publish it; returns the new version."""
    warehouse, raw = scratch_path(spark, "warehouse"), _raw(spark, tables_dir)
    runs.rebuild_performance_mart_job(spark, raw, read_table(spark, tables_dir, "departments"), warehouse,
                                      marts.default_run_ts(raw))
    return runs.performance_mart_table(spark, warehouse).read()


def performance_mart_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add new pairs to the stored performance mart, update and re-rank it; returns the new version."""
    warehouse, raw = scratch_path(spark, "warehouse"), _raw(spark, tables_dir)
    table = runs.performance_mart_table(spark, warehouse)
    table.publish(read_table(spark, tables_dir, "prior_performance_mart"))
    runs.refresh_performance_mart_job(spark, raw, read_table(spark, tables_dir, "departments"), warehouse,
                                      marts.default_run_ts(raw))
    return table.read()


def mart_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs added, removed or regraded between the stored performance mart and a rebuild."""
    clean = cleaning.clean_user_logs(_raw(spark, tables_dir))
    return marts.mart_drift_report(read_table(spark, tables_dir, "prior_performance_mart"), clean)


def highest_vs_latest_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose highest valid grade and latest grade differ."""
    return marts.highest_vs_latest_grade(cleaning.clean_user_logs(_raw(spark, tables_dir)))


def performance_band_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs and mean final grade per department name and activity band of the rebuilt mart."""
    mart = performance_mart_rebuild(spark, tables_dir)
    return (mart.groupBy("department_name", "activity_category")
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg("final_grade").alias("avg_final_grade")))


def grade_vs_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs, mean total events and mean consistency per final grade of the rebuilt mart.

    Neither needs the activity band, so the unranked mart rows are used.
    """
    clean, run_ts = _inputs(spark, tables_dir)
    mart = marts.unranked_performance_mart(clean, read_table(spark, tables_dir, "departments"), run_ts)
    return (mart.groupBy("final_grade")
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg("total_events").alias("avg_total_events"),
                 F.avg(F.col("consistency_score").cast("double")).alias("avg_consistency")))


# DuckDB SQL (tables as views under their names) stating what the queries return.

_VALID_PAIR = "userid IS NOT NULL AND courseid IS NOT NULL"

_PAIR_CTES = (
    f", latest AS (SELECT userid, courseid, depart_id AS department_id, num_sem AS semester, "
    f"kurs AS course_year, grade AS final_grade FROM (SELECT *, row_number() OVER (PARTITION BY userid, courseid "
    f"ORDER BY num_week DESC NULLS FIRST, grade DESC NULLS LAST, depart_id DESC NULLS LAST, "
    f"num_sem DESC NULLS LAST, kurs DESC NULLS LAST) AS rn FROM clean_logs WHERE {_VALID_PAIR} "
    f"AND grade IS NOT NULL) WHERE rn = 1), "
    f"totals AS (SELECT userid, courseid, CAST(sum(s_all) AS BIGINT) AS total_events, "
    f"CAST(sum(s_course_viewed) AS BIGINT) AS total_course_views, "
    f"CAST(sum(s_q_attempt_viewed) AS BIGINT) AS total_quiz_views, "
    f"CAST(sum(s_a_course_module_viewed) AS BIGINT) AS total_module_views, "
    f"CAST(sum(s_a_submission_status_viewed) AS BIGINT) AS total_submissions, "
    f"count(DISTINCT num_week) AS weeks, count(DISTINCT CASE WHEN s_all > 0 THEN num_week END) AS active_weeks "
    f"FROM clean_logs WHERE {_VALID_PAIR} GROUP BY userid, courseid), "
    f"edu AS (SELECT userid, courseid, "
    f"CASE WHEN leveled = '1' THEN 'бакалавриат' WHEN leveled = '2' THEN 'магистратура' ELSE 'иное' END AS education_level, "
    f"CASE WHEN name_osno = '1' THEN 'бюджет' WHEN name_osno = '2' THEN 'контракт' ELSE 'иное' END AS education_base "
    f"FROM (SELECT *, row_number() OVER (PARTITION BY userid, courseid ORDER BY num_week DESC NULLS FIRST, "
    f"leveled DESC NULLS LAST, name_osno DESC NULLS LAST) AS rn FROM clean_logs WHERE {_VALID_PAIR}) WHERE rn = 1), "
    f"peak AS (SELECT userid, courseid, num_week AS peak_activity_week FROM (SELECT *, row_number() OVER "
    f"(PARTITION BY userid, courseid ORDER BY s_all DESC NULLS FIRST, num_week ASC NULLS LAST) AS rn "
    f"FROM clean_logs WHERE {_VALID_PAIR}) WHERE rn = 1), "
    f"metrics AS (SELECT t.userid, t.courseid, e.education_level, e.education_base, t.total_events, "
    f"{ratio2('t.total_events', 't.weeks', 10)} AS avg_weekly_events, t.total_course_views, t.total_quiz_views, "
    f"t.total_module_views, t.total_submissions, p.peak_activity_week, "
    f"{ratio2('t.active_weeks', 't.weeks', 5)} AS consistency_score "
    f"FROM totals t JOIN edu e USING (userid, courseid) JOIN peak p USING (userid, courseid))"
)

_BAND = ("CASE WHEN {r} <= 0.25 THEN 'низкая' WHEN {r} <= 0.75 THEN 'средняя' ELSE 'высокая' END")

ACTIVITY_TOTALS_SQL = with_clean(
    _PAIR_CTES + " SELECT userid, courseid, total_events, total_course_views, total_quiz_views, "
    "total_module_views, total_submissions FROM totals")

AVG_WEEKLY_EVENTS_SQL = with_clean(_PAIR_CTES + " SELECT userid, courseid, avg_weekly_events FROM metrics")

CONSISTENCY_SCORE_SQL = with_clean(_PAIR_CTES + " SELECT userid, courseid, consistency_score FROM metrics")

LATEST_GRADED_RECORD_SQL = with_clean(_PAIR_CTES + " SELECT * FROM latest")

PEAK_ACTIVITY_WEEK_SQL = with_clean(_PAIR_CTES + " SELECT * FROM peak")

EDUCATION_PROFILE_SQL = (
    "SELECT userid, courseid, "
    "CASE WHEN leveled = '1' THEN 'бакалавриат' WHEN leveled = '2' THEN 'магистратура' ELSE 'иное' END AS education_level, "
    "CASE WHEN name_osno = '1' THEN 'бюджет' WHEN name_osno = '2' THEN 'контракт' ELSE 'иное' END AS education_base "
    "FROM (SELECT *, row_number() OVER (PARTITION BY userid, courseid ORDER BY num_week DESC NULLS FIRST, "
    f"leveled DESC NULLS LAST, name_osno DESC NULLS LAST) AS rn FROM user_logs WHERE {_VALID_PAIR}) WHERE rn = 1")

ACTIVITY_CATEGORY_SQL = with_clean(
    _PAIR_CTES + ", ranked AS (SELECT l.userid, l.courseid, t.total_events, "
    "percent_rank() OVER (ORDER BY t.total_events ASC NULLS LAST) AS percent_rank "
    "FROM latest l JOIN totals t USING (userid, courseid)) "
    f"SELECT userid, courseid, total_events, percent_rank, {_BAND.format(r='percent_rank')} AS activity_category FROM ranked")

_STUDENT_MART = (
    "SELECT userid AS student_id, courseid AS course_id, max(depart_id) AS department_id, "
    "max(num_sem) AS semester, max(kurs) AS course_year, max(grade) AS final_grade, "
    f"{RUN_TS} AS last_update FROM clean_logs WHERE {_VALID_PAIR} AND grade IS NOT NULL "
    "GROUP BY userid, courseid HAVING max(grade) IN (2, 3, 4, 5)")

STUDENT_MART_SQL = with_clean(_STUDENT_MART)

NIGHTLY_STUDENT_MART_REFRESH_SQL = with_clean(
    f", m AS ({_STUDENT_MART}) SELECT * FROM prior_student_mart p WHERE NOT EXISTS "
    "(SELECT 1 FROM m WHERE m.student_id = p.student_id AND m.course_id = p.course_id) "
    "UNION ALL SELECT * FROM m")

INSERT_MISSING_PAIRS_SQL = with_clean(
    f", m AS ({_STUDENT_MART}) SELECT * FROM prior_student_mart UNION ALL SELECT * FROM m WHERE NOT EXISTS "
    "(SELECT 1 FROM prior_student_mart p WHERE m.student_id = p.student_id AND m.course_id = p.course_id)")

CHECK_MART_CONSTRAINTS_SQL = (
    "WITH k AS (SELECT student_id, course_id, count(*) AS n FROM prior_student_mart GROUP BY ALL) "
    "SELECT 'primary_key' AS rule, CAST(coalesce(sum(n) FILTER (WHERE n > 1 OR student_id IS NULL "
    "OR course_id IS NULL), 0) AS BIGINT) AS violations FROM k "
    "UNION ALL SELECT 'student_id_not_null', count(*) FILTER (WHERE student_id IS NULL) FROM prior_student_mart "
    "UNION ALL SELECT 'course_id_not_null', count(*) FILTER (WHERE course_id IS NULL) FROM prior_student_mart "
    "UNION ALL SELECT 'final_grade_check', count(*) FILTER (WHERE final_grade NOT IN (2, 3, 4, 5)) "
    "FROM prior_student_mart")

_REBUILD = (
    "SELECT l.userid AS student_id, l.courseid AS course_id, l.department_id, d.name AS department_name, "
    "m.education_level, m.education_base, l.semester, l.course_year, l.final_grade, m.total_events, "
    "m.avg_weekly_events, m.total_course_views, m.total_quiz_views, m.total_module_views, m.total_submissions, "
    "m.peak_activity_week, m.consistency_score, "
    + _BAND.format(r="percent_rank() OVER (ORDER BY m.total_events ASC NULLS LAST)")
    + f" AS activity_category, {RUN_TS} AS last_update "
    "FROM latest l JOIN metrics m USING (userid, courseid) LEFT JOIN departments d ON l.department_id = d.id")

PERFORMANCE_MART_REBUILD_SQL = with_clean(_PAIR_CTES + " " + _REBUILD)

PERFORMANCE_MART_REFRESH_SQL = with_clean(
    _PAIR_CTES + ", j AS (SELECT coalesce(e.student_id, m.userid) AS student_id, "
    "coalesce(e.course_id, m.courseid) AS course_id, e.student_id IS NULL AS is_new, m.userid IS NOT NULL AS has_logs, "
    "e.*, m.education_level AS n_education_level, m.education_base AS n_education_base, "
    "m.total_events AS n_total_events, m.avg_weekly_events AS n_avg_weekly_events, "
    "m.total_course_views AS n_total_course_views, m.total_quiz_views AS n_total_quiz_views, "
    "m.total_module_views AS n_total_module_views, m.total_submissions AS n_total_submissions, "
    "m.peak_activity_week AS n_peak_activity_week, m.consistency_score AS n_consistency_score, "
    "l.department_id AS l_department_id, l.semester AS l_semester, l.course_year AS l_course_year, "
    "l.final_grade AS l_final_grade, l.userid IS NOT NULL AS has_latest "
    "FROM prior_performance_mart e FULL OUTER JOIN metrics m ON e.student_id = m.userid AND e.course_id = m.courseid "
    "LEFT JOIN latest l ON l.userid = m.userid AND l.courseid = m.courseid), "
    "r AS (SELECT j.student_id AS sid, j.course_id AS cid, "
    "CASE WHEN is_new THEN l_department_id ELSE department_id END AS dep, "
    "CASE WHEN is_new THEN NULL ELSE department_name END AS stored_name, "
    "CASE WHEN has_logs THEN n_education_level ELSE education_level END AS education_level, "
    "CASE WHEN has_logs THEN n_education_base ELSE education_base END AS education_base, "
    "CASE WHEN is_new THEN l_semester ELSE semester END AS semester, "
    "CASE WHEN is_new THEN l_course_year ELSE course_year END AS course_year, "
    "CASE WHEN is_new THEN l_final_grade ELSE final_grade END AS final_grade, "
    "CASE WHEN has_logs THEN n_total_events ELSE total_events END AS total_events, "
    "CASE WHEN has_logs THEN n_avg_weekly_events ELSE avg_weekly_events END AS avg_weekly_events, "
    "CASE WHEN has_logs THEN n_total_course_views ELSE total_course_views END AS total_course_views, "
    "CASE WHEN has_logs THEN n_total_quiz_views ELSE total_quiz_views END AS total_quiz_views, "
    "CASE WHEN has_logs THEN n_total_module_views ELSE total_module_views END AS total_module_views, "
    "CASE WHEN has_logs THEN n_total_submissions ELSE total_submissions END AS total_submissions, "
    "CASE WHEN has_logs THEN n_peak_activity_week ELSE peak_activity_week END AS peak_activity_week, "
    "CASE WHEN has_logs THEN n_consistency_score ELSE consistency_score END AS consistency_score, "
    f"CASE WHEN is_new THEN {RUN_TS} ELSE last_update END AS last_update "
    "FROM j WHERE NOT is_new OR has_latest) "
    "SELECT sid AS student_id, cid AS course_id, dep AS department_id, coalesce(d.name, stored_name) AS department_name, "
    "education_level, education_base, semester, course_year, final_grade, total_events, avg_weekly_events, "
    "total_course_views, total_quiz_views, total_module_views, total_submissions, peak_activity_week, consistency_score, "
    + _BAND.format(r="percent_rank() OVER (ORDER BY total_events ASC NULLS LAST)")
    + " AS activity_category, last_update FROM r LEFT JOIN departments d ON r.dep = d.id")

MART_DRIFT_REPORT_SQL = with_clean(
    _PAIR_CTES + " SELECT coalesce(o.student_id, l.userid) AS student_id, coalesce(o.course_id, l.courseid) AS course_id, "
    "CASE WHEN o.student_id IS NULL THEN 'added' WHEN l.userid IS NULL THEN 'removed' ELSE 'grade_changed' END AS status, "
    "o.final_grade AS old_grade, l.final_grade AS new_grade FROM prior_performance_mart o "
    "FULL OUTER JOIN latest l ON o.student_id = l.userid AND o.course_id = l.courseid "
    "WHERE o.student_id IS NULL OR l.userid IS NULL OR o.final_grade IS DISTINCT FROM l.final_grade")

HIGHEST_VS_LATEST_GRADE_SQL = with_clean(
    _PAIR_CTES + f", m AS ({_STUDENT_MART}) SELECT m.student_id, m.course_id, m.final_grade AS highest_grade, "
    "l.final_grade AS latest_grade FROM m JOIN latest l ON m.student_id = l.userid AND m.course_id = l.courseid "
    "WHERE m.final_grade <> l.final_grade")

PERFORMANCE_BAND_BY_DEPARTMENT_SQL = with_clean(
    _PAIR_CTES + f", mart AS ({_REBUILD}) SELECT department_name, activity_category, count(*) AS pairs, "
    "avg(final_grade) AS avg_final_grade FROM mart GROUP BY department_name, activity_category")

GRADE_VS_ACTIVITY_SQL = with_clean(
    _PAIR_CTES + f", mart AS ({_REBUILD}) SELECT final_grade, count(*) AS pairs, avg(total_events) AS avg_total_events, "
    "avg(CAST(consistency_score AS DOUBLE)) AS avg_consistency FROM mart GROUP BY final_grade")

ENGAGEMENT_STREAKS_SQL = with_clean(
    ", pairs AS (SELECT DISTINCT userid, courseid FROM clean_logs WHERE userid IS NOT NULL AND courseid IS NOT NULL), "
    "act AS (SELECT DISTINCT userid, courseid, num_week FROM clean_logs WHERE userid IS NOT NULL "
    "AND courseid IS NOT NULL AND s_all > 0 AND num_week IS NOT NULL), "
    "runs AS (SELECT userid, courseid, num_week - row_number() OVER (PARTITION BY userid, courseid ORDER BY num_week) AS g "
    "FROM act), lens AS (SELECT userid, courseid, count(*) AS len FROM runs GROUP BY userid, courseid, g) "
    "SELECT p.userid, p.courseid, CAST((SELECT count(*) FROM act a WHERE a.userid = p.userid AND a.courseid = p.courseid) "
    "AS INTEGER) AS active_weeks, CAST(coalesce((SELECT max(len) FROM lens l WHERE l.userid = p.userid "
    "AND l.courseid = p.courseid), 0) AS INTEGER) AS longest_streak FROM pairs p")

GRADE_TRANSITIONS_SQL = with_clean(
    ", weekly AS (SELECT userid, courseid, num_week, max(grade) AS grade FROM clean_logs "
    "WHERE userid IS NOT NULL AND courseid IS NOT NULL AND num_week IS NOT NULL AND grade IS NOT NULL "
    "GROUP BY userid, courseid, num_week), "
    "steps AS (SELECT userid, lag(grade) OVER (PARTITION BY userid, courseid ORDER BY num_week) AS from_grade, "
    "grade AS to_grade FROM weekly) "
    "SELECT from_grade, to_grade, count(*) AS transitions, count(DISTINCT userid) AS students "
    "FROM steps WHERE from_grade IS NOT NULL GROUP BY from_grade, to_grade")
