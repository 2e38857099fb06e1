"""Declared schemas of every table the jobs read or write.

Declaring them (instead of inferring) keeps ids integral, makes the scans cheaper and makes a
file with the wrong column types fail at read time rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

AVG_COLUMNS = [
    "s_all_avg",
    "s_course_viewed_avg",
    "s_q_attempt_viewed_avg",
    "s_a_course_module_viewed_avg",
    "s_a_submission_status_viewed_avg",
]

COUNTER_COLUMNS = [
    "s_all",
    "s_course_viewed",
    "s_q_attempt_viewed",
    "s_a_course_module_viewed",
    "s_a_submission_status_viewed",
]

RAW_USER_LOGS = T.StructType([
    T.StructField("courseid", T.IntegerType()),
    T.StructField("userid", T.LongType()),
    T.StructField("num_week", T.IntegerType()),
    T.StructField("s_all", T.IntegerType()),
    T.StructField("s_all_avg", T.StringType()),
    T.StructField("s_course_viewed", T.IntegerType()),
    T.StructField("s_course_viewed_avg", T.StringType()),
    T.StructField("s_q_attempt_viewed", T.IntegerType()),
    T.StructField("s_q_attempt_viewed_avg", T.StringType()),
    T.StructField("s_a_course_module_viewed", T.IntegerType()),
    T.StructField("s_a_course_module_viewed_avg", T.StringType()),
    T.StructField("s_a_submission_status_viewed", T.IntegerType()),
    T.StructField("s_a_submission_status_viewed_avg", T.StringType()),
    T.StructField("namer_level", T.StringType()),
    T.StructField("name_vatt", T.StringType()),
    T.StructField("depart", T.StringType()),
    T.StructField("name_osno", T.StringType()),
    T.StructField("name_formopril", T.StringType()),
    T.StructField("leveled", T.StringType()),
    T.StructField("num_sem", T.IntegerType()),
    T.StructField("kurs", T.IntegerType()),
    T.StructField("date_vatt", T.StringType()),
    T.StructField("exported_at", T.TimestampNTZType()),
])

CLEAN_USER_LOGS = T.StructType([
    T.StructField("courseid", T.IntegerType()),
    T.StructField("userid", T.LongType()),
    T.StructField("num_week", T.IntegerType()),
    T.StructField("s_all", T.IntegerType()),
    T.StructField("s_all_avg", T.DoubleType()),
    T.StructField("s_course_viewed", T.IntegerType()),
    T.StructField("s_course_viewed_avg", T.DoubleType()),
    T.StructField("s_q_attempt_viewed", T.IntegerType()),
    T.StructField("s_q_attempt_viewed_avg", T.DoubleType()),
    T.StructField("s_a_course_module_viewed", T.IntegerType()),
    T.StructField("s_a_course_module_viewed_avg", T.DoubleType()),
    T.StructField("s_a_submission_status_viewed", T.IntegerType()),
    T.StructField("s_a_submission_status_viewed_avg", T.DoubleType()),
    T.StructField("grade", T.IntegerType()),
    T.StructField("name_vatt", T.StringType()),
    T.StructField("depart_id", T.IntegerType()),
    T.StructField("name_osno", T.StringType()),
    T.StructField("name_formopril", T.StringType()),
    T.StructField("leveled", T.StringType()),
    T.StructField("num_sem", T.IntegerType()),
    T.StructField("kurs", T.IntegerType()),
    T.StructField("date_vatt", T.StringType()),
    T.StructField("exported_at", T.TimestampNTZType()),
])

QUARANTINE = T.StructType([
    T.StructField("userid", T.LongType()),
    T.StructField("courseid", T.IntegerType()),
    T.StructField("num_week", T.IntegerType()),
    T.StructField("exported_at", T.TimestampNTZType()),
    T.StructField("bad_column", T.StringType()),
    T.StructField("bad_value", T.StringType()),
])

DEPARTMENTS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

STUDENT_MART = T.StructType([
    T.StructField("student_id", T.LongType()),
    T.StructField("course_id", T.IntegerType()),
    T.StructField("department_id", T.IntegerType()),
    T.StructField("semester", T.IntegerType()),
    T.StructField("course_year", T.IntegerType()),
    T.StructField("final_grade", T.IntegerType()),
    T.StructField("last_update", T.TimestampNTZType()),
])

# The student mart with each pair's maxima over all rows merged so far.
STUDENT_MART_STATE = T.StructType([
    *STUDENT_MART.fields,
    T.StructField("seen_department_id", T.IntegerType()),
    T.StructField("seen_semester", T.IntegerType()),
    T.StructField("seen_course_year", T.IntegerType()),
    T.StructField("seen_final_grade", T.IntegerType()),
])

STUDENT_MART_HISTORY = T.StructType([
    T.StructField("student_id", T.LongType()),
    T.StructField("course_id", T.IntegerType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()),
    T.StructField("department_id", T.IntegerType()),
    T.StructField("semester", T.IntegerType()),
    T.StructField("course_year", T.IntegerType()),
    T.StructField("final_grade", T.IntegerType()),
])

STUDENT_SUMMARY = T.StructType([
    T.StructField("student_id", T.LongType()),
    T.StructField("courses", T.LongType()),
    T.StructField("graded_courses", T.LongType()),
    T.StructField("failed_courses", T.LongType()),
    T.StructField("mean_grade", T.DoubleType()),
    T.StructField("total_events", T.LongType()),
])

PERFORMANCE_MART = T.StructType([
    T.StructField("student_id", T.LongType()),
    T.StructField("course_id", T.IntegerType()),
    T.StructField("department_id", T.IntegerType()),
    T.StructField("department_name", T.StringType()),
    T.StructField("education_level", T.StringType()),
    T.StructField("education_base", T.StringType()),
    T.StructField("semester", T.IntegerType()),
    T.StructField("course_year", T.IntegerType()),
    T.StructField("final_grade", T.IntegerType()),
    T.StructField("total_events", T.LongType()),
    T.StructField("avg_weekly_events", T.DecimalType(10, 2)),
    T.StructField("total_course_views", T.LongType()),
    T.StructField("total_quiz_views", T.LongType()),
    T.StructField("total_module_views", T.LongType()),
    T.StructField("total_submissions", T.LongType()),
    T.StructField("peak_activity_week", T.IntegerType()),
    T.StructField("consistency_score", T.DecimalType(5, 2)),
    T.StructField("activity_category", T.StringType()),
    T.StructField("last_update", T.TimestampNTZType()),
])

KNOWLEDGE = T.StructType([
    T.StructField("knowledge_id", T.IntegerType()),
    T.StructField("knowledge_name", T.StringType()),
])
COMPETENCIES = T.StructType([
    T.StructField("competency_id", T.IntegerType()),
    T.StructField("competency_name", T.StringType()),
])
POSITIONS = T.StructType([
    T.StructField("position_id", T.IntegerType()),
    T.StructField("position_name", T.StringType()),
])
COMPETENCY_KNOWLEDGE = T.StructType([
    T.StructField("competency_id", T.IntegerType()),
    T.StructField("knowledge_id", T.IntegerType()),
])
POSITION_COMPETENCY = T.StructType([
    T.StructField("position_id", T.IntegerType()),
    T.StructField("competency_id", T.IntegerType()),
])
EMPLOYEES = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("knowledge_id", T.IntegerType()),
])
POSITION_ASSIGNMENTS = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("position_id", T.IntegerType()),
    T.StructField("assigned_at", T.TimestampNTZType()),
])
GRAPH_EDITS = T.StructType([
    T.StructField("edit_id", T.LongType()),
    T.StructField("edit_kind", T.StringType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("position_id", T.IntegerType()),
    T.StructField("competency_id", T.IntegerType()),
    T.StructField("knowledge_id", T.IntegerType()),
    T.StructField("edited_at", T.TimestampNTZType()),
])

TABLE_SCHEMAS = {
    "user_logs": RAW_USER_LOGS,
    "departments": DEPARTMENTS,
    "prior_student_mart": STUDENT_MART,
    "prior_performance_mart": PERFORMANCE_MART,
    "knowledge": KNOWLEDGE,
    "competencies": COMPETENCIES,
    "positions": POSITIONS,
    "competency_knowledge": COMPETENCY_KNOWLEDGE,
    "position_competency": POSITION_COMPETENCY,
    "employees": EMPLOYEES,
    "position_assignments": POSITION_ASSIGNMENTS,
    "graph_edits": GRAPH_EDITS,
}

SKILLS_TABLES = ["knowledge", "competencies", "positions", "competency_knowledge",
                 "position_competency", "employees"]
