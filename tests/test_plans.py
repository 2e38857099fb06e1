"""Plan checks: built-in expressions only, filters and column pruning reach the scan, and the
mart's ranking never gathers rows into one partition."""

import datetime

import pytest

from learnmart.jobs import logs, marts, skills
from learnmart.operators import cleaning
from learnmart.plans import marts as mart_plans
from learnmart.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def clean_logs(spark, tables):
    return cleaning.clean_user_logs(read_table(spark, tables, "user_logs"))


def latest_exports(spark, tables):
    return cleaning.latest_log_export(clean_logs(spark, tables))


QUERIES = [logs.courses_per_department, logs.course_week_engagement, logs.top_department_by_grade,
           latest_exports, marts.student_mart, marts.activity_totals, marts.mart_drift_report,
           skills.infer_positions, skills.competency_gaps, skills.validate_positions]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", QUERIES, ids=[f.__name__ for f in QUERIES])
def test_no_python_in_plans(spark, sf_dir, fn):
    plan = plan_of(fn(spark, sf_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = plan_of(logs.course_week_engagement(spark, sf_dir))
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "name_vatt" not in read and "date_vatt" not in read and "exported_at" not in read


def test_flagship_bands_rows_by_projection(spark, sf_dir):
    plan = plan_of(mart_plans.performance_mart(clean_logs(spark, sf_dir), read_table(spark, sf_dir, "departments"),
                                               datetime.datetime(2026, 6, 1)))
    assert "Window" not in plan and "Exchange" not in plan


def test_upsert_reads_each_table_once(spark, sf_dir):
    plan = plan_of(mart_plans.refresh_student_mart(read_table(spark, sf_dir, "prior_student_mart"),
                                                   clean_logs(spark, sf_dir), datetime.datetime(2026, 6, 1)))
    assert plan.count("FileScan") == 2
