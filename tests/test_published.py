"""Queries that load, clean or refresh leave their tables in the shared folder."""

import os

import pytest

from learnmart.jobs import history, logs, marts, skills
from learnmart.plans import runs
from learnmart.session import shared_dir
from learnmart.sources.tables import read_table


@pytest.fixture
def new_folder(spark):
    """Names the one folder for a purpose that appeared since the test began."""
    before = set(os.listdir(shared_dir(spark)))

    def find(purpose):
        name, = [f for f in set(os.listdir(shared_dir(spark))) - before if f.startswith(f"learnmart-{purpose}-")]
        return os.path.join(shared_dir(spark), name)

    return find


def test_cleaning_writes_clean_and_rejected_rows(spark, sf_dir, new_folder):
    clean = logs.clean_user_logs(spark, sf_dir)
    rejected = spark.read.parquet(f"{new_folder('clean-logs')}/quarantine")
    assert clean.count() + rejected.count() == read_table(spark, sf_dir, "user_logs").count()
    assert rejected.where("bad_column IS NULL").isEmpty()


@pytest.mark.parametrize("query,table,versions", [
    (marts.performance_mart_rebuild, runs.performance_mart_table, 2),
    (marts.performance_mart_refresh, runs.performance_mart_table, 2),
    (marts.nightly_student_mart_refresh, runs.student_mart_table, 2)])
def test_marts_are_published_as_new_versions(spark, sf_dir, new_folder, query, table, versions):
    rows = query(spark, sf_dir).count()
    published = table(spark, new_folder("warehouse"))
    assert published.read().count() == rows
    assert len(os.listdir(f"{published.root}/versions")) == versions


def test_skills_inference_writes_every_table(spark, sf_dir, new_folder):
    skills.competency_inference(spark, sf_dir)
    assert set(os.listdir(new_folder("skills-inference"))) == {
        "employee_competencies", "employee_positions", "assignment_violations", "competency_gaps", "position_gaps",
        "employee_summary"}


def test_refreshed_performance_mart_is_checked_by_seven_rules(spark, sf_dir):
    assert [tuple(r) for r in history.check_performance_mart(spark, sf_dir).collect()] == [(rule, 0) for rule in (
        "primary_key", "student_id_not_null", "course_id_not_null", "department_name_length", "education_level_length",
        "education_base_length", "activity_category_length")]
