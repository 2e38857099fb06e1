"""Rows that reports must keep, and inputs that must be refused. All values are made up."""

import pytest

from learnmart.operators import reports
from learnmart.operators.merge import upsert
from learnmart.plans import skills
from learnmart.sources.tables import read_table


@pytest.fixture
def departments(spark):
    return spark.createDataFrame([(1, "A"), (2, "B")], "id int, name string")


def test_department_without_courses_counts_zero(spark, departments):
    clean = spark.createDataFrame([(1, None), (1, None), (2, 7)], "depart_id int, courseid int")
    assert [tuple(r) for r in reports.courses_per_department(clean, departments).collect()] == [("B", 1), ("A", 0)]
    only = reports.top_department_by_courses(clean.where("depart_id = 1"), departments)
    assert [tuple(r) for r in only.collect()] == [("A", 0)]


def test_grade_without_students_has_a_row(spark, departments):
    clean = spark.createDataFrame([(5, 1, None), (2, 2, 9)], "grade int, depart_id int, userid long")
    found = {tuple(r) for r in reports.top_department_by_grade(clean, departments).collect()}
    assert found == {(5, "A", 0), (2, "B", 1)}


def test_upsert_reads_each_side_once(spark, tmp_path):
    spark.createDataFrame([(1, "old"), (2, "old"), (None, "old")], "k int, v string").write.parquet(str(tmp_path / "old"))
    spark.createDataFrame([(2, "new"), (3, "new"), (None, "new")], "k int, v string").write.parquet(str(tmp_path / "new"))
    merged = upsert(spark.read.parquet(str(tmp_path / "old")), spark.read.parquet(str(tmp_path / "new")), ["k"])
    assert sorted(map(str, merged.collect())) == sorted(map(str, [
        *spark.createDataFrame([(1, "old"), (2, "new"), (3, "new"), (None, "old"), (None, "new")], "k int, v string").collect()]))
    assert merged._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 2


def test_unknown_requirement_is_refused(spark):
    one = lambda name: spark.createDataFrame([(1,)], f"{name} int")
    with pytest.raises(skills.DanglingReference):
        skills.check_requirement_ids(
            spark.createDataFrame([(1, 1)], "competency_id int, knowledge_id int"),
            spark.createDataFrame([(1, 42)], "position_id int, competency_id int"),
            one("knowledge_id"), one("competency_id"), one("position_id"))


def test_renamed_column_is_refused(spark, tmp_path):
    spark.createDataFrame([(1, "A")], "id int, title string").write.parquet(str(tmp_path / "departments.parquet"))
    with pytest.raises(ValueError, match="name"):
        read_table(spark, str(tmp_path), "departments")
