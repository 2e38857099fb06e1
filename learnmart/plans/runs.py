"""The scheduled jobs: compute, validate and publish.

Each job reads its inputs, computes the new table as a DataFrame, and publishes it as one
snapshot (``plans.publish.SnapshotTable``): the table is created if absent, the new version is
validated (unique, non-NULL keys plus the table's own checks) before it becomes visible, and a
failure raises and leaves the previous version readable. Returned counts are read back from
what was written.
"""

from __future__ import annotations

import datetime
import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnmart.operators.cleaning import VALID_GRADES, clean_user_logs
from learnmart.operators.merge import upsert
from learnmart.plans import history, marts, skills
from learnmart.plans.publish import SnapshotTable, mart_root
from learnmart.session import cut_lineage
from learnmart.sources.schemas import (PERFORMANCE_MART, STUDENT_MART, STUDENT_MART_HISTORY, STUDENT_MART_STATE,
                                       STUDENT_SUMMARY)

MART_NAMESPACE = "dmr"
STUDENT_MART_TABLE = "analytics_student"
PERFORMANCE_MART_TABLE = "analytics_student_performance"
STUDENT_STATE_TABLE = "analytics_student_incremental"
STUDENT_HISTORY_TABLE = "analytics_student_history"
STUDENT_SUMMARY_TABLE = "analytics_student_summary"


def grade_check() -> dict:
    """The student mart's CHECK constraint: a final grade is NULL or 2..5."""
    return {"final_grade_check": F.col("final_grade").isin(list(VALID_GRADES))}


def text_lengths() -> dict:
    """How long the performance mart's texts may be; spaces beyond the limit don't count."""
    longest = {"department_name": 255, "education_level": 255, "education_base": 255, "activity_category": 50}
    return {f"{name}_length": F.char_length(F.rtrim(name)) <= length for name, length in longest.items()}


def now() -> datetime.datetime:
    return datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)


def student_mart_table(spark: SparkSession, warehouse: str) -> SnapshotTable:
    return SnapshotTable(spark, mart_root(warehouse, MART_NAMESPACE, STUDENT_MART_TABLE),
                         STUDENT_MART, marts.MART_KEYS)


def performance_mart_table(spark: SparkSession, warehouse: str) -> SnapshotTable:
    return SnapshotTable(spark, mart_root(warehouse, MART_NAMESPACE, PERFORMANCE_MART_TABLE),
                         PERFORMANCE_MART, marts.MART_KEYS)


def student_mart_state_table(spark: SparkSession, warehouse: str) -> SnapshotTable:
    return SnapshotTable(spark, mart_root(warehouse, MART_NAMESPACE, STUDENT_STATE_TABLE),
                         STUDENT_MART_STATE, marts.MART_KEYS)


def student_mart_history_table(spark: SparkSession, warehouse: str) -> SnapshotTable:
    return SnapshotTable(spark, mart_root(warehouse, MART_NAMESPACE, STUDENT_HISTORY_TABLE),
                         STUDENT_MART_HISTORY, [*marts.MART_KEYS, "valid_from"])


def student_summary_table(spark: SparkSession, warehouse: str) -> SnapshotTable:
    return SnapshotTable(spark, mart_root(warehouse, MART_NAMESPACE, STUDENT_SUMMARY_TABLE),
                         STUDENT_SUMMARY, ["student_id"])


def rebuild_performance_mart_job(spark: SparkSession, raw_logs: DataFrame, depts: DataFrame,
                                 warehouse: str, run_ts: datetime.datetime | None = None) -> int:
    """Rebuild the performance mart from all logs and publish it in one step; returns rows."""
    table = performance_mart_table(spark, warehouse)
    table.create_if_absent()
    mart = marts.performance_mart(clean_user_logs(raw_logs), depts, run_ts or now())
    return table.publish(mart, checks=text_lengths())


def refresh_performance_mart_job(spark: SparkSession, raw_logs: DataFrame, depts: DataFrame,
                                 warehouse: str, run_ts: datetime.datetime | None = None) -> int:
    """Insert-and-update refresh of the stored performance mart, published as a new version."""
    table = performance_mart_table(spark, warehouse)
    table.create_if_absent()
    refreshed = marts.refresh_performance_mart(table.read(), clean_user_logs(raw_logs), depts,
                                               run_ts or now())
    return table.publish(refreshed, checks=text_lengths())


def nightly_student_mart_job(spark: SparkSession, raw_logs: DataFrame, warehouse: str,
                             run_ts: datetime.datetime | None = None) -> dict:
    """Recompute the highest-grade mart and upsert it into the stored mart.

    Safe to rerun after a failed or stopped run: the stored version is only replaced once the
    new one is complete and valid, and with the same ``run_ts`` a rerun publishes the same rows.
    """
    table = student_mart_table(spark, warehouse)
    table.create_if_absent()
    run_ts = run_ts or now()
    clean = clean_user_logs(raw_logs)
    recomputed = cut_lineage(marts.student_mart(clean, run_ts), "student-mart")
    merged = upsert(table.read().select(*marts.STUDENT_MART_COLUMNS), recomputed, marts.MART_KEYS)
    return {"rows": table.publish(merged, checks=grade_check()), "upserted": recomputed.count()}


def incremental_student_mart_job(spark: SparkSession, exports: DataFrame, warehouse: str,
                                 until: datetime.datetime | None = None) -> int:
    """Merge the exports that came in since the last merged night into the student mart.

    ``exports`` is the table that ``plans.ingest.archive_exports_job`` keeps, with one folder per day:
    only the folders of the new nights are read. The job covers all nights up to ``until`` (now by
    default) that are not merged yet; without any, it publishes nothing. Progress is recorded with the
    new version, so a night that failed is merged by the next run, and none is merged twice. Returns
    the number of student-course pairs known.
    """
    table = student_mart_state_table(spark, warehouse)
    table.create_if_absent()
    merged, night = table.covers_until(), history.last_run(until or now())
    if merged is not None and merged >= night:
        return table.read().count()
    new = exports.where((F.col("export_day") <= F.lit(night.date())) & (F.col("exported_at") <= marts.timestamp(night)))
    if merged is not None:
        new = new.where((F.col("export_day") >= F.lit(merged.date())) & (F.col("exported_at") > marts.timestamp(merged)))
    state = history.merge_exports(table.read(), clean_user_logs(new))
    return table.publish(state, checks=grade_check(), covers_until=night)


def incremental_student_mart(spark: SparkSession, warehouse: str) -> DataFrame:
    """The student mart as the incremental job left it."""
    return (student_mart_state_table(spark, warehouse).read().where("last_update IS NOT NULL")
            .select(*marts.STUDENT_MART_COLUMNS))


def student_mart_history_job(spark: SparkSession, raw_logs: DataFrame, warehouse: str) -> int:
    """Publish the student mart's change history; returns its rows."""
    return student_mart_history_table(spark, warehouse).publish(
        history.student_mart_history(clean_user_logs(raw_logs)), checks=grade_check())


def student_summary_job(spark: SparkSession, raw_logs: DataFrame, warehouse: str) -> int:
    """Publish the mart with one row per student; returns its rows."""
    return student_summary_table(spark, warehouse).publish(marts.student_summary_mart(clean_user_logs(raw_logs)))


def ontology_export_job(tables: dict[str, DataFrame], edits: DataFrame, path: str) -> None:
    """Write the edited skills graph and all inferred facts as statements, into a new folder.

    Fails before writing anything when a requirement edge names an unknown id.
    """
    g = skills.apply_graph_edits(skills.build_graph(tables), edits)
    skills.check_requirement_ids(g.comp_req, g.pos_req, g.knowledge, g.competencies, g.positions)
    g = replace(g, employees=cut_lineage(g.employees, "skills"), held=cut_lineage(g.held, "skills"))
    emp_comp = cut_lineage(skills.infer_competencies(g), "skills")
    statements = skills.graph_statements(g, emp_comp, skills.infer_positions(g, emp_comp))
    statements.write.mode("errorifexists").parquet(path)


def competency_inference_job(spark: SparkSession, tables: dict[str, DataFrame], edits: DataFrame,
                             assignments: DataFrame, out_dir: str) -> dict:
    """The whole skills job on the edited graph; every output is written under ``out_dir``.

    Writes derived employee-competency and employee-position edges, assignment violations,
    competency and position gap tables and the per-employee summary. Fails before writing
    anything when a requirement edge names an unknown id.
    """
    g = skills.apply_graph_edits(skills.build_graph(tables, validate=True), edits)
    skills.check_requirement_ids(g.comp_req, g.pos_req, g.knowledge, g.competencies, g.positions)
    # The employee-sized tables feed all six outputs: materialise them once in the shared folder.
    g = replace(g, employees=cut_lineage(g.employees, "skills"), held=cut_lineage(g.held, "skills"))
    emp_comp = cut_lineage(skills.infer_competencies(g), "skills")
    emp_pos = cut_lineage(skills.infer_positions(g, emp_comp), "skills")
    outputs = {
        "employee_competencies": emp_comp,
        "employee_positions": emp_pos,
        "assignment_violations": skills.validate_positions(assignments, emp_comp, g.pos_req),
        "competency_gaps": skills.competency_gaps(g),
        "position_gaps": skills.position_gaps(g, emp_comp),
        "employee_summary": skills.skills_summary(g, emp_comp, emp_pos),
    }
    counts = {}
    for name, df in outputs.items():
        path = os.path.join(out_dir, name)
        df.write.mode("errorifexists").parquet(path)
        counts[name] = spark.read.parquet(path).count()
    return counts
