"""Queries over the skills graph: nodes, edges, inference, gaps and headcounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnmart.operators.sets import contains_all as _contains_all
from learnmart.plans import skills as S
from learnmart.plans.runs import competency_inference_job, ontology_export_job
from learnmart.session import scratch_path
from learnmart.sources.tables import read_skills_tables, read_table


def _graph(spark: SparkSession, d: str) -> S.SkillsGraph:
    return S.build_graph(read_skills_tables(spark, d))


def _edited(spark: SparkSession, d: str) -> S.SkillsGraph:
    return S.apply_graph_edits(_graph(spark, d), read_table(spark, d, "graph_edits"))


def load_competency_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the six skills tables, read with declared schemas: rows and distinct values.

    Every column is read, so a value that does not fit its declared type fails here, before inference.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("rows"), *[F.count_distinct(c).alias(c) for c in df.columns])
             .unpivot("rows", df.columns, "column_name", "distinct_values")
             .select(F.lit(name).alias("table_name"), "column_name", "rows", "distinct_values")
             for name, df in read_skills_tables(spark, tables_dir).items()]
    return reduce(DataFrame.unionByName, parts)


def dedupe_employee_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employee-knowledge table without exact repeated rows."""
    return S.dedupe_employee_rows(read_table(spark, tables_dir, "employees"))


def employee_knowledge_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee with the sorted knowledge ids its rows list."""
    return S.employee_knowledge_sets(read_table(spark, tables_dir, "employees"))


def build_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One node per knowledge item, competency, position and employee."""
    t = read_skills_tables(spark, tables_dir)
    return S.build_entities(t["knowledge"], t["competencies"], t["positions"], t["employees"])


def link_requirements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requirement edges of competencies and positions; fails on unknown ids."""
    t = read_skills_tables(spark, tables_dir)
    return S.link_requirements(t["competency_knowledge"], t["position_competency"], t["knowledge"],
                               t["competencies"], t["positions"])


def link_employee_knowledge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee-holds-knowledge edges, unknown items skipped."""
    return S.link_employee_knowledge(read_table(spark, tables_dir, "employees"),
                                     read_table(spark, tables_dir, "knowledge"))


def competency_requirements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each competency with the names of the knowledge it requires."""
    return S.competency_requirements(_graph(spark, tables_dir))


def position_requirements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each position with the names of the competencies it requires."""
    return S.position_requirements(_graph(spark, tables_dir))


def employee_knowledge_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee with the names of the knowledge items held."""
    return S.employee_knowledge_map(_graph(spark, tables_dir))


def apply_graph_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edge of the skills graph after the recorded edits."""
    return S.graph_edges(_edited(spark, tables_dir))


def infer_competencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees and the competencies whose required knowledge they all hold."""
    return S.infer_competencies(_graph(spark, tables_dir))


def infer_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees and the positions whose required competencies they all have."""
    return S.infer_positions(_graph(spark, tables_dir))


def contains_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generic division bound to employees (holders) and competencies (targets)."""
    g = _graph(spark, tables_dir)
    holders = g.employees.select(F.col("employee_id").alias("holder_id"))
    held = g.held.select(F.col("employee_id").alias("holder_id"), F.col("knowledge_id").alias("item_id"))
    targets = g.competencies.select(F.col("competency_id").alias("target_id"))
    required = g.comp_req.select(F.col("competency_id").alias("target_id"),
                                 F.col("knowledge_id").alias("item_id"))
    return _contains_all(holders, held, targets, required)


def validate_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignments whose position requires competencies the employee lacks."""
    g = _graph(spark, tables_dir)
    return S.validate_positions(read_table(spark, tables_dir, "position_assignments"),
                                S.infer_competencies(g), g.pos_req)


def employee_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee with names of held knowledge, competencies and positions."""
    return S.employee_profiles(_graph(spark, tables_dir))


def competency_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employee x competency: qualified, and the knowledge still missing."""
    return S.competency_gaps(_graph(spark, tables_dir))


def position_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employee x position: qualified, and the competencies still missing."""
    return S.position_gaps(_graph(spark, tables_dir))


def infer_after_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Competencies and positions inferred on the edited graph."""
    return S.inferred_facts(_edited(spark, tables_dir))


def stale_positions_after_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions inferred before the edits that the edited graph no longer supports."""
    g = _graph(spark, tables_dir)
    return S.stale_positions(g, S.apply_graph_edits(g, read_table(spark, tables_dir, "graph_edits")))


def competency_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee of the edited graph: held knowledge, inferred competencies and positions.

    Writes the derived edges, assignment violations and gap tables beside this summary. Fails before
    writing anything when a requirement, edited ones included, names an unknown id.
    """
    out = scratch_path(spark, "skills-inference")
    competency_inference_job(spark, read_skills_tables(spark, tables_dir), read_table(spark, tables_dir, "graph_edits"),
                             read_table(spark, tables_dir, "position_assignments"), out)
    return spark.read.parquet(f"{out}/employee_summary")


def qualified_headcount_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per position: qualified, assigned, and assigned-and-qualified employees."""
    return S.qualified_headcount_by_position(_graph(spark, tables_dir),
                                             read_table(spark, tables_dir, "position_assignments"))


def position_knowledge_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each assignment, the knowledge the employee must still learn."""
    return S.position_knowledge_gap(_graph(spark, tables_dir),
                                    read_table(spark, tables_dir, "position_assignments"))


def next_position_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every employee, the nearest position not yet open and the knowledge it still takes."""
    return S.next_position_plan(_graph(spark, tables_dir))


def training_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per knowledge item, the positions that learning it alone would open, and to how many employees."""
    return S.training_impact(_graph(spark, tables_dir))


def ontology_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the edited graph and all inferred facts as statements for a graph store; returns them."""
    path = scratch_path(spark, "ontology")
    ontology_export_job(read_skills_tables(spark, tables_dir), read_table(spark, tables_dir, "graph_edits"), path)
    return spark.read.parquet(path)


def knowledge_gap_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per knowledge item, assigned employees who still need it."""
    return S.knowledge_gap_demand(_graph(spark, tables_dir),
                                  read_table(spark, tables_dir, "position_assignments"))


def competency_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per competency, the number and share of employees who hold it."""
    return S.competency_coverage(_graph(spark, tables_dir))


# DuckDB SQL (tables as views under their names) stating what the queries return. Division is stated directly as
# "no required item is missing", independently of the join-and-count plan used in Spark.

_GRAPH_CTES = (
    "WITH emp AS (SELECT employee_id, max(full_name) AS full_name FROM employees "
    "WHERE employee_id IS NOT NULL AND full_name IS NOT NULL GROUP BY employee_id), "
    "held AS (SELECT DISTINCT e.employee_id, e.knowledge_id FROM employees e JOIN knowledge k USING (knowledge_id) "
    "WHERE e.employee_id IS NOT NULL AND e.full_name IS NOT NULL), "
    "creq AS (SELECT DISTINCT competency_id, knowledge_id FROM competency_knowledge), "
    "preq AS (SELECT DISTINCT position_id, competency_id FROM position_competency), "
    "ec AS (SELECT e.employee_id, c.competency_id FROM emp e, competencies c WHERE NOT EXISTS ("
    "SELECT 1 FROM creq r WHERE r.competency_id = c.competency_id AND NOT EXISTS ("
    "SELECT 1 FROM held h WHERE h.employee_id = e.employee_id AND h.knowledge_id = r.knowledge_id))), "
    "ep AS (SELECT e.employee_id, p.position_id FROM emp e, positions p WHERE NOT EXISTS ("
    "SELECT 1 FROM preq r WHERE r.position_id = p.position_id AND NOT EXISTS ("
    "SELECT 1 FROM ec h WHERE h.employee_id = e.employee_id AND h.competency_id = r.competency_id)))"
)

_EDITED_CTES = (
    "WITH base_emp AS (SELECT employee_id, max(full_name) AS full_name FROM employees "
    "WHERE employee_id IS NOT NULL AND full_name IS NOT NULL GROUP BY employee_id), "
    "newcomers AS (SELECT employee_id, max(full_name) AS full_name FROM graph_edits "
    "WHERE edit_kind = 'add_employee_all' AND employee_id IS NOT NULL GROUP BY employee_id), "
    "held AS (SELECT DISTINCT e.employee_id, e.knowledge_id FROM employees e JOIN knowledge k USING (knowledge_id) "
    "WHERE e.employee_id IS NOT NULL AND e.full_name IS NOT NULL "
    "UNION SELECT g.employee_id, g.knowledge_id FROM graph_edits g JOIN knowledge k USING (knowledge_id) "
    "WHERE g.edit_kind = 'add_knowledge' AND g.employee_id IS NOT NULL "
    "UNION SELECT n.employee_id, k.knowledge_id FROM newcomers n, knowledge k), "
    "emp AS (SELECT employee_id, max(full_name) AS full_name FROM (SELECT * FROM base_emp UNION ALL "
    "SELECT * FROM newcomers UNION ALL SELECT employee_id, NULL FROM held) GROUP BY employee_id), "
    "creq AS (SELECT DISTINCT competency_id, knowledge_id FROM competency_knowledge), "
    "preq AS (SELECT DISTINCT position_id, competency_id FROM position_competency UNION "
    "SELECT position_id, competency_id FROM graph_edits WHERE edit_kind = 'add_requirement' "
    "AND position_id IS NOT NULL AND competency_id IS NOT NULL), "
    "ec AS (SELECT e.employee_id, c.competency_id FROM emp e, competencies c WHERE NOT EXISTS ("
    "SELECT 1 FROM creq r WHERE r.competency_id = c.competency_id AND NOT EXISTS ("
    "SELECT 1 FROM held h WHERE h.employee_id = e.employee_id AND h.knowledge_id = r.knowledge_id))), "
    "ep AS (SELECT e.employee_id, p.position_id FROM emp e, positions p WHERE NOT EXISTS ("
    "SELECT 1 FROM preq r WHERE r.position_id = p.position_id AND NOT EXISTS ("
    "SELECT 1 FROM ec h WHERE h.employee_id = e.employee_id AND h.competency_id = r.competency_id)))"
)

DEDUPE_EMPLOYEE_ROWS_SQL = "SELECT DISTINCT employee_id, full_name, knowledge_id FROM employees"

EMPLOYEE_KNOWLEDGE_SETS_SQL = (
    "SELECT employee_id, max(full_name) AS full_name, "
    "list_sort(coalesce(list(DISTINCT knowledge_id) FILTER (WHERE knowledge_id IS NOT NULL), [])) AS knowledge_ids "
    "FROM employees WHERE employee_id IS NOT NULL AND full_name IS NOT NULL GROUP BY employee_id")

BUILD_ENTITIES_SQL = (
    "SELECT 'knowledge' AS kind, CAST(knowledge_id AS BIGINT) AS id, 'knowledge_' || knowledge_id AS node_name, "
    "knowledge_name AS label FROM knowledge UNION ALL "
    "SELECT 'competency', competency_id, 'competency_' || competency_id, competency_name FROM competencies UNION ALL "
    "SELECT 'position', position_id, 'position_' || position_id, position_name FROM positions UNION ALL "
    "SELECT 'employee', employee_id, 'employee_' || employee_id, max(full_name) FROM employees "
    "WHERE employee_id IS NOT NULL AND full_name IS NOT NULL GROUP BY employee_id")

LINK_REQUIREMENTS_SQL = (
    "SELECT DISTINCT 'competency_requires_knowledge' AS kind, competency_id AS holder_id, knowledge_id AS item_id "
    "FROM competency_knowledge UNION SELECT 'position_requires_competency', position_id, competency_id "
    "FROM position_competency")

LINK_EMPLOYEE_KNOWLEDGE_SQL = _GRAPH_CTES + " SELECT * FROM held"

COMPETENCY_REQUIREMENTS_SQL = (
    "SELECT c.competency_id, c.competency_name, list_sort(coalesce(list(DISTINCT k.knowledge_name) "
    "FILTER (WHERE k.knowledge_name IS NOT NULL), [])) AS knowledge_names FROM competencies c "
    "LEFT JOIN competency_knowledge r USING (competency_id) LEFT JOIN knowledge k USING (knowledge_id) "
    "GROUP BY c.competency_id, c.competency_name")

POSITION_REQUIREMENTS_SQL = (
    "SELECT p.position_id, p.position_name, list_sort(coalesce(list(DISTINCT c.competency_name) "
    "FILTER (WHERE c.competency_name IS NOT NULL), [])) AS competency_names FROM positions p "
    "LEFT JOIN position_competency r USING (position_id) LEFT JOIN competencies c USING (competency_id) "
    "GROUP BY p.position_id, p.position_name")

EMPLOYEE_KNOWLEDGE_MAP_SQL = _GRAPH_CTES + (
    " SELECT e.employee_id, e.full_name, list_sort(coalesce(list(DISTINCT k.knowledge_name) "
    "FILTER (WHERE k.knowledge_name IS NOT NULL), [])) AS knowledge_names FROM emp e "
    "LEFT JOIN held h USING (employee_id) LEFT JOIN knowledge k USING (knowledge_id) "
    "GROUP BY e.employee_id, e.full_name")

INFER_COMPETENCIES_SQL = _GRAPH_CTES + " SELECT * FROM ec"

INFER_POSITIONS_SQL = _GRAPH_CTES + " SELECT * FROM ep"

CONTAINS_ALL_SQL = _GRAPH_CTES + " SELECT employee_id AS holder_id, competency_id AS target_id FROM ec"

VALIDATE_POSITIONS_SQL = _GRAPH_CTES + (
    ", a AS (SELECT DISTINCT employee_id, position_id FROM position_assignments) "
    "SELECT a.employee_id, a.position_id, list_sort(list(DISTINCT r.competency_id)) AS missing_competency_ids "
    "FROM a JOIN preq r USING (position_id) WHERE NOT EXISTS (SELECT 1 FROM ec WHERE ec.employee_id = a.employee_id "
    "AND ec.competency_id = r.competency_id) GROUP BY a.employee_id, a.position_id")

EMPLOYEE_PROFILES_SQL = _GRAPH_CTES + (
    ", kn AS (SELECT h.employee_id, list_sort(list(DISTINCT k.knowledge_name)) AS names FROM held h "
    "JOIN knowledge k USING (knowledge_id) GROUP BY h.employee_id), "
    "cn AS (SELECT ec.employee_id, list_sort(list(DISTINCT c.competency_name)) AS names FROM ec "
    "JOIN competencies c USING (competency_id) GROUP BY ec.employee_id), "
    "pn AS (SELECT ep.employee_id, list_sort(list(DISTINCT p.position_name)) AS names FROM ep "
    "JOIN positions p USING (position_id) GROUP BY ep.employee_id) "
    "SELECT e.employee_id, e.full_name, coalesce(kn.names, []) AS knowledge_names, "
    "coalesce(cn.names, []) AS competency_names, coalesce(pn.names, []) AS position_names FROM emp e "
    "LEFT JOIN kn USING (employee_id) LEFT JOIN cn USING (employee_id) LEFT JOIN pn USING (employee_id)")

COMPETENCY_GAPS_SQL = _GRAPH_CTES + (
    ", miss AS (SELECT e.employee_id, r.competency_id, r.knowledge_id FROM emp e, creq r WHERE NOT EXISTS ("
    "SELECT 1 FROM held h WHERE h.employee_id = e.employee_id AND h.knowledge_id = r.knowledge_id)) "
    "SELECT e.employee_id, c.competency_id, count(m.knowledge_id) = 0 AS qualified, "
    "list_sort(coalesce(list(DISTINCT m.knowledge_id) FILTER (WHERE m.knowledge_id IS NOT NULL), [])) "
    "AS missing_knowledge_ids FROM emp e CROSS JOIN competencies c LEFT JOIN miss m "
    "ON m.employee_id = e.employee_id AND m.competency_id = c.competency_id GROUP BY e.employee_id, c.competency_id")

POSITION_GAPS_SQL = _GRAPH_CTES + (
    ", miss AS (SELECT e.employee_id, r.position_id, r.competency_id FROM emp e, preq r WHERE NOT EXISTS ("
    "SELECT 1 FROM ec h WHERE h.employee_id = e.employee_id AND h.competency_id = r.competency_id)) "
    "SELECT e.employee_id, p.position_id, count(m.competency_id) = 0 AS qualified, "
    "list_sort(coalesce(list(DISTINCT m.competency_id) FILTER (WHERE m.competency_id IS NOT NULL), [])) "
    "AS missing_competency_ids FROM emp e CROSS JOIN positions p LEFT JOIN miss m "
    "ON m.employee_id = e.employee_id AND m.position_id = p.position_id GROUP BY e.employee_id, p.position_id")

APPLY_GRAPH_EDITS_SQL = _EDITED_CTES + (
    " SELECT 'employee_knows' AS kind, CAST(employee_id AS BIGINT) AS holder_id, knowledge_id AS item_id FROM held "
    "UNION ALL SELECT 'competency_requires', competency_id, knowledge_id FROM creq "
    "UNION ALL SELECT 'position_requires', position_id, competency_id FROM preq")

INFER_AFTER_EDITS_SQL = _EDITED_CTES + (
    " SELECT 'competency' AS kind, employee_id, competency_id AS target_id FROM ec "
    "UNION ALL SELECT 'position', employee_id, position_id FROM ep")

STALE_POSITIONS_AFTER_EDITS_SQL = (
    "WITH before AS (" + _GRAPH_CTES + " SELECT employee_id, position_id FROM ep), "
    "after AS (" + _EDITED_CTES + " SELECT employee_id, position_id FROM ep) "
    "SELECT * FROM before b WHERE NOT EXISTS (SELECT 1 FROM after a WHERE a.employee_id = b.employee_id "
    "AND a.position_id = b.position_id)")

COMPETENCY_INFERENCE_SQL = _EDITED_CTES + (
    ", k AS (SELECT employee_id, list_sort(list(DISTINCT knowledge_id)) AS ids FROM held GROUP BY employee_id), "
    "c AS (SELECT employee_id, list_sort(list(DISTINCT competency_id)) AS ids FROM ec GROUP BY employee_id), "
    "p AS (SELECT employee_id, list_sort(list(DISTINCT position_id)) AS ids FROM ep GROUP BY employee_id) "
    "SELECT e.employee_id, e.full_name, coalesce(k.ids, []) AS knowledge_ids, coalesce(c.ids, []) AS competency_ids, "
    "coalesce(p.ids, []) AS position_ids FROM emp e LEFT JOIN k USING (employee_id) LEFT JOIN c USING (employee_id) "
    "LEFT JOIN p USING (employee_id)")

QUALIFIED_HEADCOUNT_BY_POSITION_SQL = _GRAPH_CTES + (
    ", a AS (SELECT DISTINCT employee_id, position_id FROM position_assignments) "
    "SELECT p.position_id, (SELECT count(*) FROM ep WHERE ep.position_id = p.position_id) AS qualified, "
    "(SELECT count(*) FROM a WHERE a.position_id = p.position_id) AS assigned, "
    "(SELECT count(*) FROM a JOIN ep USING (employee_id, position_id) WHERE a.position_id = p.position_id) "
    "AS assigned_qualified FROM positions p")

_GAP_TRIPLES = (
    ", a AS (SELECT DISTINCT employee_id, position_id FROM position_assignments), "
    "pk AS (SELECT DISTINCT p.position_id, c.knowledge_id FROM preq p JOIN creq c USING (competency_id)), "
    "gap AS (SELECT a.employee_id, a.position_id, pk.knowledge_id FROM a JOIN pk USING (position_id) "
    "WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.employee_id = a.employee_id AND h.knowledge_id = pk.knowledge_id))")

POSITION_KNOWLEDGE_GAP_SQL = _GRAPH_CTES + _GAP_TRIPLES + (
    " SELECT employee_id, position_id, list_sort(list(DISTINCT knowledge_id)) AS missing_knowledge_ids "
    "FROM gap GROUP BY employee_id, position_id")

KNOWLEDGE_GAP_DEMAND_SQL = _GRAPH_CTES + _GAP_TRIPLES + (
    " SELECT knowledge_id, count(DISTINCT employee_id) AS employees FROM gap GROUP BY knowledge_id")

COMPETENCY_COVERAGE_SQL = _GRAPH_CTES + (
    " SELECT c.competency_id, (SELECT count(*) FROM ec WHERE ec.competency_id = c.competency_id) AS holders, "
    "CAST((SELECT count(*) FROM ec WHERE ec.competency_id = c.competency_id) AS DOUBLE) / "
    "NULLIF((SELECT count(*) FROM emp), 0) AS share FROM competencies c")

_MISSING_CTES = (
    ", pk AS (SELECT DISTINCT p.position_id, c.knowledge_id FROM preq p JOIN creq c USING (competency_id)), "
    "miss AS (SELECT e.employee_id, pk.position_id, count(*) AS n, list_sort(list(pk.knowledge_id)) AS ids "
    "FROM emp e CROSS JOIN pk WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.employee_id = e.employee_id "
    "AND h.knowledge_id = pk.knowledge_id) GROUP BY e.employee_id, pk.position_id)")

NEXT_POSITION_PLAN_SQL = _GRAPH_CTES + _MISSING_CTES + (
    " SELECT employee_id, position_id, ids AS missing_knowledge_ids FROM (SELECT *, row_number() OVER "
    "(PARTITION BY employee_id ORDER BY n, position_id) AS place FROM miss) WHERE place = 1")

TRAINING_IMPACT_SQL = _GRAPH_CTES + _MISSING_CTES + (
    " SELECT k.knowledge_id, count(DISTINCT m.employee_id) AS employees, count(m.employee_id) AS openings "
    "FROM knowledge k LEFT JOIN miss m ON m.n = 1 AND m.ids[1] = k.knowledge_id GROUP BY k.knowledge_id")

ONTOLOGY_EXPORT_SQL = _EDITED_CTES + (
    " SELECT 'знание_' || knowledge_id AS subject, 'rdf:type' AS predicate, 'Знание' AS object FROM knowledge "
    "UNION SELECT 'компетенция_' || competency_id, 'rdf:type', 'Компетенция' FROM competencies "
    "UNION SELECT 'должность_' || position_id, 'rdf:type', 'Должность' FROM positions "
    "UNION SELECT 'сотрудник_' || employee_id, 'rdf:type', 'Специалист' FROM emp "
    "UNION SELECT 'знание_' || knowledge_id, 'название', knowledge_name FROM knowledge "
    "UNION SELECT 'компетенция_' || competency_id, 'название', competency_name FROM competencies "
    "UNION SELECT 'должность_' || position_id, 'название', position_name FROM positions "
    "UNION SELECT 'сотрудник_' || employee_id, 'имя_сотрудника', full_name FROM emp WHERE full_name IS NOT NULL "
    "UNION SELECT 'компетенция_' || competency_id, 'требует_знание', 'знание_' || knowledge_id FROM creq "
    "UNION SELECT 'должность_' || position_id, 'требует_компетенцию', 'компетенция_' || competency_id FROM preq "
    "UNION SELECT 'сотрудник_' || employee_id, 'обладает_знанием', 'знание_' || knowledge_id FROM held "
    "UNION SELECT 'сотрудник_' || employee_id, 'обладает_компетенцией', 'компетенция_' || competency_id FROM ec "
    "UNION SELECT 'сотрудник_' || employee_id, 'может_занимать_должность', 'должность_' || position_id FROM ep")
