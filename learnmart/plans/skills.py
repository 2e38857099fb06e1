"""Workforce skills inference: knowledge -> competency -> position.

The graph is layered and acyclic, and inference is exactly two steps deep, so it is a pair of
relational divisions over edge tables rather than a fixpoint:

* rule 1 - an employee has a competency when holding all the knowledge it requires;
* rule 2 - an employee can hold a position when having all the competencies it requires;
* rule 3 - an assigned position whose required competencies the employee lacks is reported
  (nothing is removed).

The logic is closed-world: an absent edge is false. Employees are the large, growing side;
knowledge items, competencies, positions and their requirement edges are dimensions, which Spark
broadcasts while they are small. Derived facts are always recomputed from asserted edges, so they never go
stale when requirements grow.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.operators.sets import add_edges, contains_all, missing_items


class DanglingReference(Exception):
    """A requirement edge names an id missing from its node table."""


@dataclass(frozen=True)
class SkillsGraph:
    """Nodes and asserted edges; every edge table is a set (no repeats)."""

    knowledge: DataFrame      # knowledge_id, knowledge_name
    competencies: DataFrame   # competency_id, competency_name
    positions: DataFrame      # position_id, position_name
    employees: DataFrame      # employee_id, full_name (one row per employee)
    held: DataFrame           # employee_id, knowledge_id
    comp_req: DataFrame       # competency_id, knowledge_id
    pos_req: DataFrame        # position_id, competency_id


def named_employee_rows(employees: DataFrame) -> DataFrame:
    """Employee rows usable as facts: non-NULL id and non-NULL name."""
    return employees.where(F.col("employee_id").isNotNull() & F.col("full_name").isNotNull())


def employee_nodes(employees: DataFrame) -> DataFrame:
    """One node per employee; the greatest of its name spellings (binary order) is the label."""
    return (named_employee_rows(employees).groupBy("employee_id")
            .agg(F.max("full_name").alias("full_name")))


def dedupe_employee_rows(employees: DataFrame) -> DataFrame:
    """Exact repeated rows removed (NULL equals NULL, text compared exactly)."""
    return employees.select("employee_id", "full_name", "knowledge_id").distinct()


def link_employee_knowledge(employees: DataFrame, knowledge: DataFrame) -> DataFrame:
    """Distinct (employee, knowledge) edges; unknown knowledge ids are skipped, not errors."""
    known = knowledge.select("knowledge_id")
    return (named_employee_rows(employees).where(F.col("knowledge_id").isNotNull())
            .select("employee_id", "knowledge_id")
            .join(known, "knowledge_id", "left_semi")
            .select("employee_id", "knowledge_id")
            .distinct())


def employee_knowledge_sets(employees: DataFrame) -> DataFrame:
    """Per named employee: greatest name and the sorted distinct knowledge ids listed (unknown
    ids included, empty when none)."""
    return (named_employee_rows(employees).groupBy("employee_id")
            .agg(F.max("full_name").alias("full_name"),
                 F.array_sort(F.collect_set("knowledge_id")).alias("knowledge_ids")))


def _dangling(edges: DataFrame, col: str, nodes: DataFrame) -> DataFrame:
    return edges.select(col).distinct().join(nodes.select(col), col, "left_anti")


def check_requirement_ids(competency_knowledge: DataFrame, position_competency: DataFrame,
                          knowledge: DataFrame, competencies: DataFrame,
                          positions: DataFrame) -> None:
    """Raise ``DanglingReference`` when any requirement edge names an unknown id."""
    probes = [
        ("competency_knowledge.competency_id", _dangling(competency_knowledge, "competency_id", competencies)),
        ("competency_knowledge.knowledge_id", _dangling(competency_knowledge, "knowledge_id", knowledge)),
        ("position_competency.position_id", _dangling(position_competency, "position_id", positions)),
        ("position_competency.competency_id", _dangling(position_competency, "competency_id", competencies)),
    ]
    for name, df in probes:
        bad = [r[0] for r in df.limit(5).collect()]
        if bad:
            raise DanglingReference(f"{name} names unknown ids {bad}")


def link_requirements(competency_knowledge: DataFrame, position_competency: DataFrame,
                      knowledge: DataFrame, competencies: DataFrame,
                      positions: DataFrame) -> DataFrame:
    """Requirement edges of both layers as one set; fails on dangling ids."""
    check_requirement_ids(competency_knowledge, position_competency, knowledge, competencies, positions)
    ck = competency_knowledge.select(F.lit("competency_requires_knowledge").alias("kind"),
                                     F.col("competency_id").alias("holder_id"),
                                     F.col("knowledge_id").alias("item_id"))
    pc = position_competency.select(F.lit("position_requires_competency").alias("kind"),
                                    F.col("position_id").alias("holder_id"),
                                    F.col("competency_id").alias("item_id"))
    return ck.unionByName(pc).distinct()


def build_graph(tables: dict[str, DataFrame], validate: bool = True) -> SkillsGraph:
    """The asserted graph from the six skills tables."""
    if validate:
        check_requirement_ids(tables["competency_knowledge"], tables["position_competency"],
                              tables["knowledge"], tables["competencies"], tables["positions"])
    return SkillsGraph(
        knowledge=tables["knowledge"].select("knowledge_id", "knowledge_name"),
        competencies=tables["competencies"].select("competency_id", "competency_name"),
        positions=tables["positions"].select("position_id", "position_name"),
        employees=employee_nodes(tables["employees"]),
        held=link_employee_knowledge(tables["employees"], tables["knowledge"]),
        comp_req=tables["competency_knowledge"].select("competency_id", "knowledge_id").distinct(),
        pos_req=tables["position_competency"].select("position_id", "competency_id").distinct(),
    )


def build_entities(knowledge: DataFrame, competencies: DataFrame, positions: DataFrame,
                   employees: DataFrame) -> DataFrame:
    """One node row per knowledge item, competency, position and employee."""
    def nodes(df, kind, id_col, label_col):
        return df.select(F.lit(kind).alias("kind"), F.col(id_col).cast("long").alias("id"),
                         F.concat(F.lit(f"{kind}_"), F.col(id_col).cast("string")).alias("node_name"),
                         F.col(label_col).alias("label"))
    return (nodes(knowledge, "knowledge", "knowledge_id", "knowledge_name")
            .unionByName(nodes(competencies, "competency", "competency_id", "competency_name"))
            .unionByName(nodes(positions, "position", "position_id", "position_name"))
            .unionByName(nodes(employee_nodes(employees), "employee", "employee_id", "full_name")))


def _names_per(holder_df: DataFrame, holder: str, edges: DataFrame, item: str,
               names: DataFrame, name_col: str, out: str) -> DataFrame:
    """Every holder with the sorted distinct names of its items (empty when none)."""
    named = (edges.join(names.select(item, name_col), item)
             .groupBy(holder).agg(F.array_sort(F.collect_set(name_col)).alias(out)))
    return (holder_df.join(named, holder, "left")
            .withColumn(out, F.coalesce(F.col(out), F.array().cast("array<string>"))))


def competency_requirements(g: SkillsGraph) -> DataFrame:
    """Each competency with the sorted names of the knowledge items it requires."""
    return _names_per(g.competencies, "competency_id", g.comp_req, "knowledge_id",
                      g.knowledge, "knowledge_name", "knowledge_names")


def position_requirements(g: SkillsGraph) -> DataFrame:
    """Each position with the sorted names of the competencies it requires (empty if none)."""
    return _names_per(g.positions, "position_id", g.pos_req, "competency_id",
                      g.competencies, "competency_name", "competency_names")


def employee_knowledge_map(g: SkillsGraph) -> DataFrame:
    """Each employee with the sorted names of known knowledge items held (empty if none)."""
    return _names_per(g.employees, "employee_id", g.held, "knowledge_id",
                      g.knowledge, "knowledge_name", "knowledge_names")


def infer_competencies(g: SkillsGraph) -> DataFrame:
    """Rule 1: (employee_id, competency_id) where all required knowledge is held."""
    return contains_all(g.employees, g.held, g.competencies, g.comp_req,
                        holder="employee_id", item="knowledge_id", target="competency_id",
                        held_is_set=True)


def infer_positions(g: SkillsGraph, emp_comp: DataFrame | None = None) -> DataFrame:
    """Rule 2: (employee_id, position_id) where all required competencies are held."""
    emp_comp = emp_comp if emp_comp is not None else infer_competencies(g)
    return contains_all(g.employees, emp_comp, g.positions, g.pos_req,
                        holder="employee_id", item="competency_id", target="position_id",
                        held_is_set=True)


def validate_positions(assignments: DataFrame, emp_comp: DataFrame, pos_req: DataFrame) -> DataFrame:
    """Rule 3: distinct assignments whose position requires a competency the employee lacks,
    with those competencies sorted. Nothing is removed."""
    assigned = assignments.select("employee_id", "position_id").distinct()
    needed = assigned.join(pos_req, "position_id")
    lacking = needed.join(emp_comp.select("employee_id", "competency_id"),
                          ["employee_id", "competency_id"], "left_anti")
    return (lacking.groupBy("employee_id", "position_id")
            .agg(F.array_sort(F.collect_set("competency_id")).alias("missing_competency_ids")))


def competency_gaps(g: SkillsGraph) -> DataFrame:
    """Every employee x competency: qualified, and the sorted required knowledge not held."""
    return missing_items(g.employees, g.held, g.competencies, g.comp_req,
                         holder="employee_id", item="knowledge_id", target="competency_id",
                         missing="missing_knowledge_ids")


def position_gaps(g: SkillsGraph, emp_comp: DataFrame | None = None) -> DataFrame:
    """Every employee x position: qualified, and the sorted required competencies lacked."""
    emp_comp = emp_comp if emp_comp is not None else infer_competencies(g)
    return missing_items(g.employees, emp_comp, g.positions, g.pos_req,
                         holder="employee_id", item="competency_id", target="position_id",
                         missing="missing_competency_ids")


def employee_profiles(g: SkillsGraph, emp_comp: DataFrame | None = None,
                      emp_pos: DataFrame | None = None) -> DataFrame:
    """Per employee: sorted names of held knowledge, inferred competencies and positions.

    Each edge table is aggregated per employee first, then the three small per-employee rows
    are joined, so no employee x item product is ever formed.
    """
    emp_comp = emp_comp if emp_comp is not None else infer_competencies(g)
    emp_pos = emp_pos if emp_pos is not None else infer_positions(g, emp_comp)
    out = employee_knowledge_map(g)
    out = out.join(_names_per(g.employees.select("employee_id"), "employee_id", emp_comp,
                              "competency_id", g.competencies, "competency_name",
                              "competency_names"), "employee_id")
    out = out.join(_names_per(g.employees.select("employee_id"), "employee_id", emp_pos,
                              "position_id", g.positions, "position_name",
                              "position_names"), "employee_id")
    return out.select("employee_id", "full_name", "knowledge_names", "competency_names",
                      "position_names")


EDIT_ADD_KNOWLEDGE = "add_knowledge"
EDIT_ADD_EMPLOYEE_ALL = "add_employee_all"
EDIT_ADD_REQUIREMENT = "add_requirement"


def apply_graph_edits(g: SkillsGraph, edits: DataFrame) -> SkillsGraph:
    """The graph after all recorded additions (order irrelevant, repeats harmless).

    * ``add_knowledge`` - the employee gains a knowledge item, if the item exists;
    * ``add_employee_all`` - a new employee holding every knowledge item (the product of the
      new employees with the broadcast knowledge catalogue);
    * ``add_requirement`` - a position also requires a competency.

    Employees that only appear through edits become nodes too (with the edit's name, if any).
    """
    gain = (edits.where(F.col("edit_kind") == EDIT_ADD_KNOWLEDGE)
            .where(F.col("employee_id").isNotNull() & F.col("knowledge_id").isNotNull())
            .select("employee_id", "knowledge_id")
            .join(g.knowledge.select("knowledge_id"), "knowledge_id", "left_semi"))
    newcomers = (edits.where((F.col("edit_kind") == EDIT_ADD_EMPLOYEE_ALL) & F.col("employee_id").isNotNull())
                 .groupBy("employee_id").agg(F.max("full_name").alias("full_name")))
    everything = newcomers.select("employee_id").crossJoin(
        g.knowledge.select("knowledge_id"))
    held = add_edges(g.held, gain.unionByName(everything))
    new_req = (edits.where(F.col("edit_kind") == EDIT_ADD_REQUIREMENT)
               .where(F.col("position_id").isNotNull() & F.col("competency_id").isNotNull())
               .select("position_id", "competency_id"))
    pos_req = add_edges(g.pos_req, new_req)
    named = g.employees.unionByName(newcomers)
    ids = (named.select("employee_id")
           .unionByName(held.select("employee_id")).distinct())
    employees = (ids.join(named, "employee_id", "left")
                 .groupBy("employee_id").agg(F.max("full_name").alias("full_name")))
    return replace(g, employees=employees, held=held, pos_req=pos_req)


def graph_edges(g: SkillsGraph) -> DataFrame:
    """All asserted edges as (kind, holder_id, item_id)."""
    return (g.held.select(F.lit("employee_knows").alias("kind"),
                          F.col("employee_id").cast("long").alias("holder_id"),
                          F.col("knowledge_id").alias("item_id"))
            .unionByName(g.comp_req.select(F.lit("competency_requires").alias("kind"),
                                           F.col("competency_id").cast("long").alias("holder_id"),
                                           F.col("knowledge_id").alias("item_id")))
            .unionByName(g.pos_req.select(F.lit("position_requires").alias("kind"),
                                          F.col("position_id").cast("long").alias("holder_id"),
                                          F.col("competency_id").alias("item_id"))))


def inferred_facts(g: SkillsGraph) -> DataFrame:
    """Derived facts of a graph as (kind, employee_id, target_id)."""
    emp_comp = infer_competencies(g)
    emp_pos = infer_positions(g, emp_comp)
    return (emp_comp.select(F.lit("competency").alias("kind"), "employee_id",
                            F.col("competency_id").alias("target_id"))
            .unionByName(emp_pos.select(F.lit("position").alias("kind"), "employee_id",
                                        F.col("position_id").alias("target_id"))))


def stale_positions(before: SkillsGraph, after: SkillsGraph) -> DataFrame:
    """Positions inferred on ``before`` that ``after`` no longer supports."""
    old = infer_positions(before)
    new = infer_positions(after)
    return old.join(new, ["employee_id", "position_id"], "left_anti")


def skills_summary(g: SkillsGraph, emp_comp: DataFrame, emp_pos: DataFrame) -> DataFrame:
    """Per employee: name and sorted ids of held knowledge, competencies and positions."""
    def ids(edges, col, out):
        return edges.groupBy("employee_id").agg(F.array_sort(F.collect_set(col)).alias(out))
    out = g.employees
    for edges, col, name in ((g.held, "knowledge_id", "knowledge_ids"),
                             (emp_comp, "competency_id", "competency_ids"),
                             (emp_pos, "position_id", "position_ids")):
        out = (out.join(ids(edges, col, name), "employee_id", "left")
               .withColumn(name, F.coalesce(F.col(name), F.array().cast("array<int>"))))
    return out.select("employee_id", "full_name", "knowledge_ids", "competency_ids", "position_ids")


def qualified_headcount_by_position(g: SkillsGraph, assignments: DataFrame,
                                    emp_pos: DataFrame | None = None) -> DataFrame:
    """Per position: qualified employees, assigned employees, and assigned ones who qualify."""
    emp_pos = emp_pos if emp_pos is not None else infer_positions(g)
    assigned = assignments.select("employee_id", "position_id").distinct()
    q = emp_pos.groupBy("position_id").agg(F.count(F.lit(1)).alias("qualified"))
    a = assigned.groupBy("position_id").agg(F.count(F.lit(1)).alias("assigned"))
    aq = (assigned.join(emp_pos, ["employee_id", "position_id"], "left_semi")
          .groupBy("position_id").agg(F.count(F.lit(1)).alias("assigned_qualified")))
    out = g.positions.select("position_id")
    for part in (q, a, aq):
        out = out.join(part, "position_id", "left")
    return out.select("position_id",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("qualified", "assigned", "assigned_qualified")])


def position_knowledge(g: SkillsGraph) -> DataFrame:
    """(position_id, knowledge_id) for every item that a competency required by the position needs."""
    return g.pos_req.join(g.comp_req, "competency_id").select("position_id", "knowledge_id").distinct()


def open_positions(g: SkillsGraph) -> DataFrame:
    """Per employee, ``gaps``: each position with something left to learn, and those items, ascending.

    All positions with their items form one row, which every employee row is compared with; both sides
    are bounded by the catalogue of positions and knowledge. An array element is (``size``,
    ``position_id``, ``missing``), so that the least one is the nearest position.
    """
    catalogue = (position_knowledge(g).groupBy("position_id").agg(F.collect_set("knowledge_id").alias("needed"))
                 .agg(F.collect_list(F.struct("position_id", "needed")).alias("positions")))
    held = g.held.groupBy("employee_id").agg(F.collect_set("knowledge_id").alias("held"))
    employees = (g.employees.select("employee_id").join(held, "employee_id", "left")
                 .withColumn("held", F.coalesce("held", F.array().cast("array<int>"))).crossJoin(catalogue))
    lacking = F.transform("positions", lambda p: F.struct(p["position_id"].alias("position_id"),
                                                          F.array_sort(F.array_except(p["needed"], F.col("held"))).alias("missing")))
    sized = F.transform("lacking", lambda p: F.struct(F.size(p["missing"]).alias("size"), p["position_id"].alias("position_id"),
                                                      p["missing"].alias("missing")))
    return (employees.select("employee_id", lacking.alias("lacking"))
            .select("employee_id", F.filter(sized, lambda p: p["size"] > 0).alias("gaps")))


def next_position_plan(g: SkillsGraph) -> DataFrame:
    """Per employee, the position with the fewest knowledge items left to learn, and those items.

    Ties go to the smallest position id. Employees who qualify for every position are absent.
    """
    return (open_positions(g).where(F.size("gaps") > 0).select("employee_id", F.array_min("gaps").alias("next"))
            .select("employee_id", "next.position_id", F.col("next.missing").alias("missing_knowledge_ids")))


def training_impact(g: SkillsGraph) -> DataFrame:
    """Per knowledge item, the positions it alone would open, and the employees they would open to."""
    one_short = F.filter("gaps", lambda p: p["size"] == 1)
    items = F.explode(F.transform(one_short, lambda p: p["missing"][0])).alias("knowledge_id")
    counts = (open_positions(g).select("employee_id", items).groupBy("employee_id", "knowledge_id").count()
              .groupBy("knowledge_id").agg(F.count(F.lit(1)).alias("employees"), F.sum("count").alias("openings")))
    return (g.knowledge.select("knowledge_id").join(counts, "knowledge_id", "left")
            .select("knowledge_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("employees", "openings")]))


# The words the exported statements use, by kind of node.
NODE_PREFIXES = {"knowledge": "знание_", "competency": "компетенция_", "position": "должность_", "employee": "сотрудник_"}
NODE_CLASSES = {"knowledge": "Знание", "competency": "Компетенция", "position": "Должность", "employee": "Специалист"}


def graph_statements(g: SkillsGraph, emp_comp: DataFrame, emp_pos: DataFrame) -> DataFrame:
    """The graph and the facts inferred from it as distinct (subject, predicate, object) statements.

    Every node has a class and, if it has one, a name; edges and inferred facts link node to node.
    """
    node = lambda kind, column: F.concat(F.lit(NODE_PREFIXES[kind]), F.col(column).cast("string"))
    say = lambda df, subject, predicate, value: df.select(subject.alias("subject"), F.lit(predicate).alias("predicate"), value.alias("object"))
    parts = []
    for kind, nodes, name, predicate in (("knowledge", g.knowledge, "knowledge_name", "название"),
                                         ("competency", g.competencies, "competency_name", "название"),
                                         ("position", g.positions, "position_name", "название"),
                                         ("employee", g.employees, "full_name", "имя_сотрудника")):
        subject = node(kind, f"{kind}_id")
        parts += [say(nodes, subject, "rdf:type", F.lit(NODE_CLASSES[kind])),
                  say(nodes.where(F.col(name).isNotNull()), subject, predicate, F.col(name))]
    for holder, item, edges, predicate in (("competency", "knowledge", g.comp_req, "требует_знание"),
                                           ("position", "competency", g.pos_req, "требует_компетенцию"),
                                           ("employee", "knowledge", g.held, "обладает_знанием"),
                                           ("employee", "competency", emp_comp, "обладает_компетенцией"),
                                           ("employee", "position", emp_pos, "может_занимать_должность")):
        parts.append(say(edges, node(holder, f"{holder}_id"), predicate, node(item, f"{item}_id")))
    return reduce(DataFrame.unionByName, parts).distinct()


def assignment_knowledge_gaps(g: SkillsGraph, assignments: DataFrame) -> DataFrame:
    """(employee_id, position_id, knowledge_id) for knowledge an assigned employee still needs.

    The position -> knowledge requirement (through its competencies) is a small dimension-side
    join; the assignments stream through it and are anti-joined with the held edges.
    """
    assigned = assignments.select("employee_id", "position_id").distinct()
    needed = assigned.join(position_knowledge(g), "position_id")
    return needed.join(g.held, ["employee_id", "knowledge_id"], "left_anti")


def position_knowledge_gap(g: SkillsGraph, assignments: DataFrame) -> DataFrame:
    """Per distinct assignment with something left to learn: the sorted missing knowledge ids."""
    return (assignment_knowledge_gaps(g, assignments)
            .groupBy("employee_id", "position_id")
            .agg(F.array_sort(F.collect_set("knowledge_id")).alias("missing_knowledge_ids")))


def knowledge_gap_demand(g: SkillsGraph, assignments: DataFrame) -> DataFrame:
    """Per knowledge item: distinct assigned employees who still need it."""
    return (assignment_knowledge_gaps(g, assignments)
            .groupBy("knowledge_id").agg(F.count_distinct("employee_id").alias("employees")))


def competency_coverage(g: SkillsGraph, emp_comp: DataFrame | None = None) -> DataFrame:
    """Per competency: holders and their share of all employees (NULL share with none)."""
    emp_comp = emp_comp if emp_comp is not None else infer_competencies(g)
    total = g.employees.count()
    holders = emp_comp.groupBy("competency_id").agg(F.count(F.lit(1)).alias("holders"))
    n = F.coalesce(F.col("holders"), F.lit(0)).cast("long")
    share = (n / F.lit(total)).cast("double") if total > 0 else F.lit(None).cast("double")
    return (g.competencies.select("competency_id").join(holders, "competency_id", "left")
            .select("competency_id", n.alias("holders"), share.alias("share")))
