"""The skills graph worked out by hand, before and after edits."""

import pytest
from pyspark.sql import functions as F

from learnmart.jobs import skills as jobs
from learnmart.plans import skills as S
from tests.builders import assignments, graph_edits, skills_tables

COMP_REQ = {1: [1, 2, 3], 2: [4, 5], 3: [1, 4, 5], 4: [5, 6, 7], 5: [1, 9], 6: [8, 9], 7: [4, 10], 8: [4, 5]}
POS_REQ = {1: [2, 3], 2: [2, 3], 3: [5], 4: [2], 5: [3]}
EMPLOYEES = {1: [1, 4, 5], 2: [1, 4, 5], 3: [1, 2, 9], 4: [5, 6, 7], 5: [5, 6, 7], 6: [4, 5, 10], 7: [1, 2, 3]}
EDITS = [(1, "add_requirement", None, None, 4, 4, None), (2, "add_requirement", None, None, 2, 1, None),
         (3, "add_knowledge", 5, None, None, None, 1), (4, "add_knowledge", 5, None, None, None, 4),
         (5, "add_employee_all", 8, "Employee 8", None, None, None),
         (6, "add_requirement", None, None, 4, 4, None)]


def grouped(df, key, val):
    out = {}
    for r in df.collect():
        out.setdefault(r[key], set()).add(r[val])
    return out


@pytest.fixture(scope="module")
def graphs(spark):
    g = S.build_graph(skills_tables(spark, COMP_REQ, POS_REQ, EMPLOYEES))
    return g, S.apply_graph_edits(g, graph_edits(spark, EDITS))


def test_inference_before_edits(graphs):
    g, _ = graphs
    comp = grouped(S.infer_competencies(g), "employee_id", "competency_id")
    pos = grouped(S.infer_positions(g), "employee_id", "position_id")
    assert comp == {1: {2, 3, 8}, 2: {2, 3, 8}, 3: {5}, 4: {4}, 5: {4}, 6: {2, 7, 8}, 7: {1}}
    assert pos == {1: {1, 2, 4, 5}, 2: {1, 2, 4, 5}, 3: {3}, 6: {4}}


def test_inference_after_edits(graphs):
    _, h = graphs
    comp = grouped(S.infer_competencies(h), "employee_id", "competency_id")
    pos = grouped(S.infer_positions(h), "employee_id", "position_id")
    assert comp[5] == {2, 3, 4, 8} and comp[8] == set(range(1, 9))
    assert sum(len(v) for v in comp.values()) == 24
    assert pos == {1: {1, 5}, 2: {1, 5}, 3: {3}, 5: {1, 4, 5}, 8: {1, 2, 3, 4, 5}}


def test_gap_counts(graphs):
    g, h = graphs
    for graph, k_missing, c_missing in ((g, 79, 33), (h, 72, 38)):
        cg = S.competency_gaps(graph)
        pg = S.position_gaps(graph)
        assert cg.select(F.sum(F.size("missing_knowledge_ids"))).first()[0] == k_missing
        assert pg.select(F.sum(F.size("missing_competency_ids"))).first()[0] == c_missing
        # Qualified rows equal the inference rules.
        q = cg.where("qualified").select("employee_id", "competency_id")
        inf = S.infer_competencies(graph)
        assert q.exceptAll(inf).count() == 0 and inf.exceptAll(q).count() == 0


def test_validate_old_positions_against_edited_graph(spark, graphs):
    g, h = graphs
    before = S.infer_positions(g).collect()
    held = assignments(spark, [(r["employee_id"], r["position_id"]) for r in before])
    bad = S.validate_positions(held, S.infer_competencies(h), h.pos_req)
    assert sorted((r["employee_id"], r["position_id"]) for r in bad.collect()) == \
        [(1, 2), (1, 4), (2, 2), (2, 4), (6, 4)]
    assert S.validate_positions(held, S.infer_competencies(g), g.pos_req).count() == 0
    stale = S.stale_positions(g, h)
    assert sorted((r[0], r[1]) for r in stale.collect()) == [(1, 2), (1, 4), (2, 2), (2, 4), (6, 4)]


def test_empty_requirement_unknown_item_and_duplicates(spark):
    t = skills_tables(spark, {1: [1, 1, 2], 2: []}, {1: [1], 2: []},
                      {1: [1, 2], 2: [99], 3: []}, n_knowledge=3, n_comp=2, n_pos=2)
    g = S.build_graph(t)
    comp = grouped(S.infer_competencies(g), "employee_id", "competency_id")
    # Competency 2 requires nothing: everyone has it, including employee 2 (only an unknown item).
    assert comp == {1: {1, 2}, 2: {2}}
    assert S.link_employee_knowledge(t["employees"], t["knowledge"]).count() == 2


def test_dangling_requirement_fails(spark):
    t = skills_tables(spark, {1: [1, 42]}, {1: [1]}, {1: [1]}, n_knowledge=3, n_comp=1, n_pos=1)
    with pytest.raises(S.DanglingReference):
        S.build_graph(t)


def test_whole_skills_job(spark, tmp_path):
    from learnmart.plans import runs
    t = skills_tables(spark, COMP_REQ, POS_REQ, EMPLOYEES)
    g = S.build_graph(t)
    held_before = assignments(spark, [(r["employee_id"], r["position_id"]) for r in S.infer_positions(g).collect()])
    counts = runs.competency_inference_job(spark, t, graph_edits(spark, EDITS), held_before, str(tmp_path / "out"))
    assert counts == {"employee_competencies": 24, "employee_positions": 13, "assignment_violations": 5,
                      "competency_gaps": 64, "position_gaps": 40, "employee_summary": 8}


def test_employee_names_and_sets(spark):
    from learnmart.sources.schemas import EMPLOYEES
    # Made-up names: spellings of one person differing by case and a trailing space.
    rows = [(1, "Ann Lee", 3), (1, "ANN LEE", 1), (1, "Ann Lee ", 3), (1, None, 7), (2, None, 4), (None, "X", 1)]
    df = spark.createDataFrame(rows, EMPLOYEES)
    sets = {r["employee_id"]: (r["full_name"], list(r["knowledge_ids"])) for r in S.employee_knowledge_sets(df).collect()}
    assert sets == {1: ("Ann Lee ", [1, 3])}
    assert S.dedupe_employee_rows(df).count() == 6


def test_loading_the_skills_tables_reads_every_column(spark, sf_dir, tmp_path):
    got = {(r.table_name, r.column_name): (r.rows, r.distinct_values) for r in jobs.load_competency_tables(spark, sf_dir).collect()}
    assert len(got) == 13 and got["knowledge", "knowledge_id"] == (240, 240)
    # Tables made up for the test, one with text where a number belongs.
    for name, df in skills_tables(spark, {1: [1]}, {1: [1]}, {1: [1]}).items():
        wrong = df.withColumn("knowledge_id", F.lit("one")) if name == "competency_knowledge" else df
        wrong.write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(Exception, match="(?i)knowledge_id"):
        jobs.load_competency_tables(spark, str(tmp_path)).collect()


def test_nearest_position_and_what_single_items_open(spark):
    tables = skills_tables(spark, {1: [1, 2], 2: [3], 3: []}, {1: [1], 2: [1, 2], 3: [3], 4: [2]},
                           {1: [1], 2: [1, 2, 3], 3: [None], 4: [1, 2]}, n_comp=3, n_pos=4)
    g = S.build_graph(tables)
    plan = {r.employee_id: (r.position_id, r.missing_knowledge_ids) for r in S.next_position_plan(g).collect()}
    assert plan == {1: (1, [2]), 3: (4, [3]), 4: (2, [3])}
    impact = {r.knowledge_id: (r.employees, r.openings) for r in S.training_impact(g).collect()}
    assert impact == {k: {2: (1, 1), 3: (3, 4)}.get(k, (0, 0)) for k in range(1, 11)}
