"""Properties: results do not depend on input partitioning, products always have a broadcast
side, and the text parsers agree with a plain-Python statement of the rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from learnmart.functions.parsing import parse_decimal_comma, parse_int
from learnmart.operators.cleaning import clean_user_logs
from learnmart.plans import marts
from learnmart.plans import skills as S
from learnmart.sources.tables import read_skills_tables, read_table
from tests.builders import T0


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_mart_does_not_depend_on_partitioning(spark, odd_dir):
    raw = read_table(spark, odd_dir, "user_logs")
    depts = read_table(spark, odd_dir, "departments")
    a = marts.performance_mart(clean_user_logs(raw.repartition(1)), depts, T0)
    b = marts.performance_mart(clean_user_logs(raw.repartition(7, "exported_at")), depts, T0)
    assert same(a, b)


def test_inference_does_not_depend_on_partitioning(spark, odd_dir):
    t = read_skills_tables(spark, odd_dir)
    t2 = dict(t, employees=t["employees"].repartition(5, "knowledge_id"))
    assert same(S.infer_positions(S.build_graph(t)), S.infer_positions(S.build_graph(t2)))


def test_products_have_a_broadcast_side(spark, odd_dir):
    g = S.build_graph(read_skills_tables(spark, odd_dir))
    for df in (S.competency_gaps(g), S.position_gaps(g), S.infer_competencies(g)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan


WS = " \t\n\r\f\x0b"


def py_int(text):
    """The integer rule in plain Python: trim, empty is missing, optional sign and digits."""
    if text is None:
        return None, False
    t = text.strip(WS)
    if t == "":
        return None, False
    if re.fullmatch(r"[+-]?[0-9]+", t) and -2**31 <= int(t) < 2**31:
        return int(t), False
    return None, True


def py_decimal(text):
    """The decimal-comma rule in plain Python: trim, commas become dots, a plain number."""
    if text is None:
        return None, False
    t = text.strip(WS).replace(",", ".")
    if t == "":
        return None, False
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t), False
    return None, True


ALPHABET = st.sampled_from(list("0123456789,.+-eE ") + ["\t", "x", "н", "d"])
TEXTS = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=6)), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_parsers_match_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    iv, ib = parse_int(F.col("t"))
    dv, db = parse_decimal_comma(F.col("t"))
    rows = df.select("t", iv.alias("iv"), ib.alias("ib"), dv.alias("dv"), db.alias("db")).collect()
    for r in rows:
        assert (r["iv"], r["ib"]) == py_int(r["t"]), r
        want_v, want_b = py_decimal(r["t"])
        assert r["db"] == want_b, r
        if want_v is None:
            assert r["dv"] is None, r
        else:
            assert r["dv"] == want_v, r


EDGES = st.lists(st.tuples(st.integers(1, 6), st.integers(1, 5)), max_size=25)
