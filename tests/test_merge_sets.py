"""Keyed merges and set operators on small hand-built tables."""

from learnmart.operators import merge


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_insert_missing_keeps_stored_rows(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    new = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    assert rows(merge.insert_missing(target, new, ["k"]), "k", "v") == [(1, "a"), (2, "b"), (3, "C")]


def test_upsert_replaces_and_never_deletes(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    new = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    assert rows(merge.upsert(target, new, ["k"]), "k", "v") == [(1, "a"), (2, "B"), (3, "C")]
    empty = spark.createDataFrame([], "k int, v string")
    assert rows(merge.upsert(target, empty, ["k"]), "k", "v") == [(1, "a"), (2, "b")]


def test_update_from_overwrites_with_nulls(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k int, v string, w int")
    source = spark.createDataFrame([(2, None, 99), (5, "x", 0)], "k int, v string, w int")
    out = merge.update_from(target, source, ["k"], ["v", "w"])
    assert rows(out, "k", "v", "w") == [(1, "a", 10), (2, None, 99)]
