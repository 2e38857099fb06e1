"""Lineage cuts land in the shared folder the session names and read back unchanged."""

from learnmart.session import cut_lineage, shared_dir


def test_cut_lineage_uses_the_shared_folder(spark):
    df = spark.range(100).selectExpr("id", "cast(id % 7 as int) AS k", "cast(NULL as string) AS s")
    cut = cut_lineage(df, "test")
    base = shared_dir(spark).replace("file:", "").rstrip("/")
    assert all(base in f for f in cut.inputFiles())
    assert [(f.name, f.dataType) for f in cut.schema] == [(f.name, f.dataType) for f in df.schema]
    assert cut.exceptAll(df).count() == 0 and df.exceptAll(cut).count() == 0
