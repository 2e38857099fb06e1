"""Row numbers of stored files, however Spark cuts them."""

from pyspark.sql import functions as F

from learnmart.llm.lines import remove_repeated_lines
from learnmart.llm.rows import numbered
from learnmart.llm.substrings import remove_repeats


def test_numbers_do_not_depend_on_how_files_are_cut(spark, tmp_path):
    folder = str(tmp_path / "made up %20 name")
    spark.range(4000).repartition(3).write.option("parquet.block.size", 4096).parquet(folder)
    seen = []
    for size in ("128m", "2k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            rows = numbered(spark.read.parquet(folder), F.col("id"))
            seen.append((rows.rdd.getNumPartitions(), dict(rows.collect())))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert seen[0][0] < seen[1][0]
    assert seen[0][1] == seen[1][1] and len(seen[0][1]) == 4000


def test_rows_without_a_file_are_numbered(spark):
    rows = numbered(spark.range(10).select("id", F.lit(1).alias("row")), F.col("id")).collect()
    assert len({r.row for r in rows}) == 10


def test_texts_are_shuffled_once_for_both_joins(spark, tmp_path):
    spark.createDataFrame([(i, f"a b c {i % 3}") for i in range(50)], "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    for found in (remove_repeated_lines(docs), remove_repeats(docs, 2)):
        found.collect()
        assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()


def test_file_numbers_need_no_python_workers(spark, tmp_path):
    folder = str(tmp_path / "ids")
    spark.range(10).write.parquet(folder)
    plan = numbered(spark.read.parquet(folder), F.col("id"))._jdf.queryExecution().toString()
    assert "LocalRelation" in plan and "RDD" not in plan
