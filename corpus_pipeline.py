"""From raw documents to packed training sequences.

``run(spark, tables)`` applies ``STAGES`` one after another to the table ``documents`` of a folder.
Each stage takes (spark, docs, tables); its result is stored as Parquet and read back for the next.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnmart.llm.decontamination import without_items
from learnmart.llm.lines import remove_repeated_lines
from learnmart.llm.ngram_join import first_of_each_group
from learnmart.llm.packing import pack, token_pieces
from learnmart.llm.quality import fit_quality_model, keep_good
from learnmart.session import cut_lineage


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good(docs, fit_quality_model(docs, spark.read.parquet(f"{tables}/labels.parquet")))


def line_dedup(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take out lines that nearly repeat an earlier one; ``n_chars`` follows the text."""
    return remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group that shares most five-word sequences."""
    return first_of_each_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_items(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences; see ``learnmart.llm.packing.pack``."""
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The packed sequences of all documents that pass every stage."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
