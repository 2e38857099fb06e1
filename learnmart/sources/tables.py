"""Readers for the stored Parquet tables (one folder or file per table under a base path)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from learnmart.sources.schemas import SKILLS_TABLES, TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``<base>/<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema.

    Fails when the files lack a declared column, which would otherwise load as NULLs.
    """
    missing = set(TABLE_SCHEMAS[name].names) - set(spark.read.parquet(table_path(base_dir, name)).columns)
    if missing:
        raise ValueError(f"{name} lacks the columns {sorted(missing)}")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_skills_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The six skills tables used by the inference jobs, keyed by table name."""
    return {name: read_table(spark, base_dir, name) for name in SKILLS_TABLES}
