"""CSV sources: the portal's weekly export, the department dictionary and the skills tables.

All readers declare their schema (no inference), refuse a header whose names or order differ from it,
treat a doubled quote as an escaped quote and stop at the first malformed row (FAILFAST).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from learnmart.sources.schemas import (COMPETENCIES, COMPETENCY_KNOWLEDGE, DEPARTMENTS, EMPLOYEES,
                                       KNOWLEDGE, POSITION_COMPETENCY, POSITIONS, RAW_USER_LOGS)

# An unquoted empty field is NULL and a quoted one ("") is the empty string; surrounding white
# space is data and is kept. The parser reports an unquoted empty field as ``nullValue``, so a
# marker that never occurs in text keeps the two kinds of empty apart.
NULL_MARKER = "\u0000"
CSV_OPTIONS = {"header": "true", "mode": "FAILFAST", "escape": '"', "quote": '"',
               "enforceSchema": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "nullValue": NULL_MARKER, "emptyValue": ""}


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV with a declared schema; a row that does not fit aborts the read."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def load_user_logs_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw weekly activity export (22 columns plus the export time)."""
    return read_csv(spark, path, RAW_USER_LOGS)


def load_departments_csv(spark: SparkSession, path: str) -> DataFrame:
    """The department dictionary ``(id, name)``."""
    return read_csv(spark, path, DEPARTMENTS)


SKILLS_CSV = {
    "knowledge": KNOWLEDGE,
    "competencies": COMPETENCIES,
    "positions": POSITIONS,
    "competency_knowledge": COMPETENCY_KNOWLEDGE,
    "position_competency": POSITION_COMPETENCY,
    "employees": EMPLOYEES,
}


def load_competency_tables_csv(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six skills tables from ``<folder>/<name>.csv``; names may hold quoted commas."""
    return {name: read_csv(spark, os.path.join(folder, f"{name}.csv"), schema)
            for name, schema in SKILLS_CSV.items()}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as headed CSV with the same quoting rules the readers use."""
    (df.write.mode("errorifexists").option("header", "true").option("escape", '"')
     .option("quote", '"').option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))

