"""Keyed merges on immutable tables: insert-if-absent, upsert and update-from.

Stored tables are Parquet snapshots, so a merge is computed as a new DataFrame (anti join plus
union, or an outer join with a match flag) and then published as a new version.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def insert_missing(target: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows unchanged, plus each new row whose key the target lacks."""
    return target.unionByName(new.join(target.select(*keys), keys, "left_anti"),
                              allowMissingColumns=True)


def upsert(target: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """New rows replace target rows with the same key; other target rows stay. Never deletes.

    Both tables are read once and meet in one shuffle. A NULL in the key matches nothing.
    """
    both = target.withColumn("_is_new", F.lit(False)).unionByName(
        new.withColumn("_is_new", F.lit(True)), allowMissingColumns=True)
    replaced = F.max("_is_new").over(Window.partitionBy(*keys))
    has_key = reduce(and_, [F.col(k).isNotNull() for k in keys])
    return (both.withColumn("_replaced", replaced & has_key)
            .where("_is_new OR NOT _replaced").drop("_is_new", "_replaced"))


def update_from(target: DataFrame, source: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Matched target rows take the source's ``cols`` (NULLs included); unmatched rows keep theirs.

    The match is decided by a flag, not by ``coalesce``, so a NULL in the source does overwrite.
    The source must hold at most one row per key.
    """
    src = source.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in cols],
                        F.lit(True).alias("_matched"))
    out = target.join(src, keys, "left")
    out = out.withColumns({c: F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c))
                           for c in cols})
    return out.drop("_matched", *[f"_new_{c}" for c in cols])
