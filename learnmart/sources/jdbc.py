"""Relational-database source and sink for the marts.

Reads are split into ``num_partitions`` range queries on a numeric column so executors read in
parallel; writes go through Spark's JDBC writer in batches. The connection URL, table names and
driver come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str,
                    num_partitions: int, properties: dict | None = None) -> DataFrame:
    """Partitioned read of ``table``: bounds come from one MIN/MAX query on the database."""
    props = dict(properties or {})
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                                   f"FROM {table}) b", properties=props).first())
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(lo),
                           upperBound=int(hi) + 1, numPartitions=num_partitions,
                           properties=props)


def write_jdbc_table(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                     mode: str = "append", properties: dict | None = None,
                     num_partitions: int | None = None) -> None:
    """Write ``df`` to ``table`` in batches of ``batch_size`` rows per round trip.

    ``num_partitions`` caps the number of concurrent connections.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    out.write.jdbc(url, table, mode=mode, properties=props)

