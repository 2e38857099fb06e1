"""Row numbers that stay the same in every scan of stored files."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_FILE = 1 << 36


def numbered(docs: DataFrame, *columns: Column) -> DataFrame:
    """``columns`` of ``docs`` behind ``row``, a number that names the file and the place in it.

    Spark may cut files differently from one scan to the next, as executors come and go; these numbers
    do not depend on it. Rows that come from no file are numbered by their partitions, which are fixed.
    """
    files = sorted(docs.inputFiles())
    if not files:
        return docs.select(F.monotonically_increasing_id().alias("row"), *columns)
    # From an Arrow table, unlike a list, Spark needs no Python workers on the executors.
    order = docs.sparkSession.createDataFrame(pa.table({"file": pa.array(range(len(files)), pa.int64()), "path": files}))
    rows = docs.select(F.input_file_name().alias("path"), F.col("_metadata.row_index").alias("at"),
                       F.struct(*columns).alias("own"))
    unknown = F.raise_error(F.concat(F.lit("numbered: no such input file: "), "path")).cast("long")
    number = F.col("file") * ROWS_PER_FILE + F.col("at")
    # The last value is never reached. It tells Spark that no number is NULL, which spares joins a filter.
    return rows.join(F.broadcast(order), "path", "left").select(
        F.coalesce(number, unknown, F.lit(0)).alias("row"), "own.*")
