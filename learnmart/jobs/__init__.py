"""One callable per named query: ``fn(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds one Parquet table per name (``user_logs.parquet``, ``departments.parquet``,
...). Each module also carries DuckDB SQL that states what some of its queries return; the
tests run both and compare.
"""
