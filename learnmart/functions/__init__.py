"""Column expressions shared by many jobs. All are built-in Spark expressions (no Python UDFs)."""
