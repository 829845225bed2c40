"""I/O layer: source schemas, Parquet and CSV tables, keyed tables and scratch storage."""
