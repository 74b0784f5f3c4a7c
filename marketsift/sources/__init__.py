"""I/O for input tables, the data lake, upsert tables and scratch storage."""
