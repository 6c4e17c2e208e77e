"""Column expressions for offsets and JSON, using only built-in Spark functions (no UDFs)."""
