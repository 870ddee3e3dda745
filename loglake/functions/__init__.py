"""Column expressions for connection log fields, using only built-in Spark functions."""
