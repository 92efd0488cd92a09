"""Column expressions: each takes and returns Spark ``Column`` objects."""
