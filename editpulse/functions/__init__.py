"""Column expressions: feed text rules and time buckets."""
