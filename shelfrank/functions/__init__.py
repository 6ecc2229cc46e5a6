"""Column expressions: hash buckets, strict integer parsing, ranking metrics, dot products."""
