"""Structured Streaming jobs: continuous cleaning, aggregation, CSV loading,
request pricing and scaling statistics.  Every job keeps its progress in a
checkpoint folder, so a stopped job resumes without losing or repeating
input, and writes through an exactly-once sink (the file sink, or a
``foreachBatch`` step whose writes are idempotent per batch)."""
