"""Structured Streaming jobs that incrementally update plain Parquet tables.

No job sets a watermark, so late data is never dropped. Each job stores its checkpoint and tables
under one output directory, and resumes from there after a restart without losing or duplicating
data.

The review text jobs segment each micro-batch as a standalone table and merge its aggregates into
the stored totals. A lexicon too large to broadcast requires a re-aggregation that streaming query
plans do not support.
"""
