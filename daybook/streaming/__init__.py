"""Structured Streaming jobs that incrementally update stored results as files arrive.

These jobs accept arbitrarily late data, so a watermark could never evict their state. To avoid an unbounded
state store, they keep state in date-partitioned Parquet tables, and each micro-batch reads and rewrites only
the partitions it can affect.
"""
