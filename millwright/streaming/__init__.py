"""Structured Streaming jobs that incrementally update a store's tables.

Jobs that accept arbitrarily late data can never evict state. State that grows with signal volume is kept in the
store's partitioned tables, where old daily partitions are left untouched. Spark's state store holds the rest: open
hourly windows bounded by a watermark, one row per work order, and one row of counters per batch.
"""
