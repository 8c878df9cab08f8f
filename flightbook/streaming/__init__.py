"""Structured Streaming jobs that update tables incrementally.

Reports can arrive arbitrarily late and must still be counted, so no watermark could safely evict
state. To avoid an unbounded state store, the jobs keep their state in tables partitioned by month,
and each micro-batch reads only the partitions it needs.

Every table commit records its batch ID. When Spark replays a micro-batch after a restart, tables
that have already committed it are skipped, which gives each job exactly-once semantics.
"""
