"""Structured Streaming jobs that update stored tables incrementally.

Late data is never dropped, so there are no watermarks, and each job produces the same table as its batch
counterpart regardless of input batching or order. Per-player state is kept in Spark's state store.
Per-event state is kept in tables partitioned by day, where old partitions are only processed when late
data arrives for them. Every job can be stopped at any point and restarted with the same folder.
"""
