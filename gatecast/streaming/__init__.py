"""Streaming jobs that incrementally update stored tables.

Meter documents can arrive weeks late and must never be dropped, so no watermark could safely evict
Spark-managed state. The jobs keep their state in partitioned tables instead. This uses no memory,
and each micro-batch rewrites only the affected partitions.
"""
