"""Structured Streaming jobs that update tables as files arrive.

Snapshots can arrive days late and must still be processed, so no job sets a watermark. Row-level
state is kept in date-partitioned tables, and each batch reads only the partitions it touches.
The state store is used only where the number of keys does not grow over time.
"""
