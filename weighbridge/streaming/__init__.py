"""Structured Streaming jobs that incrementally update tables as responses and deliveries arrive.

Late data is never dropped, so no job uses a watermark. Previously seen delivery IDs are kept in
Spark's RocksDB state store, and all other state in Parquet tables. Writes are idempotent: each
micro-batch writes to directories named after its batch ID, so a retry overwrites its own output.
Results are therefore independent of arrival order, micro-batch boundaries and restarts.
"""
