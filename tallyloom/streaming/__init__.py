"""Structured Streaming jobs that update tables incrementally.

Most of these jobs never drop late data, so they cannot use watermarks, and without watermarks a
state store would grow without bound. Instead, they keep state in Parquet, partitioned by date or
by key, and each micro-batch reads and rewrites the affected partitions. Every step is
idempotent, so the tables stay correct even if a batch is delivered twice.
"""
