"""Structured Streaming jobs that incrementally update persistent tables.

Each job has its own directory for its checkpoint and tables. Micro-batch n commits version n + 1 of each table,
and version 0 is the initial state. Replays are idempotent: a batch replayed after a restart reads the preceding
versions and skips writes it has already committed, so no rows are lost or duplicated. Restart a job with the same
directory to resume it.

The jobs set no watermark, because changes must be processed no matter how late they arrive.
"""
