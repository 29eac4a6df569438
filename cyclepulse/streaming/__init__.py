"""Structured Streaming versions of the trip jobs.

Every stream reads trip rows (or file versions) as they arrive, keeps no watermark so
that a row counts however late it arrives, and writes through ``foreachBatch`` into
per-batch folders (``batch_id=N``) with overwrite semantics. A micro-batch replayed
after a failure overwrites its own folder, so restarts from the checkpoint never
double rows; readers take the latest state per key.
"""
