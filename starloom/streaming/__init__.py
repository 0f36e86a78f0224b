"""Streaming jobs that incrementally update stored results as feed files arrive.

Rows can arrive months late and still affect results, so any watermark would risk dropping data.
Instead, each job keeps its state in warehouse tables and commits every micro-batch under its batch ID.
Spark replays an interrupted batch with the same ID and rows, and tables skip IDs they have already
committed, giving exactly-once semantics. Batch IDs come from the checkpoint, so a job's checkpoint
and tables must be retained or deleted together.
"""
