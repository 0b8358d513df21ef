"""Incremental Structured Streaming jobs.

Each job reads new files from its input table, updates its output tables after every micro-batch, and
returns the main table. When rerun with the same `output_dir`, it resumes from the checkpoint there
without writing duplicates. No job uses a watermark, so late data is never dropped.
"""
