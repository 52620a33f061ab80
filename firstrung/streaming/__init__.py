"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job takes `(spark, source_dir, warehouse_dir, pace)` and checkpoints to the warehouse, so
rerunning it with the same directory resumes where it stopped. No job sets a watermark, so late
data is never dropped.
"""
