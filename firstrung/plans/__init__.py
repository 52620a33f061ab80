"""Batch jobs, grouped by subject area.

A job takes `(spark, source_dir)` and returns a DataFrame. Jobs that write tables also take a
`warehouse_dir`; if it is omitted, they write to a new directory under `spark.checkpoint.dir`.
"""
