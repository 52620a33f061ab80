"""Data sinks: Parquet tables in a warehouse directory, and scratch space on shared storage."""
