"""Data sources: Parquet tables with explicit schemas, and landed CSV files."""
