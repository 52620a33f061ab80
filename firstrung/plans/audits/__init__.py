"""Data quality checks on landed files and raw tables, to run before using or overwriting data."""
