"""Warehouse pipeline from raw tables: staging, unified postings, the three marts and their build."""
