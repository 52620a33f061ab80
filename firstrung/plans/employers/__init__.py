"""Employer comparisons and entity resolution."""
