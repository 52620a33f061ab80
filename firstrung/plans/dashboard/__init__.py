"""Queries for the dashboard's charts, date filter and KPIs."""
