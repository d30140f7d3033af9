"""Batch sources for loads: SQL queries over catalog tables, and files registered as tables."""
