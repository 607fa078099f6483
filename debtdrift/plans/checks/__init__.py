"""Queries that return data quality violations."""
