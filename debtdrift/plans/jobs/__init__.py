"""Queries that run a job end to end on a trial warehouse and return its output."""
