"""Queries for each model, from the staging tables to the ranking."""
