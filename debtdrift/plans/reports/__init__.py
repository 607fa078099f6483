"""Queries for the reports and dashboard sections."""
