"""Queries that run a stream to completion on a trial warehouse and return the output table."""
