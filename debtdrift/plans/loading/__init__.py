"""Queries that ingest source documents and extracted batches into the raw tables."""
