"""Queries that train a machine learning model and return its predictions or results."""
