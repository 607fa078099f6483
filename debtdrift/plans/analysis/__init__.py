"""Analytical queries over the models: history, peer comparison, data gaps and source coverage."""
