"""Analyses built on the models: history, peer comparison, reconciliation and source coverage."""
