"""Detect companies drifting toward credit stress by analyzing their public filings with Spark."""

__version__ = "0.1.0"
