"""Models fitted to the data: forecasts, peer clusters, anomalies and tag suggestions."""
