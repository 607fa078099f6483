"""Data sources and sinks: input tables, landed documents and the warehouse."""
