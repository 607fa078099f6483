"""Batch jobs that read and write a warehouse: load, build, publish and the nightly run."""
