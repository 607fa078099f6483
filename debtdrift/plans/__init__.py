"""Predefined queries over a directory of input tables.

Each subpackage has a ``queries`` module of ``(spark, data_dir) -> DataFrame`` functions. An
adjacent ``.sql`` file named after each query holds the DuckDB reference SQL used by the tests.
"""
