"""Batch jobs. Each takes ``(spark, data)``, reads the raw tables and returns its result.

``data`` is described in ``tallymill.sources.tables``. Each module has a matching ``*_sql`` module
of equivalent DuckDB queries, which the tests use as reference implementations.
"""
