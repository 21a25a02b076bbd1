"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job takes ``(spark, data)`` and a ``StreamRun``, and returns the table it maintains. No job
uses a watermark, so late data is never dropped. ``results_sql`` defines the expected final results
as DuckDB queries for the tests.
"""
