"""Spark jobs for text, browsing history, ratings, graphs and flight logs."""

__version__ = "0.2.0"
