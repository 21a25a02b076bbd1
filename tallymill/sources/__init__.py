"""Readers for the input tables and loaders for raw comma-separated lines."""
