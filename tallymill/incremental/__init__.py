"""Persistent tables that are updated incrementally by merging in new batches."""
