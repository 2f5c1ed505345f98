"""Incremental updates to stored tables from new batches of payments and reports."""
