"""Batch jobs that persist their results: the four stages, full refreshes and incremental updates."""
