"""Composite jobs: the full refresh of every table, resumable, and partition-level rebuilds."""
