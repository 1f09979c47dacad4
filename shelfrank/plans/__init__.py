"""Batch jobs that read and write stores, and the named queries that run them on a data directory."""
