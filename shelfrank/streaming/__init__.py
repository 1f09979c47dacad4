"""Structured Streaming jobs that consume the rating stream.

Each ``start_...`` function takes a streaming DataFrame and returns the running query. Every job
resumes from its checkpoint, and replaying a micro-batch after a failure is idempotent.
"""
