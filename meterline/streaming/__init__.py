"""Structured Streaming jobs.

Each job has a `start_*` function that takes streaming DataFrames and returns the running query, and
an entry point that runs it over the stored tables and reads back the output. When restarted with
the same output directory, a job resumes from its checkpoint.
"""
