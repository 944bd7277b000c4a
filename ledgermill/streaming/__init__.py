"""Structured Streaming jobs.

Each job consumes the files that have landed under ``source`` and returns its output table.
Rerunning a job with the same ``output`` resumes from its checkpoint.
"""
