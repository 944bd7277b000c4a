"""Batch jobs.

Each job is a function taking ``(spark, source)``, where ``source`` is the landing directory of the
input tables. Jobs that write tables also take ``output``, which defaults to a scratch directory.
"""
