"""Ingestion, daily metrics and risk statistics for public ledgers, on PySpark."""
