"""Ingestion and analysis of the raw Stellar tables."""
