"""Readers for landed tables, CSV files and REST providers."""
