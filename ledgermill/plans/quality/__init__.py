"""Data quality checks and reconciliations for landed and derived tables."""
