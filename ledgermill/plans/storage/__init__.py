"""Planning, backfilling, repairing and exporting tables by height range."""
