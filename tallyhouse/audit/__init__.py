"""Data quality checks: profiling, referential integrity, reconciliation, duplicates and likely data entry errors."""
