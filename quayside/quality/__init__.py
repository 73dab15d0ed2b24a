"""Input data quality checks: row validation, key integrity, duplicates and likely entry errors."""
