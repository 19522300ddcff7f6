"""Read-only data quality checks on the loaded employee table."""
