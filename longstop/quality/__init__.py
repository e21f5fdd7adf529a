"""Data quality checks for the stored tables: validation, key uniqueness, reconciliation and profiling."""
