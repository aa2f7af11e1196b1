"""Data quality checks and repairs for source rows that would break a load."""
