"""Data quality checks for the data lake and incoming records."""
