"""Data quality checks and diagnostic reports."""
