"""Data quality checks to run on the source tables before relying on their reports."""
