"""Data quality checks for raw input, staged rows and star schema key constraints."""
