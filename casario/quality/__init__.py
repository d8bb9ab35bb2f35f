"""Data quality checks and repairs for the crawled data."""
