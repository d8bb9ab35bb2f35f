"""Ingestion: lands fetched pages as files and parses landed files into records."""
