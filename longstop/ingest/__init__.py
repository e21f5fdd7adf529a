"""Ingest raw match files into the deliveries and matches tables, and audit the parsing."""
