"""Ball-by-ball cricket analytics on Spark: ingestion, feature tables, data quality checks, ratings and models."""

__version__ = "0.1.0"
