"""I/O for raw match files, Parquet tables and the shared scratch folder."""
