"""Ingest CSV files from the landing folder into cleaned, merged Parquet tables."""
