"""Readers for the monitoring centre's source tables: Parquet extracts, a live database, and text dumps."""
