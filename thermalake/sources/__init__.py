"""Readers: Parquet tables, JSON and XML document columns, uploaded CSV lines."""
