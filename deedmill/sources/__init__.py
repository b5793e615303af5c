"""Readers and writers for the listing API, the raw zone, Parquet tables and the catalog."""
