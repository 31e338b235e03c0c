"""Readers and writers for Parquet directories, versioned tables, CSV files and SQL databases."""
