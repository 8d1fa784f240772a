"""Readers and writers for Parquet tables, rating CSV files, result files and tables that support upserts."""
