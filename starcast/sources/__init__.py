"""Readers and writers for Parquet tables, JSON dumps, numeric CSV and job directories."""
