"""Readers for the platform's inputs: parquet tables, text files and record streams."""
