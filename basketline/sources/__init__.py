"""Readers and writers for input files, Parquet tables, databases and job outputs."""
