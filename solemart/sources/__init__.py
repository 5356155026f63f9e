"""Readers and writers for raw feeds, the landing directory, Parquet tables and scratch space."""
