"""Readers and writers: CSV feeds, uploaded files, Parquet directories and the warehouse."""
