"""Readers and writers: Parquet tables, JSON Lines, document collections, landing files."""
