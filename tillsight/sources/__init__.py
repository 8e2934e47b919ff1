"""Readers and writers for CSV exports, Parquet tables, JSON documents and upserted tables."""
