"""Readers and writers for text formats, Parquet tables, reports and persisted state."""
