"""Readers and writers: Parquet tables, raw CSV files, model stores and upserted tables."""
