"""Readers and writers: validated Parquet scans, CSV, stored tables."""
