"""Readers and writers: Parquet tables, JSON records, CSV and JSON exports, report documents."""
