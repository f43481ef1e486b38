"""Continuous ingestion of arriving record files."""
