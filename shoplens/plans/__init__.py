"""Composed batch jobs: ingestion, analysis runs and reports."""
