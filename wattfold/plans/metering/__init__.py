"""Meter data ingestion and quality checks."""
