"""Readers and ingestion jobs for the source feeds and tables."""
