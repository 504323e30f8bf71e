"""Incremental file ingestion and streaming jobs."""
