"""Structured Streaming jobs: continuous ingestion and running totals of time entries."""
