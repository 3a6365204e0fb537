"""Structured Streaming jobs: ingestion, ingestion monitoring and continuously updated views."""
