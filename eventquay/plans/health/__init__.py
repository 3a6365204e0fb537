"""Ingestion health checks: completeness, latency, throughput, duplicates and skew."""
