"""Ingest e-commerce JSON events into a keyed table, maintain the table, and report on it."""

from eventquay.session import build_session
from eventquay.sources.event_table import EventTable
from eventquay.sources.jdbc import JdbcEventTable

__all__ = ["EventTable", "JdbcEventTable", "build_session"]
__version__ = "0.1.0"
