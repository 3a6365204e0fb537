"""Build, merge into, compact, export and query the event table."""
