"""Intake of raw lines into accepted events: scanning, casting, validation, profiling and repair."""
