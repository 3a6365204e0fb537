"""Detect and redact personally identifiable information (PII) without labelled examples.

`candidates` generates spans, the `labelers` vote on them, and `model` learns from corpus-wide votes
how accurate each labeler is and which spans to report. `spans` runs the pipeline on Spark.
"""
