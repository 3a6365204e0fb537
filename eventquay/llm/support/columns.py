"""Small column helpers."""

import json
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F


def temp_column_name() -> str:
    """Return a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid4().hex}"


def array_literal(values: list, array_type: str) -> Column:
    """Build an array literal, sending it to the JVM in one call instead of one per element."""
    return F.from_json(F.lit(json.dumps(values)), array_type)


def sanitized_text() -> Column:
    """Return `text` for Python tasks, with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )
