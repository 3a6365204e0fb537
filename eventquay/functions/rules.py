"""Validation rules for typed events. Each evaluates to true or false, never null."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventquay.functions.json_text import is_json
from eventquay.schema import COLUMN_LIMITS, EVENT_KEY, EVENT_TYPES, METADATA_FIELDS

# A rule's name is the rejection reason for rows that fail it.
Rules = Mapping[str, Column]

VALIDITY_REASONS = ("missing_key", "bad_time", "bad_type")
REJECTION_REASONS = (*VALIDITY_REASONS, "too_long", "bad_metadata")


def has_event_id() -> Column:
    """Check that the event id is not null. An empty string is a valid id."""
    return F.isnotnull(EVENT_KEY)


def has_timestamp() -> Column:
    """Check that the event timestamp was parsed successfully."""
    return F.isnotnull("timestamp")


def has_allowed_type(event_types: Sequence[str] = EVENT_TYPES) -> Column:
    """Check that the event type exactly matches one of `event_types`."""
    return F.isnotnull("event_type") & F.col("event_type").isin(*event_types)


def within_length_limits(limits: Mapping[str, int] = COLUMN_LIMITS) -> Column:
    """Check that no string exceeds its column's length limit.

    Byte length is an upper bound, so characters are counted only when it exceeds the limit.
    """
    return F.expr(
        " AND ".join(
            f"({name} IS NULL OR octet_length({name}) <= {limit} OR length({name}) <= {limit})"
            for name, limit in limits.items()
        )
    )


def has_valid_metadata() -> Column:
    """Check that metadata is null or JSON. An extracted field proves validity without a reparse."""
    extracted_fields = ", ".join(METADATA_FIELDS)
    return F.expr(
        f"metadata IS NULL OR coalesce({extracted_fields}) IS NOT NULL"
    ) | is_json("metadata")


def validity_rules(event_types: Sequence[str] = EVENT_TYPES) -> Rules:
    """Return the rules requiring an event key, a timestamp and an allowed event type."""
    return dict(
        zip(
            VALIDITY_REASONS,
            (has_event_id(), has_timestamp(), has_allowed_type(event_types)),
        )
    )


def acceptance_rules(event_types: Sequence[str] = EVENT_TYPES) -> Rules:
    """Return the validity rules plus the table's length and metadata constraints."""
    conditions = (
        *validity_rules(event_types).values(),
        within_length_limits(),
        has_valid_metadata(),
    )
    return dict(zip(REJECTION_REASONS, conditions))
