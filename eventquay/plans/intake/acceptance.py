"""Feed validation: rule filters, column constraint checks and quarantine of rejected rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from eventquay.functions.rules import (
    Rules,
    has_allowed_type,
    has_event_id,
    has_timestamp,
)
from eventquay.operators.normalize import convert_fields, extract_metadata_fields
from eventquay.operators.screening import (
    add_rejection_reasons,
    write_accepted_and_rejected,
    filter_valid_events,
    find_violations,
)
from eventquay.schema import EVENT_TYPES
from eventquay.sources.datasets import WIRE_EVENTS
from eventquay.storage.workspace import create_workspace

_OUTPUT_COLUMNS = (
    "file_name",
    "line_no",
    "event_id",
    "event_type",
    "user_id",
    "timestamp",
)


def validate_and_publish_feed(
    feed: DataFrame, target: str, rules: Rules | None = None
) -> tuple[DataFrame, DataFrame]:
    """Publish a feed's accepted and rejected rows to `target`, and return both.

    Raises RuntimeError if their combined row count differs from the feed's.
    """
    accepted, rejected = write_accepted_and_rejected(
        add_rejection_reasons(feed, rules), target
    )
    input_count = feed.count()
    output_count = accepted.select().union(rejected.select()).count()
    if input_count != output_count:
        raise RuntimeError(
            f"{input_count} rows were screened, but {target} holds {output_count}"
        )
    return accepted, rejected


def validate_events(
    spark: SparkSession, data_dir: str, event_types: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Return the feed rows with an event ID, a parseable timestamp and a type in `event_types`."""
    return filter_valid_events(
        convert_fields(WIRE_EVENTS.read(spark, data_dir)), event_types
    ).select(*_OUTPUT_COLUMNS)


def filter_has_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows with an event ID."""
    return _filter_by_rule(WIRE_EVENTS.read(spark, data_dir), has_event_id())


def filter_valid_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows with a parseable timestamp."""
    return _filter_by_rule(WIRE_EVENTS.read(spark, data_dir), has_timestamp())


def filter_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows with an allowed event type."""
    return _filter_by_rule(WIRE_EVENTS.read(spark, data_dir), has_allowed_type())


def enforce_column_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed values that exceed their column's length limit, and invalid JSON metadata."""
    violations = find_violations(
        extract_metadata_fields(WIRE_EVENTS.read(spark, data_dir))
    )
    return violations.select(
        "file_name", "line_no", "column_name", "event_id", "char_count", "char_limit"
    ).distinct()


def quarantine_rejects(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the validated feed and return the quarantined rows with all rejection reasons."""
    feed = WIRE_EVENTS.read(spark, data_dir)
    _, rejected = validate_and_publish_feed(
        feed, target or create_workspace(spark, "screened")
    )
    return rejected.select("file_name", "line_no", "event_id", "reasons")


def _filter_by_rule(feed: DataFrame, rule: Column) -> DataFrame:
    return convert_fields(feed).filter(rule).select(*_OUTPUT_COLUMNS)
