"""Source-to-sink reconciliation and detection of double-fired events."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventquay.functions.expressions import concat_matching_labels
from eventquay.functions.utc import to_micros
from eventquay.operators.ordered import SlicedWindow, lag_struct
from eventquay.operators.upsert import get_latest_deliveries
from eventquay.schema import COMPARED_COLUMNS, EVENT_KEY, EVENT_ORDER
from eventquay.sources.datasets import STORED_EVENTS, WIRE_EVENTS


def reconcile(
    source: DataFrame,
    sink: DataFrame,
    key: str = EVENT_KEY,
    columns: Sequence[str] = COMPARED_COLUMNS,
) -> DataFrame:
    """Compare two DataFrames that each have one row per `key`.

    `status` is `missing` (source only), `unexpected` (sink only), `matched` or `changed`. For
    changed rows, `changed_columns` lists the `columns` that differ. Comparisons are null-safe.
    """
    values_sql = f"struct({', '.join(columns)})"
    joined = source.selectExpr(key, f"{values_sql} AS sent").join(
        sink.selectExpr(key, f"{values_sql} AS stored"), key, "full_outer"
    )
    status_sql = """CASE WHEN stored IS NULL THEN 'missing' WHEN sent IS NULL THEN 'unexpected'
                     WHEN sent = stored THEN 'matched' ELSE 'changed' END AS status"""
    changed_columns = concat_matching_labels(
        {name: F.expr(f"NOT sent.{name} <=> stored.{name}") for name in columns}
    )
    return joined.select(
        key,
        F.expr(status_sql),
        F.when(F.expr("sent <> stored"), changed_columns).alias("changed_columns"),
    )


def find_double_fired_events(
    events: DataFrame, max_gap: timedelta = timedelta(seconds=1)
) -> DataFrame:
    """Find events within `max_gap` of a previous event with the same session, product and type.

    These duplicates have distinct event IDs, so the upsert can't deduplicate them.
    """
    action_keys = ["session_id", "product_id", "event_type"]
    actions = events.dropna(subset=action_keys).select(*action_keys, *EVENT_ORDER)
    return (
        SlicedWindow(actions, action_keys, EVENT_ORDER)
        .add(actions, before=lag_struct(*EVENT_ORDER))
        .selectExpr(
            EVENT_KEY,
            "session_id",
            "event_type",
            "before.event_id AS previous_event_id",
            "unix_micros(timestamp) - unix_micros(before.timestamp) AS gap_us",
        )
        .filter(f"gap_us <= {to_micros(max_gap)}")
    )


def reconcile_source_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each event's latest accepted delivery in the feed with its stored row."""
    latest_deliveries = get_latest_deliveries(
        WIRE_EVENTS.read(spark, data_dir), [EVENT_KEY, *COMPARED_COLUMNS]
    )
    return reconcile(latest_deliveries, STORED_EVENTS.read(spark, data_dir))


def double_fired_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored actions that were recorded twice under different event IDs."""
    return find_double_fired_events(STORED_EVENTS.read(spark, data_dir))
