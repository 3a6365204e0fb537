"""Upsert history: event versions, column-level changes and daily restatements."""

from pyspark.sql import DataFrame, SparkSession

from eventquay.functions.expressions import alias_expressions
from eventquay.functions.measures import EVENT_REVENUE, to_money
from eventquay.functions.utc import utc_date
from eventquay.operators.ordered import lead_struct, lag_struct
from eventquay.operators.periods import build_value_periods
from eventquay.operators.screening import get_accepted_events
from eventquay.operators.upsert import arrival_window
from eventquay.schema import ARRIVAL_COLUMNS, COMPARED_COLUMNS, EVENT_KEY
from eventquay.sources.datasets import STORED_EVENTS, WIRE_EVENTS
from eventquay.storage.commits import publish
from eventquay.storage.workspace import create_workspace


def build_version_history(feed: DataFrame) -> DataFrame:
    """Return every version of each event in a feed with its validity period (SCD Type 2).

    An unchanged redelivery does not create a version, but reverting to earlier values does.
    """
    periods = build_value_periods(
        _select_accepted_deliveries(feed),
        arrival_window(feed),
        COMPARED_COLUMNS,
        "landed_at",
    )
    return periods.selectExpr(
        EVENT_KEY,
        "period_no AS version_no",
        "valid_from",
        "valid_to",
        *COMPARED_COLUMNS,
    )


def count_column_changes(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Count, per column, the feed's updates that changed, nulled, filled or kept its value.

    An update is an accepted delivery that follows a stored row or a delivery of the same event.
    """
    matched_stored = stored.join(
        feed.select(EVENT_KEY).distinct(), EVENT_KEY, "left_semi"
    )
    # Stored rows have null arrival columns, so they sort before any delivery.
    versions = _select_accepted_deliveries(feed).unionByName(
        matched_stored.select(EVENT_KEY, *COMPARED_COLUMNS), allowMissingColumns=True
    )
    updates = (
        arrival_window(feed)
        .add(versions, old=lag_struct("file_name", "line_no", *COMPARED_COLUMNS))
        .filter(
            "old IS NOT NULL AND NOT (old.file_name <=> file_name AND old.line_no <=> line_no)"
        )
    )
    count_exprs = ", ".join(
        f"""struct('{name}' AS column_name,
                   count_if(old.{name} <> {name}) AS changed,
                   count_if(old.{name} IS NOT NULL AND {name} IS NULL) AS nulled,
                   count_if(old.{name} IS NULL AND {name} IS NOT NULL) AS filled,
                   count_if(old.{name} <=> {name}) AS unchanged)"""
        for name in COMPARED_COLUMNS
    )
    return updates.selectExpr(f"inline(array({count_exprs}))")


def compute_daily_restatement(feed: DataFrame) -> DataFrame:
    """Compute the end-of-day and final event counts and revenue for each event date.

    A delivery counts toward the daily close if it had landed by midnight and its successor had not.
    """
    deliveries = get_accepted_events(feed).select(
        EVENT_KEY,
        *ARRIVAL_COLUMNS,
        utc_date("timestamp").alias("event_date"),
        utc_date("landed_at").alias("landed_on"),
        *alias_expressions(revenue=EVENT_REVENUE),
    )
    is_final = "successor IS NULL"
    is_current_at_close = (
        f"landed_on <= event_date AND ({is_final} OR successor.landed_on > event_date)"
    )
    return (
        arrival_window(feed)
        .add(deliveries, successor=lead_struct("landed_on"))
        .filter(f"{is_final} OR {is_current_at_close}")
        .groupBy("event_date")
        .agg(
            *alias_expressions(
                closed_events=f"count_if({is_current_at_close})",
                final_events=f"count_if({is_final})",
                closed_revenue=to_money(
                    f"sum(revenue) FILTER (WHERE {is_current_at_close})"
                ),
                final_revenue=to_money(f"sum(revenue) FILTER (WHERE {is_final})"),
            )
        )
    )


def event_version_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the feed's version history table to `target` and return the event versions."""
    versions = build_version_history(WIRE_EVENTS.read(spark, data_dir))
    history = publish(versions, target or create_workspace(spark, "history"))
    version_columns = ("version_no", "valid_from", "valid_to")
    return history.select(
        EVENT_KEY,
        *version_columns,
        "event_type",
        "timestamp",
        "price",
        "quantity",
        "session_id",
    )


def update_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the feed's updates affect each column of the stored events."""
    return count_column_changes(
        STORED_EVENTS.read(spark, data_dir), WIRE_EVENTS.read(spark, data_dir)
    )


def daily_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare end-of-day totals with the final totals after late events and corrections."""
    return compute_daily_restatement(WIRE_EVENTS.read(spark, data_dir))


def _select_accepted_deliveries(feed: DataFrame) -> DataFrame:
    return get_accepted_events(feed).select(
        EVENT_KEY, *ARRIVAL_COLUMNS, *COMPARED_COLUMNS
    )
