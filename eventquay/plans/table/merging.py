"""Batch merges of a feed into the event table: full rewrite, outage catch-up and compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventquay.functions.expressions import alias_expressions
from eventquay.operators.key_filter import might_be_duplicate
from eventquay.operators.screening import get_accepted_events
from eventquay.operators.upsert import (
    get_accepted_deliveries,
    get_latest_deliveries,
    latest_by_key,
    upsert_feed,
)
from eventquay.schema import (
    ARRIVAL,
    ARRIVAL_COLUMNS,
    EVENT_COLUMNS,
    EVENT_DATE,
    EVENT_KEY,
)
from eventquay.sources.datasets import STORED_EVENTS, WIRE_EVENTS
from eventquay.sources.event_table import EventTable
from eventquay.storage.workspace import create_workspace


def deduplicate(feed: DataFrame) -> DataFrame:
    """Return each event's latest accepted delivery with its file, line and `deliveries` count.

    A line that was read twice counts as one delivery.
    """
    columns = [name for name in EVENT_COLUMNS if name != "ingestion_timestamp"]
    distinct_deliveries = (
        get_accepted_events(feed).select(*columns, *ARRIVAL_COLUMNS).distinct()
    )
    arrival = f"struct({', '.join(ARRIVAL_COLUMNS)})"
    latest = latest_by_key(
        distinct_deliveries, [EVENT_KEY], arrival, deliveries="count(*)"
    )
    return latest.select(*columns, "file_name", "line_no", "deliveries")


def merge_feed(table: EventTable, feed: DataFrame) -> DataFrame:
    """Merge the feed's latest accepted deliveries into `table` with a full rewrite.

    Suits feeds that are large relative to the table. Returns the merged table with `merge_action`.
    """
    merged = upsert_feed(table.rows().drop(EVENT_DATE), feed)
    return table.replace(merged).read().select(*EVENT_COLUMNS, "merge_action")


def catch_up(table: EventTable, feed: DataFrame) -> DataFrame:
    """Upsert feed events that are missing from `table` or landed after the stored row was written.

    The landing time is used as the ingestion timestamp, which makes reruns idempotent. Returns
    the written rows with `merge_action`.
    """
    landed_at = f"{ARRIVAL}.landed_at"
    stored = table.read().selectExpr(EVENT_KEY, "ingestion_timestamp AS stored_at")
    changes = (
        get_latest_deliveries(feed)
        .join(stored, EVENT_KEY, "left")
        .filter(f"stored_at IS NULL OR {landed_at} > stored_at")
        .withColumns(
            {
                "ingestion_timestamp": F.col(landed_at),
                "merge_action": F.expr("if(stored_at IS NULL, 'inserted', 'updated')"),
            }
        )
    )
    return (
        table.upsert(changes.drop("stored_at"))
        .read()
        .select(*EVENT_COLUMNS, "merge_action")
    )


def upsert_and_compact(table: EventTable, feed: DataFrame) -> DataFrame:
    """Upsert a feed, compact the table, and return a row count reconciliation per event date.

    `rows_after` is counted in the new snapshot and the row movements are derived from the changes,
    so the two can be cross-checked.
    """
    existing = table.rows().selectExpr(
        EVENT_KEY, f"{EVENT_DATE} AS old_date", f"{ARRIVAL} AS held"
    )
    changes = table.upsert(
        get_accepted_deliveries(feed), repeats=might_be_duplicate(EVENT_KEY, feed)
    ).read()
    table.compact()

    maybe_matched = might_be_duplicate(EVENT_KEY, existing, changes)
    applied = (
        changes.filter(maybe_matched)
        .join(existing.filter(maybe_matched), EVENT_KEY, "left")
        .filter(f"held IS NULL OR {ARRIVAL} >= held")
        .unionByName(changes.filter(~maybe_matched), allowMissingColumns=True)
    )
    movements = applied.selectExpr(
        f"""stack(2,
            {EVENT_DATE}, CASE WHEN old_date IS NULL THEN 'inserted'
                               WHEN old_date = {EVENT_DATE} THEN 'replaced' ELSE 'moved_in' END,
            old_date, if(old_date <> {EVENT_DATE}, 'moved_out', NULL)) AS ({EVENT_DATE}, entry)"""
    )
    reconciliation_rows = (
        movements.filter("entry IS NOT NULL")
        .union(existing.selectExpr("old_date", "'rows_before'"))
        .union(table.rows().selectExpr(EVENT_DATE, "'rows_after'"))
    )
    metrics = (
        "rows_before",
        "inserted",
        "replaced",
        "moved_in",
        "moved_out",
        "rows_after",
    )
    count_exprs = {metric: f"count_if(entry = '{metric}')" for metric in metrics}
    return reconciliation_rows.groupBy(EVENT_DATE).agg(
        *alias_expressions(**count_exprs)
    )


def dedup_latest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed to each event's latest accepted delivery, with a delivery count."""
    return deduplicate(WIRE_EVENTS.read(spark, data_dir))


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the stored events, marking each row as inserted, updated or kept."""
    return merge_feed(
        _create_working_copy(spark, data_dir), WIRE_EVENTS.read(spark, data_dir)
    )


def catch_up_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return the feed events that are missing or stale in the stored events."""
    return catch_up(
        _create_working_copy(spark, data_dir), WIRE_EVENTS.read(spark, data_dir)
    )


def compact_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a new snapshot and report the row count changes per event date."""
    return upsert_and_compact(
        _create_working_copy(spark, data_dir), WIRE_EVENTS.read(spark, data_dir)
    )


def _create_working_copy(spark: SparkSession, data_dir: str) -> EventTable:
    """Create a table seeded from the stored events, without modifying their files."""
    return EventTable(spark, create_workspace(spark, "events")).create(
        STORED_EVENTS.path(data_dir)
    )
