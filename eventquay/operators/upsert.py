"""Deduplicate and upsert by key. The latest arrival replaces the whole row, including with nulls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventquay.functions.expressions import alias_expressions
from eventquay.functions.rules import has_event_id
from eventquay.operators.key_filter import might_be_duplicate
from eventquay.operators.ordered import SlicedWindow
from eventquay.operators.screening import get_accepted_events
from eventquay.schema import ARRIVAL, ARRIVAL_COLUMNS, EVENT_COLUMNS, EVENT_KEY


def with_arrival(feed: DataFrame) -> DataFrame:
    """Add the `arrival` struct from each row's landing time, file name and line number."""
    arrival = (
        "struct(landed_at, file_name, 0L AS split_start, bigint(line_no) AS record_no)"
    )
    return feed.withColumn(ARRIVAL, F.expr(arrival))


def arrival_window(feed: DataFrame) -> SlicedWindow:
    """Build a window over each event's deliveries in arrival order, sampling only the raw `feed`.

    Duplicates from a line that was read more than once are either adjacent or deduplicated.
    """
    keyed = feed.filter(has_event_id())
    return SlicedWindow(
        keyed, [EVENT_KEY], ARRIVAL_COLUMNS, fold_copies=True, store_rows=True
    )


def latest_by_key(
    df: DataFrame, keys: Sequence[str], version: str, **aggregates: str
) -> DataFrame:
    """Return the row with the highest `version` for each key.

    `aggregates` are SQL aggregates over all rows of the key, added as columns. Uses an aggregation
    rather than a window so each task shuffles at most one row per key, however often it repeats.
    """
    value_columns = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    latest = df.groupBy(*keys).agg(
        *alias_expressions(
            _row=f"max_by(struct({value_columns}), {version})", **aggregates
        )
    )
    return latest.select(*keys, "_row.*", *aggregates)


def get_accepted_deliveries(
    feed: DataFrame, columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Return `columns` and `arrival` for the rows of a raw feed that pass validation."""
    return with_arrival(get_accepted_events(feed)).select(*columns, ARRIVAL)


def get_latest_deliveries(
    feed: DataFrame, columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Return `columns` and `arrival` for each event's latest accepted delivery in a raw feed.

    Validation runs first, so a rejected update never overrides an earlier accepted one. Pass only
    the columns you need to keep the rest out of the shuffle.
    """
    return latest_by_key(get_accepted_deliveries(feed, columns), [EVENT_KEY], ARRIVAL)


def upsert(target: DataFrame, updates: DataFrame, key: str = EVENT_KEY) -> DataFrame:
    """Upsert `updates` into `target`. `key` must be unique and non-null in both.

    Adds `merge_action`: inserted, updated or kept.
    """
    value_columns = [name for name in target.columns if name != key]
    row_struct = f"struct({', '.join(f'`{name}`' for name in value_columns)})"
    joined = target.selectExpr(key, f"{row_struct} AS _old").join(
        updates.selectExpr(key, f"{row_struct} AS _new"), key, "full_outer"
    )
    merged = joined.selectExpr(
        key,
        "coalesce(_new, _old) AS _row",
        """CASE WHEN _new IS NULL THEN 'kept' WHEN _old IS NULL THEN 'inserted'
                ELSE 'updated' END AS merge_action""",
    )
    return merged.select(key, "_row.*", "merge_action")


def upsert_feed(events: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the latest accepted deliveries from a raw feed into typed `events`.

    Rows whose id is known to be unique across both inputs cannot conflict and skip the shuffle.
    """
    maybe_duplicate = might_be_duplicate(EVENT_KEY, events, feed)
    merged = upsert(
        events.filter(maybe_duplicate),
        get_latest_deliveries(feed.filter(maybe_duplicate)),
    )
    unchanged = events.filter(~maybe_duplicate).withColumn(
        "merge_action", F.lit("kept")
    )
    inserted = get_accepted_deliveries(feed.filter(~maybe_duplicate)).withColumn(
        "merge_action", F.lit("inserted")
    )
    return merged.unionByName(unchanged).unionByName(inserted.select(merged.columns))
