"""Approximate summaries of the table's keys: heavy hitters and Bloom filter membership."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from eventquay.functions.expressions import alias_expressions
from eventquay.functions.rules import has_event_id
from eventquay.operators.bloom import build_bloom_filter, probe_bloom_filter
from eventquay.schema import EVENT_KEY
from eventquay.sources.datasets import STORED_EVENTS, WIRE_EVENTS
from eventquay.storage.commits import publish
from eventquay.storage.workspace import create_workspace

SKEW_PRONE_COLUMNS = ("user_id", "product_id", "session_id")

# Per-partition sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def find_heavy_hitters(
    events: DataFrame,
    columns: Sequence[str] = SKEW_PRONE_COLUMNS,
    min_share: float = 0.005,
) -> DataFrame:
    """Return values found in at least `min_share` of a column's non-null rows, with estimated counts.

    A frequent-items sketch per column avoids shuffling all distinct values. Its count error is
    under 10% of the threshold, so no value reaching `min_share` is missed and no value below 80%
    of it is returned.
    """
    max_items_tracked = math.ceil(40 / min_share)
    top_k = math.ceil(1.25 / min_share)
    partial_sketches = (
        events.selectExpr(
            *columns, f"pmod(spark_partition_id(), {_MERGE_GROUPS}) AS merge_group"
        )
        .groupBy("merge_group")
        .agg(
            *alias_expressions(
                **{
                    name: f"approx_top_k_accumulate({name}, {max_items_tracked})"
                    for name in columns
                }
            ),
            *alias_expressions(
                **{f"{name}_rows": f"count({name})" for name in columns}
            ),
        )
    )
    per_column_sql = ", ".join(
        f"""struct('{name}' AS key_column, sum({name}_rows) AS column_rows,
                   approx_top_k_estimate(approx_top_k_combine({name}, {max_items_tracked}), {top_k + 1})
                   AS top)""" for name in columns
    )
    return (
        partial_sketches.groupBy(*alias_expressions(everything="true"))
        .agg(*alias_expressions(sketches=f"array({per_column_sql})"))
        .selectExpr("inline(sketches)")
        .selectExpr(
            "key_column", "inline(top) AS (key_value, approx_count)", "column_rows"
        )
        .filter(
            f"key_value IS NOT NULL AND approx_count >= {0.9 * min_share} * column_rows"
        )
    )


def screen_keys(feed: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return `row_count` and `maybe_stored` per event ID in `feed`; false means definitely new."""
    id_counts = (
        feed.filter(has_event_id())
        .groupBy(EVENT_KEY)
        .agg(*alias_expressions(row_count="count(*)"))
    )
    return probe_bloom_filter(id_counts, EVENT_KEY, bloom_filter, "maybe_stored")


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, products and sessions with a disproportionate share of stored events."""
    return find_heavy_hitters(STORED_EVENTS.read(spark, data_dir))


def approx_known_key_screen(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish a Bloom filter of stored event IDs to `target` and probe it with the feed's IDs."""
    bloom_filter = build_bloom_filter(STORED_EVENTS.read(spark, data_dir), EVENT_KEY)
    published_filter = publish(
        bloom_filter, target or create_workspace(spark, "key-filter")
    )
    return screen_keys(WIRE_EVENTS.read(spark, data_dir), published_filter)
