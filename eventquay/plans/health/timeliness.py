"""Timeliness reports: ingestion latency, data freshness and out-of-order events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from eventquay.functions.expressions import alias_expressions
from eventquay.functions.rules import has_event_id
from eventquay.functions.utc import MICROS_PER_SECOND, utc_date
from eventquay.operators.normalize import convert_fields
from eventquay.operators.ordered import SlicedWindow, lag_struct, running_aggregate
from eventquay.operators.ranking import exact_quantiles, value_counts
from eventquay.operators.screening import filter_valid_events
from eventquay.operators.skew import find_hot_keys, salted_join
from eventquay.schema import EVENT_KEY
from eventquay.sources.datasets import STORED_EVENTS, WIRE_EVENTS

LATENCY_SLO_S = 10

# Allowed lateness: none, one minute, ten minutes, one hour, one day and one week.
LATENESS_LIMITS_S = (0, 60, 600, 3600, 86_400, 604_800)


def compute_latency_stats(events: DataFrame, slo_s: float = LATENCY_SLO_S) -> DataFrame:
    """Compute exact statistics of the latency from `landed_at` to ingestion, per ingestion date."""
    with_date = events.withColumn("ingestion_date", utc_date("ingestion_timestamp"))
    latency_counts = value_counts(
        with_date,
        ["ingestion_date"],
        "unix_micros(ingestion_timestamp) - unix_micros(landed_at)",
    )
    quantiles = {"min_s": 0, "median_s": 0.5, "p95_s": 0.95, "max_s": 1}
    return exact_quantiles(
        latency_counts,
        ["ingestion_date"],
        quantiles,
        event_count="sum(frequency)",
        over_limit=f"sum(if(value > {slo_s * MICROS_PER_SECOND}, frequency, 0))",
    ).selectExpr(
        "ingestion_date",
        "event_count",
        *(f"{name} / {MICROS_PER_SECOND} AS {name}" for name in quantiles),
        "over_limit",
    )


def infer_landing_times(stored_events: DataFrame, feed: DataFrame) -> DataFrame:
    """Infer each stored event's unrecorded `landed_at` from its last delivery before ingestion."""
    deliveries = feed.filter(has_event_id()).select(EVENT_KEY, "landed_at")
    hot_keys = find_hot_keys(deliveries, [EVENT_KEY])
    if hot_keys.cuts:
        # Deduplicate first: salting can't spread deliveries that share a landing time.
        deliveries = deliveries.distinct()
    ingestion_times = stored_events.select(EVENT_KEY, "ingestion_timestamp")
    return (
        salted_join(
            deliveries,
            ingestion_times,
            [EVENT_KEY],
            spread_by=["landed_at"],
            hot=hot_keys,
        )
        .filter("landed_at <= ingestion_timestamp")
        .groupBy(EVENT_KEY, "ingestion_timestamp")
        .agg(*alias_expressions(landed_at="max(landed_at)"))
    )


def compute_freshness_quantiles(events: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute approximate quantiles of event age at ingestion, per ingestion date and device.

    Each quantile is an observed age, with a relative rank error of at most 1/`accuracy`.
    """
    age_s = f"(unix_micros(ingestion_timestamp) - unix_micros(timestamp)) / {MICROS_PER_SECOND}"
    return (
        events.groupBy(
            utc_date("ingestion_timestamp").alias("ingestion_date"), "device"
        )
        .agg(
            *alias_expressions(
                event_count="count(*)",
                ages=f"percentile_approx({age_s}, array(0.5, 0.95, 0.99), {accuracy})",
            )
        )
        .selectExpr(
            "* EXCEPT (ages)",
            "ages[0] AS p50_s",
            "ages[1] AS p95_s",
            "ages[2] AS p99_s",
        )
    )


def profile_lateness(
    feed: DataFrame, limits_s: Sequence[int] = LATENESS_LIMITS_S
) -> DataFrame:
    """Count the valid deliveries that each watermark delay in `limits_s` would drop.

    Lateness is measured against the maximum event time landed so far. That maximum excludes times
    later than their own landing time, since one fast clock would make everything look late.
    """
    # Rows with the same landing time are sorted by event time, so preceding rows in that group
    # are never newer and can't make a row late.
    order_by = ["landed_at", "timestamp", "file_name", "line_no"]
    typed_feed = convert_fields(feed)
    with_watermark = SlicedWindow(typed_feed, [], order_by, fold_copies=True).add(
        filter_valid_events(typed_feed).select(*order_by),
        high_mark=running_aggregate(
            "max", "if(timestamp <= landed_at, timestamp, NULL)"
        ),
        before=lag_struct("file_name", "line_no"),
    )
    lateness_us = "unix_micros(high_mark) - unix_micros(timestamp)"
    per_limit_sql = ", ".join(
        f"""struct({limit} AS limit_s, count(*) AS row_count,
                   count_if({lateness_us} > {limit * MICROS_PER_SECOND}) AS late_rows)"""
        for limit in limits_s
    )
    return (
        with_watermark.filter("NOT before <=> struct(file_name, line_no)")
        .selectExpr(f"inline(array({per_limit_sql}))")
        .selectExpr("*", "try_divide(late_rows, row_count) AS late_share")
    )


def ingestion_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily latency from file landing to ingestion, measured against the SLO."""
    stored_events = STORED_EVENTS.read(spark, data_dir)
    feed = WIRE_EVENTS.read(spark, data_dir)
    return compute_latency_stats(infer_landing_times(stored_events, feed))


def approx_freshness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate quantiles of event age at ingestion, per day and device."""
    return compute_freshness_quantiles(STORED_EVENTS.read(spark, data_dir))


def out_of_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of the feed's events each watermark delay would drop."""
    return profile_lateness(WIRE_EVENTS.read(spark, data_dir))
