"""Session analytics: summaries, conversion funnel, event transitions and burst detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from eventquay.functions.expressions import alias_expressions
from eventquay.functions.measures import PURCHASES
from eventquay.functions.utc import MICROS_PER_SECOND, to_micros
from eventquay.operators.ordered import (
    SlicedWindow,
    lead_struct,
    partition_aggregate,
    running_aggregate,
)
from eventquay.operators.ranking import exact_quantiles, value_counts
from eventquay.operators.skew import salted_join
from eventquay.schema import EVENT_KEY, EVENT_ORDER
from eventquay.sources.datasets import STORED_EVENTS

_HAS_SESSION = "session_id IS NOT NULL"


def session_totals(events: DataFrame) -> DataFrame:
    """Return the event count, first and last event time, and purchase count per session."""
    return (
        events.filter(_HAS_SESSION)
        .groupBy("session_id")
        .agg(
            *alias_expressions(
                event_count="count(*)",
                first_time="min(timestamp)",
                last_time="max(timestamp)",
                purchases=PURCHASES,
            )
        )
    )


def build_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions reaching each funnel step, grouped by the session's first device.

    The steps are view, click, add to cart and purchase, in that order. Evaluating them from both
    ends takes one pass instead of three: a session converts if its first click after a view is
    no later than its last add-to-cart before a purchase.
    """

    def event_time_sql(event_type: str, condition: str = "true") -> str:
        return f"if(event_type = '{event_type}' AND {condition}, timestamp, NULL)"

    session_events = events.filter(_HAS_SESSION).select(
        "session_id", "event_type", "device", *EVENT_ORDER
    )
    with_bounds = SlicedWindow(session_events, ["session_id"], EVENT_ORDER).add(
        session_events,
        first_view=partition_aggregate("min", event_time_sql("view")),
        last_purchase=partition_aggregate("max", event_time_sql("purchase")),
    )
    sessions = with_bounds.groupBy("session_id").agg(
        *alias_expressions(
            device="min(struct(timestamp, event_id, device)).device",
            viewed_at="min(first_view)",
            clicked_at=f"min({event_time_sql('click', 'timestamp >= first_view')})",
            last_cart=f"max({event_time_sql('add_to_cart')})",
            last_paid_cart=f"max({event_time_sql('add_to_cart', 'timestamp <= last_purchase')})",
        )
    )
    return (
        sessions.groupBy("device")
        .agg(
            *alias_expressions(
                session_count="count(*)",
                viewed="count(viewed_at)",
                clicked="count(clicked_at)",
                carted="count_if(last_cart >= clicked_at)",
                purchased="count_if(last_paid_cart >= clicked_at)",
            )
        )
        .selectExpr("*", "try_divide(purchased, viewed) AS conversion")
    )


def transitions(events: DataFrame) -> DataFrame:
    """Return the count, share and median gap of each event type transition within sessions.

    A null `to_type` marks the end of the session.
    """
    session_events = events.filter(_HAS_SESSION).select(
        "session_id", "event_type", *EVENT_ORDER
    )
    event_pairs = (
        SlicedWindow(session_events, ["session_id"], EVENT_ORDER)
        .add(session_events, after=lead_struct("event_type", "timestamp"))
        .selectExpr(
            "event_type AS from_type",
            "after.event_type AS to_type",
            "unix_micros(after.timestamp) - unix_micros(timestamp) AS gap",
        )
    )
    group_keys = ["from_type", "to_type"]
    gap_counts = value_counts(event_pairs, group_keys, "gap")
    return exact_quantiles(
        gap_counts, group_keys, {"median": 0.5}, transitions="sum(frequency)"
    ).selectExpr(
        *group_keys,
        "transitions",
        "transitions / sum(transitions) OVER (PARTITION BY from_type) AS share",
        f"median / {MICROS_PER_SECOND} AS median_gap_s",
    )


def detect_bursts(
    events: DataFrame,
    threshold: int = 20,
    window_size: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Return sessions with at least `threshold` events within `window_size`, and their peak window.

    Uses a sweep line in reverse time order: each event adds one at its timestamp and subtracts one
    `window_size` earlier. This stays linear for dense bursts, where a sliding frame is quadratic.
    """

    def explode_deltas(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", "explode(array(-1, 1)) AS change")

    session_events = events.filter(_HAS_SESSION).select(
        "session_id", "product_id", *EVENT_ORDER
    )
    # Decrements sort first on ties, so the running count never overshoots its true value.
    sort_key = f"if(change = 1, 0, {to_micros(window_size)}) - unix_micros(timestamp)"
    sweep_window = SlicedWindow(
        explode_deltas(session_events), ["session_id"], [sort_key, "change", EVENT_KEY]
    )
    candidate_sessions = (
        session_events.groupBy("session_id").count().filter(f"count >= {threshold}")
    )
    candidate_events = salted_join(
        session_events,
        candidate_sessions,
        ["session_id"],
        [EVENT_KEY],
        "left_semi",
        sweep_window.hot,
    )
    return (
        sweep_window.add(
            explode_deltas(candidate_events), burst=running_aggregate("sum", "change")
        )
        .filter("change = 1")
        .groupBy("session_id")
        .agg(
            *alias_expressions(
                peak_events="max(burst)",
                peak_start="min(struct(-burst, timestamp)).timestamp",
                event_count="count(*)",
                product_count="count(DISTINCT product_id)",
            )
        )
        .filter(f"peak_events >= {threshold}")
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the event count, first and last event time, and purchase count per session."""
    return session_totals(STORED_EVENTS.read(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the view, click, add-to-cart and purchase funnel per device."""
    return build_funnel(STORED_EVENTS.read(spark, data_dir))


def session_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and median gap of transitions between event types."""
    return transitions(STORED_EVENTS.read(spark, data_dir))


def burst_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with bot-like event rates, so that reports can exclude crawlers."""
    return detect_bursts(STORED_EVENTS.read(spark, data_dir))
