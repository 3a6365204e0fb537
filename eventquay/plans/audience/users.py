"""User analytics: sessionization, active users, cohort retention and RFM scores."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from eventquay.functions.expressions import alias_expressions
from eventquay.functions.measures import IS_PURCHASE, MONEY_TYPE, PURCHASES, REVENUE
from eventquay.functions.utc import to_micros, utc_date, utc_week
from eventquay.operators.ordered import SlicedWindow, lag_struct, running_aggregate
from eventquay.operators.ranking import value_at, value_counts, add_value_positions
from eventquay.schema import EVENT_ORDER
from eventquay.sources.datasets import STORED_EVENTS
from eventquay.storage.workspace import materialize

ACTIVITY_SPANS_DAYS = (1, 7, 28)

_HAS_USER = "user_id IS NOT NULL"


def sessionize_events(
    events: DataFrame, inactivity_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Aggregate each user's events into visits, split at gaps of `inactivity_gap` or longer."""
    user_events = events.filter(_HAS_USER).select(
        "user_id", "session_id", "event_type", *EVENT_ORDER
    )
    user_window = SlicedWindow(user_events, ["user_id"], EVENT_ORDER, store_rows=True)
    is_same_visit = f"unix_micros(timestamp) - unix_micros(before.timestamp) < {to_micros(inactivity_gap)}"
    with_previous = user_window.add(user_events, before=lag_struct("timestamp"))
    return (
        user_window.add(
            with_previous,
            visit_no=running_aggregate("sum", f"if({is_same_visit}, 0, 1)"),
        )
        .groupBy("user_id", "visit_no")
        .agg(
            *alias_expressions(
                first_time="min(timestamp)",
                last_time="max(timestamp)",
                event_count="count(*)",
                purchases=PURCHASES,
                session_count="count(DISTINCT session_id)",
            )
        )
    )


def active_users(events: DataFrame) -> DataFrame:
    """Count new users and rolling 1-, 7- and 28-day distinct users for each active day.

    A user's active day counts only toward windows that contain it but not their previous active
    day. This turns distinct counts into sums and avoids exploding events for each day of a window.
    """
    max_window_days = max(ACTIVITY_SPANS_DAYS)
    user_days = (
        events.filter(_HAS_USER)
        .select("user_id", utc_date("timestamp").alias("day"))
        .distinct()
    )
    days_since_active = (
        "datediff(day, lag(day) OVER (PARTITION BY user_id ORDER BY day))"
    )
    gap_counts = (
        user_days.selectExpr("day", f"{days_since_active} AS away")
        .groupBy(
            "day",
            *alias_expressions(
                is_new="away IS NULL", gap=f"least(away, {max_window_days})"
            ),
        )
        .count()
    )
    user_count_exprs = {
        f"users_{days}d": f"sum(if(ahead < {days} AND ahead + gap >= {days}, count, 0))"
        for days in ACTIVITY_SPANS_DAYS
    }
    return (
        gap_counts.selectExpr(
            "*", f"explode(sequence(0, {max_window_days - 1})) AS ahead"
        )
        .groupBy(*alias_expressions(event_date="date_add(day, ahead)"))
        .agg(
            *alias_expressions(
                new_users="sum(if(is_new AND ahead = 0, count, 0))", **user_count_exprs
            )
        )
        .filter("users_1d > 0")
    )


def retention(events: DataFrame) -> DataFrame:
    """Compute retention by week offset, with users assigned to cohorts by first active week.

    Each window partition has at most one row per calendar week, however many events a user has.
    """
    user_weeks = events.filter(_HAS_USER).select(
        "user_id", utc_week("timestamp").alias("week")
    )
    return (
        user_weeks.distinct()
        .selectExpr("week", "min(week) OVER (PARTITION BY user_id) AS cohort_week")
        .groupBy(
            "cohort_week",
            *alias_expressions(week_offset="int(datediff(week, cohort_week) DIV 7)"),
        )
        .agg(*alias_expressions(active_users="count(*)"))
        .selectExpr(
            "*", "max(active_users) OVER (PARTITION BY cohort_week) AS cohort_size"
        )
        .selectExpr("*", "active_users / cohort_size AS retention")
    )


def compute_rfm_scores(events: DataFrame, levels: int = 5) -> DataFrame:
    """Score each buyer from 1 to `levels` on recency, frequency and spend, by exact rank.

    A score increases by one for each quantile boundary the buyer exceeds. Comparing against
    `levels` - 1 boundaries per measure avoids a global sort of buyers.
    """
    buyers = materialize(
        events.filter(f"{IS_PURCHASE} AND {_HAS_USER}")
        .groupBy("user_id")
        .agg(
            *alias_expressions(
                last_purchase="max(timestamp)", purchases="count(*)", revenue=REVENUE
            )
        ),
        "buyers",
    )
    measures = {
        "recency_score": "unix_micros(last_purchase)",
        "frequency_score": "purchases",
        "spend_score": "revenue",
    }
    stack_args = ", ".join(
        f"'{score}', CAST({sql} AS {MONEY_TYPE})" for score, sql in measures.items()
    )
    unpivoted = buyers.selectExpr(
        f"stack({len(measures)}, {stack_args}) AS (score, amount)"
    )
    boundaries_sql = ", ".join(
        value_at(f"({level} * group_size - 1) DIV {levels}")
        for level in range(1, levels)
    )
    boundaries_df = (
        add_value_positions(value_counts(unpivoted, ["score"], "amount"), ["score"])
        .groupBy("score")
        .agg(*alias_expressions(boundaries=f"array({boundaries_sql})"))
    )
    boundaries = dict(boundaries_df.collect())
    score_exprs = {
        score: " + ".join(
            [
                "1",
                *(
                    f"int({sql} > {boundary}BD)"
                    for boundary in boundaries.get(score, [])
                ),
            ]
        )
        for score, sql in measures.items()
    }
    return buyers.select("*", *alias_expressions(**score_exprs))


def sessionize_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events by a 30-minute inactivity gap instead of client session IDs."""
    return sessionize_events(STORED_EVENTS.read(spark, data_dir))


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new users and rolling 1-, 7- and 28-day active users for each day."""
    return active_users(STORED_EVENTS.read(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many users in each weekly cohort return in each later week."""
    return retention(STORED_EVENTS.read(spark, data_dir))


def user_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend."""
    return compute_rfm_scores(STORED_EVENTS.read(spark, data_dir))
