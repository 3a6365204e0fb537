"""Traffic analytics: audience breakdown, reach and hourly anomalies."""

from pyspark.sql import DataFrame, SparkSession

from eventquay.functions.expressions import alias_expressions
from eventquay.functions.measures import PURCHASES, REVENUE, to_money
from eventquay.functions.utc import utc_date
from eventquay.schema import METADATA_FIELDS
from eventquay.sources.datasets import STORED_EVENTS
from eventquay.storage.commits import publish
from eventquay.storage.workspace import create_workspace

# A sketch of 2^13 buckets takes 4 KB and has a standard error of about 1.2%.
REACH_SKETCH_BITS = 13


def audience_cube(events: DataFrame) -> DataFrame:
    """Cube events, exact distinct users, purchases and revenue by device, browser and location.

    `rolled_up` is the grouping ID: bits 4, 2 and 1 are set when the respective column is rolled
    up. Events are pre-aggregated per user, so the cube's 8x expansion applies only to those totals.
    """
    per_user = events.groupBy(*METADATA_FIELDS, "user_id").agg(
        *alias_expressions(events="count(*)", bought=PURCHASES, earned=REVENUE)
    )
    agg_exprs = {
        "event_count": "sum(events)",
        "user_count": "count(DISTINCT user_id)",
        "purchases": "sum(bought)",
        "revenue": to_money("sum(earned)"),
    }
    cube = per_user.cube(*METADATA_FIELDS).agg(
        *alias_expressions(rolled_up="int(grouping_id())", **agg_exprs)
    )
    return cube.select("rolled_up", *METADATA_FIELDS, *agg_exprs)


def hourly_anomalies(events: DataFrame, factor: int = 3) -> DataFrame:
    """Compare each hour of each active day with that hour's median over the previous seven days.

    An hour is a spike or a drop if its event count is off by more than a factor of `factor`.
    """
    hourly_counts = events.groupBy(
        utc_date("timestamp").alias("day"),
        *alias_expressions(hour="pmod(unix_seconds(timestamp), 86400) DIV 3600"),
    ).count()
    all_hours = (
        hourly_counts.groupBy("day")
        .agg(
            *alias_expressions(
                counts="map_from_entries(collect_list(struct(hour, count)))"
            )
        )
        .selectExpr("*", "explode(sequence(0L, 23L)) AS hour")
        .selectExpr(
            "day", "hour", "coalesce(try_element_at(counts, hour), 0) AS event_count"
        )
    )
    # Days without events have no rows but count as zero, so take the fourth largest as the median.
    prior_week_window = (
        "PARTITION BY hour ORDER BY day RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING"
    )
    counts_desc = (
        f"sort_array(collect_list(event_count) OVER ({prior_week_window}), false)"
    )
    return all_hours.selectExpr(
        "timestamp_seconds(unix_date(day) * 86400L + hour * 3600) AS hour_start",
        "event_count",
        f"coalesce(try_element_at({counts_desc}, 4), 0) AS baseline",
    ).selectExpr(
        "*",
        f"""CASE WHEN baseline = 0 THEN 'unknown'
                 WHEN event_count > {factor} * baseline THEN 'spike'
                 WHEN {factor} * event_count < baseline THEN 'drop'
                 ELSE 'normal' END AS status""",
    )


def daily_reach_sketches(events: DataFrame) -> DataFrame:
    """Count events with a user ID and build a HyperLogLog sketch of users per category and day."""
    # Hash the IDs first: the sketch ignores empty strings, which are valid user IDs.
    sketch_sql = f"hll_sketch_agg(xxhash64(user_id), {REACH_SKETCH_BITS})"
    return (
        events.filter("user_id IS NOT NULL")
        .groupBy("product_category", utc_date("timestamp").alias("day"))
        .agg(*alias_expressions(event_count="count(*)", users=sketch_sql))
    )


def reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per category and day, per category and week, per day and overall."""
    grains_sql = """stack(4, 'category_day', product_category, day,
                         'category_week', product_category, trunc(day, 'week'),
                         'day', NULL, day,
                         'total', NULL, NULL) AS (grain, product_category, period_start)"""
    return (
        sketches.selectExpr(grains_sql, "event_count", "users")
        .groupBy("grain", "product_category", "period_start")
        .agg(
            *alias_expressions(
                event_count="sum(event_count)",
                approx_users="hll_sketch_estimate(hll_union_agg(users))",
            )
        )
    )


def audience_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic, users and revenue by device, browser and location, with all subtotals."""
    return audience_cube(STORED_EVENTS.read(spark, data_dir))


def hourly_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly event counts, including empty hours, and flag spikes and drops."""
    return hourly_anomalies(STORED_EVENTS.read(spark, data_dir))


def approx_distinct_reach(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish daily sketches to `target` and use them to estimate distinct users at four grains."""
    sketches = daily_reach_sketches(STORED_EVENTS.read(spark, data_dir))
    return reach(publish(sketches, target or create_workspace(spark, "reach")))
