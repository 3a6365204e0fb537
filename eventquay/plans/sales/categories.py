"""Sales by product category: totals, daily trend and the effect of discounts."""

from pyspark.sql import DataFrame, SparkSession

from eventquay.functions.expressions import alias_expressions
from eventquay.functions.measures import (
    IS_PURCHASE,
    PURCHASES,
    REVENUE,
    UNITS_BOUGHT,
    to_money,
)
from eventquay.functions.utc import utc_date
from eventquay.operators.ranking import exact_quantiles, value_counts
from eventquay.sources.datasets import STORED_EVENTS

CATEGORY_MEASURES = {
    "event_count": "count(*)",
    "units_bought": UNITS_BOUGHT,
    "revenue": REVENUE,
    "discounted_events": "count_if(discount_applied)",
}


def category_totals(events: DataFrame) -> DataFrame:
    """Aggregate event count, units bought, revenue and discounted event count by category."""
    return events.groupBy("product_category").agg(
        *alias_expressions(**CATEGORY_MEASURES)
    )


def compute_revenue_trend(events: DataFrame) -> DataFrame:
    """Compute daily revenue per category, with a 7-day rolling sum, 7-day lag and running total.

    The windows run over daily totals, so a category has at most one row per calendar day.
    """
    daily_totals = (
        events.filter(IS_PURCHASE)
        .groupBy("product_category", utc_date("timestamp").alias("event_date"))
        .agg(*alias_expressions(purchases="count(*)", revenue=REVENUE))
    )

    def sum_revenue_between(frame_bounds: str) -> str:
        window = f"PARTITION BY product_category ORDER BY event_date RANGE BETWEEN {frame_bounds}"
        return to_money(f"sum(revenue) OVER ({window})")

    return daily_totals.select(
        "*",
        *alias_expressions(
            revenue_7d=sum_revenue_between("6 PRECEDING AND CURRENT ROW"),
            revenue_week_before=sum_revenue_between("7 PRECEDING AND 7 PRECEDING"),
            revenue_to_date=sum_revenue_between("UNBOUNDED PRECEDING AND CURRENT ROW"),
        ),
    )


def compare_discounted_sales(events: DataFrame) -> DataFrame:
    """Compute purchases per view, mean quantity and exact median price by category and discount."""
    group_keys = ["product_category", "discount_applied"]
    price_counts = value_counts(
        events,
        group_keys,
        f"if({IS_PURCHASE}, price, NULL)",
        views="count_if(event_type = 'view')",
        bought=PURCHASES,
        units=UNITS_BOUGHT,
        quantities=f"count_if({IS_PURCHASE} AND quantity IS NOT NULL)",
    )
    agg_exprs = {
        "view_count": "sum(views)",
        "purchases": "sum(bought)",
        "purchases_per_view": "try_divide(sum(bought), sum(views))",
        "mean_quantity": "try_divide(sum(units), sum(quantities))",
    }
    summary = exact_quantiles(
        price_counts, group_keys, {"median_price": 0.5}, **agg_exprs
    )
    return summary.select(*group_keys, *agg_exprs, "median_price")


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event count, units bought, revenue and discounted event count for each category."""
    return category_totals(STORED_EVENTS.read(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's daily revenue with rolling, lagged and cumulative totals."""
    return compute_revenue_trend(STORED_EVENTS.read(spark, data_dir))


def discount_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare discounted and full-price traffic in each category."""
    return compare_discounted_sales(STORED_EVENTS.read(spark, data_dir))
