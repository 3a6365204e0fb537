"""Product reports: best sellers, price history and miscategorized events."""

from pyspark.sql import DataFrame, SparkSession

from eventquay.functions.expressions import alias_expressions
from eventquay.functions.measures import IS_PURCHASE, REVENUE, UNITS_BOUGHT
from eventquay.operators.ordered import SlicedWindow
from eventquay.operators.periods import build_value_periods
from eventquay.operators.ranking import top_k
from eventquay.operators.skew import salted_join
from eventquay.schema import EVENT_KEY, EVENT_ORDER
from eventquay.sources.datasets import STORED_EVENTS


def rank_best_sellers(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` products by revenue in each category, with unit and buyer counts."""
    sales = (
        events.filter(f"{IS_PURCHASE} AND product_id IS NOT NULL")
        .groupBy("product_category", "product_id")
        .agg(
            *alias_expressions(
                revenue=REVENUE,
                units_bought=UNITS_BOUGHT,
                buyers="count(DISTINCT user_id)",
            )
        )
    )
    ranked = top_k(
        sales, ["product_category"], "revenue DESC, product_id", k, "product_rank"
    )
    return ranked.select(
        "product_category",
        "product_rank",
        "product_id",
        "revenue",
        "units_bought",
        "buyers",
    )


def build_price_history(events: DataFrame) -> DataFrame:
    """Collapse each product's consecutive events at the same price into validity periods."""
    priced_events = events.dropna(subset=["product_id", "price"])
    prices = priced_events.select("product_id", "price", *EVENT_ORDER)
    product_window = SlicedWindow(prices, ["product_id"], EVENT_ORDER, store_rows=True)
    return build_value_periods(
        prices, product_window, ["price"], "timestamp"
    ).selectExpr(
        "product_id",
        "period_no",
        "price",
        "before.price AS previous_price",
        "valid_from",
        "valid_to",
        "row_count AS event_count",
    )


def find_dominant_categories(events: DataFrame) -> DataFrame:
    """Find each product's most frequent non-empty category and its share of categorized events."""
    return (
        events.filter("product_id IS NOT NULL AND product_category <> ''")
        .groupBy("product_id", "product_category")
        .count()
        .groupBy("product_id")
        .agg(
            *alias_expressions(
                usual_category="min(struct(-count, product_category)).product_category",
                usual_share="max(count) / sum(count)",
            )
        )
    )


def find_miscategorized_events(events: DataFrame) -> DataFrame:
    """Find events whose category is missing or differs from the product's dominant category."""
    product_events = events.filter("product_id IS NOT NULL").select(
        EVENT_KEY, "product_id", "product_category"
    )
    return (
        salted_join(
            product_events,
            find_dominant_categories(events),
            ["product_id"],
            spread_by=[EVENT_KEY],
        )
        .filter("NOT product_category <=> usual_category")
        .selectExpr(
            *product_events.columns,
            "usual_category",
            "if(product_category <> '', 'conflict', 'missing') AS finding",
            "usual_share",
        )
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten products by revenue in each category."""
    return rank_best_sellers(STORED_EVENTS.read(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's price periods, derived from the prices on its events."""
    return build_price_history(STORED_EVENTS.read(spark, data_dir))


def product_category_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events with a missing or conflicting category, along with the expected category."""
    return find_miscategorized_events(STORED_EVENTS.read(spark, data_dir))
