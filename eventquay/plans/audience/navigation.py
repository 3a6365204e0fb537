"""Navigation reports: product PageRank and frequent category paths."""

from pyspark.sql import DataFrame, SparkSession

from eventquay.functions.expressions import alias_expressions
from eventquay.operators.ordered import (
    SlicedWindow,
    lead_struct,
    lag_struct,
    running_aggregate,
)
from eventquay.operators.page_rank import page_rank
from eventquay.operators.subsequences import find_frequent_paths
from eventquay.schema import EVENT_ORDER
from eventquay.sources.datasets import STORED_EVENTS


def navigation_rank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute product PageRank, linking products viewed consecutively within a session."""
    views = _select_views(events, "product_id")
    links = (
        SlicedWindow(views, ["session_id"], EVENT_ORDER)
        .add(views, after=lead_struct("product_id"))
        .groupBy(
            *alias_expressions(
                source="product_id", target="nullif(after.product_id, product_id)"
            )
        )
        .agg(*alias_expressions(weight="count(*)"))
    )
    return page_rank(links, iterations, damping).withColumnRenamed("node", "product_id")


def category_paths(
    events: DataFrame, min_support: float = 0.001, min_sessions: int = 2
) -> DataFrame:
    """Find frequent sequences of two to four categories viewed in a session, allowing gaps.

    Consecutive views in the same category count as one step.
    """
    views = _select_views(events, "product_category")
    steps = (
        SlicedWindow(views, ["session_id"], EVENT_ORDER)
        .add(
            views,
            before=lag_struct("product_category"),
            position=running_aggregate("sum", "1"),
        )
        .filter("NOT before.product_category <=> product_category")
        .selectExpr("session_id AS sequence", "position", "product_category AS item")
    )
    paths = find_frequent_paths(steps, min_support, min_sessions)
    return paths.withColumnRenamed("sequences", "session_count")


def product_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over the navigation graph of the stored events."""
    return navigation_rank(STORED_EVENTS.read(spark, data_dir))


def frequent_category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent product category paths in the stored events."""
    return category_paths(STORED_EVENTS.read(spark, data_dir))


def _select_views(events: DataFrame, item_column: str) -> DataFrame:
    views = events.filter(
        f"event_type = 'view' AND session_id <> '' AND {item_column} <> ''"
    )
    return views.select("session_id", item_column, *EVENT_ORDER)
