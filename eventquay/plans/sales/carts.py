"""Cart abandonment and recovery analysis."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from eventquay.functions.expressions import alias_expressions
from eventquay.functions.measures import IS_CART_ACTION, IS_PURCHASE, MONEY_TYPE
from eventquay.operators.asof import asof_join
from eventquay.schema import EVENT_ORDER
from eventquay.sources.datasets import STORED_EVENTS


def find_abandoned_items(
    events: DataFrame, recovery_window: timedelta = timedelta(weeks=1)
) -> DataFrame:
    """Find products that were not purchased in a session after their last add-to-cart event in it.

    `recovered_at` is the same user's next purchase of the product, in any session, if it occurred
    within `recovery_window` of the add-to-cart event.
    """
    cart_events = events.filter(f"{IS_CART_ACTION} AND product_id IS NOT NULL")
    cart_add_struct = f"""struct(timestamp, event_id, user_id,
                          CAST(price * quantity AS {MONEY_TYPE}) AS cart_value)"""
    abandoned = (
        cart_events.filter("session_id IS NOT NULL")
        .groupBy("session_id", "product_id")
        .agg(
            *alias_expressions(
                added=f"max({cart_add_struct}) FILTER (WHERE NOT {IS_PURCHASE})",
                bought_at=f"max(timestamp) FILTER (WHERE {IS_PURCHASE})",
            )
        )
        .filter("bought_at IS NULL OR bought_at < added.timestamp")
        .select("session_id", "product_id", "added.*")
    )
    join_keys = ["user_id", "product_id"]
    purchases = cart_events.filter(IS_PURCHASE).select(*join_keys, *EVENT_ORDER)
    return asof_join(
        abandoned,
        purchases,
        join_keys,
        direction="forward",
        within=recovery_window,
        like=cart_events,
    ).selectExpr(
        "session_id",
        "product_id",
        "user_id",
        "timestamp AS added_at",
        "cart_value",
        "match.timestamp AS recovered_at",
    )


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report abandoned cart items and whether the user purchased them within a week."""
    return find_abandoned_items(STORED_EVENTS.read(spark, data_dir))
