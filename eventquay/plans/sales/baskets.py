"""Market basket analysis of products bought together."""

from pyspark.sql import DataFrame, SparkSession

from eventquay.functions.measures import IS_PURCHASE
from eventquay.operators.cooccurrence import find_cooccurring_pairs
from eventquay.sources.datasets import STORED_EVENTS
from eventquay.storage.workspace import materialize


def compute_product_affinities(events: DataFrame) -> DataFrame:
    """Return product pairs bought together in at least two sessions, with their lift.

    Lift is the ratio of observed co-purchases to those expected if the two sold independently.
    """
    purchases = events.filter(
        f"{IS_PURCHASE} AND session_id <> '' AND product_id <> ''"
    )
    basket_items = materialize(
        purchases.selectExpr("session_id AS basket", "product_id AS item").distinct(),
        "baskets",
    )
    basket_count = basket_items.select("basket").distinct().count()
    return find_cooccurring_pairs(basket_items).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "shared AS pair_baskets",
        "baskets_a",
        "baskets_b",
        f"double(shared) * {basket_count} / (double(baskets_a) * baskets_b) AS lift",
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of products bought in the same session, with their lift."""
    return compute_product_affinities(STORED_EVENTS.read(spark, data_dir))
