"""Find the exact set of item pairs that share at least two baskets, without a full self-join."""

from pyspark.sql import DataFrame

from eventquay.functions.expressions import alias_expressions
from eventquay.operators.ordered import SlicedWindow, partition_aggregate
from eventquay.storage.workspace import materialize

# Large baskets are self-joined block by block, so each join key covers at most two blocks.
ITEMS_PER_BLOCK = 256


def find_cooccurring_pairs(
    basket_items: DataFrame, block_items: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Return the pairs `item_a` < `item_b` that co-occur in at least two baskets.

    The input must have distinct (`basket`, `item`) rows. The result also includes `shared`, the
    number of baskets containing both items, and the per-item counts `baskets_a` and `baskets_b`.

    Uses prefix filtering, as in set-similarity joins. Baskets are ranked by size, and each item is
    excluded from its largest basket. Two items that share two baskets are still paired in the
    smaller one, so no pair is missed. This prunes items that occur only once, empties the largest
    basket, and leaves other large baskets with only the items that also occur in a larger one. At
    most one shared basket goes uncounted, which is corrected with one lookup per pair.
    """
    basket_window = SlicedWindow(basket_items, ["basket"], ["item"])
    sized_df = basket_window.add(
        basket_items, size=partition_aggregate("sum", "1")
    ).select("basket", "item", "size")
    item_stats_df = SlicedWindow(basket_items, ["item"], ["basket"]).add(
        sized_df,
        baskets=partition_aggregate("sum", "1"),
        largest=partition_aggregate("max", "struct(size, basket)"),
    )
    members = materialize(
        item_stats_df.filter("baskets > 1").select(
            *sized_df.columns, "baskets", "largest"
        ),
        "basket-members",
    )

    num_blocks_expr = f"int(ceil(size / {block_items}))"
    item_block_expr = f"pmod(hash(item), {num_blocks_expr})"
    all_blocks_expr = f"explode(sequence(0, {num_blocks_expr} - 1))"
    prefix_df = members.filter("basket <> largest.basket")

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return prefix_df.selectExpr(
            "basket",
            f"{item_block_expr} AS block_{suffix}",
            f"{all_blocks_expr} AS block_{other_suffix}",
            *(
                f"{column} AS {column}_{suffix}"
                for column in ("item", "baskets", "largest")
            ),
        )

    use_largest_a = "largest_a <= largest_b"
    candidate_pairs = (
        build_join_side("a", "b")
        .join(
            build_join_side("b", "a").hint("shuffle_hash"),
            ["basket", "block_a", "block_b"],
        )
        .filter("item_a < item_b")
        .groupBy(
            "item_a",
            "item_b",
            "baskets_a",
            "baskets_b",
            *alias_expressions(
                basket=f"if({use_largest_a}, largest_a, largest_b).basket",
                item=f"if({use_largest_a}, item_b, item_a)",
            ),
        )
        .count()
    )
    return (
        candidate_pairs.join(
            members.selectExpr("basket", "item", "1 AS uncounted"),
            ["basket", "item"],
            "left",
        )
        .selectExpr(
            "item_a",
            "item_b",
            "count + coalesce(uncounted, 0) AS shared",
            "baskets_a",
            "baskets_b",
        )
        .filter("shared >= 2")
    )
