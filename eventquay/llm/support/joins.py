"""Join helpers that minimise shuffling of document text and handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eventquay.functions.expressions import alias_expressions
from eventquay.operators.skew import HotKeys, salted_join

# Equivalent to 32 MB of 64-bit ids.
MAX_BROADCAST_IDS = 4_000_000


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Keep (left_semi) or drop (left_anti) the `docs` whose `doc_id` is in `ids`.

    `ids` is counted first, so it should be cheap to read twice. Up to `MAX_BROADCAST_IDS` ids are
    broadcast to avoid shuffling the texts. Above that, the texts are shuffled once but not sorted.
    """
    strategy = "broadcast" if ids.count() <= MAX_BROADCAST_IDS else "shuffle_hash"
    lookup_df = ids.selectExpr("doc_id AS listed_id").hint(strategy)
    return docs.join(lookup_df, docs["doc_id"] == lookup_df["listed_id"], how)


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    spread_by: Sequence[str],
    having: str = "true",
    hot: HotKeys | None = None,
    **aggregates: str,
) -> DataFrame:
    """Add per-`key` `aggregates` to `rows`, keeping only the groups that satisfy `having`.

    A window function would send all rows for a key to one task. Instead, this pre-aggregates before
    the shuffle and joins the results back, salting hot keys by `spread_by`.
    """
    aggregated_df = (
        rows.groupBy(key).agg(*alias_expressions(**aggregates)).filter(having)
    )
    return salted_join(rows, aggregated_df, [key], spread_by, hot=hot)
