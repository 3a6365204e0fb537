"""Mine frequent subsequences of two to four items from sequences of any length.

MLlib's PrefixSpan needs each sequence in one row, and a crawler session is too large for that.
Instead, each sequence is reduced to two numbers per ordered item pair: the earliest position at
which the pair can end, and the latest at which it can start. A sequence contains a longer path if
and only if the path's first pair can end before the rest of it starts.

Paths grow level by level, as in Apriori: two frequent paths that overlap in all but one item form
a longer one. The join key is the sequence plus the overlap, so long sequences span multiple tasks.
"""

import math
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame

from eventquay.functions.expressions import alias_expressions
from eventquay.operators.skew import filter_by_keys, salted_join
from eventquay.storage.workspace import materialize

STEPS = ("step_1", "step_2", "step_3", "step_4")


def find_frequent_paths(
    steps: DataFrame, min_support: float, min_count: int
) -> DataFrame:
    """Find paths, gaps allowed, that meet both the `min_support` fraction and `min_count`.

    `steps` has one row per `sequence`, `position` and `item`. The result has `step_1` to `step_4`
    (null past a path's end), the number of `sequences` containing the path, and that number as a
    fraction of all sequences in `support`.
    """
    steps = materialize(steps, "steps")
    spans = materialize(
        steps.groupBy("sequence", "item").agg(
            *alias_expressions(first="min(position)", last="max(position)")
        ),
        "item-spans",
    )
    num_sequences = spans.select("sequence").distinct().count()
    threshold = max(min_count, math.ceil(Fraction(str(min_support)) * num_sequences))

    def count_frequent(df: DataFrame, *columns: str) -> DataFrame:
        return (
            df.groupBy(*columns)
            .agg(*alias_expressions(sequences="count(*)"))
            .filter(f"sequences >= {threshold}")
        )

    def prune_infrequent(df: DataFrame, *columns: str) -> DataFrame:
        # Every subpath of a frequent path is frequent, so prune the rest before extending paths.
        return filter_by_keys(
            df, count_frequent(df, *columns).select(*columns), spread_by=["sequence"]
        )

    pairs = materialize(
        _build_pair_spans(steps, prune_infrequent(spans, "item")), "pairs"
    )
    triples = materialize(
        _build_triples(prune_infrequent(pairs, *STEPS[:2])), "triples"
    )
    paths = (
        _quadruples(prune_infrequent(triples, *STEPS[:3]))
        .union(triples.selectExpr(*STEPS[:3], "NULL"))
        .union(pairs.selectExpr(*STEPS[:2], "NULL", "NULL"))
    )
    return count_frequent(paths, *STEPS).selectExpr(
        "*", f"sequences / {max(num_sequences, 1)} AS support"
    )


def _build_pair_spans(steps: DataFrame, spans: DataFrame) -> DataFrame:
    """Compute `earliest_end`, `latest_start` and `latest_end` for each pair in each sequence."""
    partners = spans.withColumnRenamed("item", "partner")
    return (
        salted_join(steps, partners, ["sequence"], spread_by=["position"])
        .selectExpr(
            "sequence",
            """stack(2, partner, item, if(position > first, position, NULL), NULL,
                        item, partner, NULL, if(position < last, position, NULL))
               AS (step_1, step_2, ends, starts)""",
        )
        .filter("ends IS NOT NULL OR starts IS NOT NULL")
        .groupBy("sequence", "step_1", "step_2")
        .agg(
            *alias_expressions(
                earliest_end="min(ends)",
                latest_start="max(starts)",
                latest_end="max(ends)",
            )
        )
    )


def _build_triples(pairs: DataFrame) -> DataFrame:
    """Build triples with the first pair's `earliest_end` and the last pair's `latest_start`."""
    prefixes = pairs.select("sequence", "step_1", "step_2", "earliest_end")
    suffixes = _shift_step_columns(pairs).drop("earliest_end")
    triples = _repartition_and_join(prefixes, suffixes, "sequence", "step_2").filter(
        "earliest_end < latest_end"
    )
    return triples.drop("latest_end")


def _quadruples(triples: DataFrame) -> DataFrame:
    prefixes = triples.drop("latest_start")
    suffixes = _shift_step_columns(triples).drop("earliest_end")
    joined = _repartition_and_join(prefixes, suffixes, "sequence", "step_2", "step_3")
    return joined.filter("earliest_end < latest_start").select(*STEPS)


def _shift_step_columns(paths: DataFrame) -> DataFrame:
    """Rename each step column to the next one: `step_1` to `step_2`, and so on."""
    renames = dict(pairwise(STEPS))
    return paths.toDF(*(renames.get(name, name) for name in paths.columns))


def _repartition_and_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Join at full parallelism. Spark would otherwise coalesce the small input into few tasks."""
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return left.repartition(num_partitions, *keys).join(
        right.repartition(num_partitions, *keys), [*keys]
    )
