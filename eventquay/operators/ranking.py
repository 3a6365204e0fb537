"""Top-k and exact order statistics that avoid collecting a whole group in one task."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventquay.functions.expressions import alias_expressions
from eventquay.operators.ordered import (
    SlicedWindow,
    partition_aggregate,
    running_aggregate,
)
from eventquay.schema import EVENT_KEY
from eventquay.storage.workspace import materialize


def newest(events: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` latest events by event time, breaking ties by ascending id."""
    return events.orderBy(F.desc("timestamp"), EVENT_KEY).limit(k)


def top_k(
    df: DataFrame, group_keys: Sequence[str], order: str, k: int, rank_column: str
) -> DataFrame:
    """Return the top `k` rows per group by the SQL ordering `order`, ranked from 1 in `rank_column`.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark limits each task to `k`
    rows per group before the shuffle, so a large group costs no more than a small one.
    """
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(group_keys)} ORDER BY {order}) AS {rank_column}"
    return df.selectExpr("*", rank_sql).filter(f"{rank_column} <= {k}")


def value_counts(
    df: DataFrame, group_keys: Sequence[str], value: str, **aggregates: str
) -> DataFrame:
    """Materialize a per-group histogram of `value`, with `frequency` and any extra `aggregates`."""
    histogram = df.groupBy(*group_keys, *alias_expressions(value=value)).agg(
        *alias_expressions(frequency="count(*)", **aggregates)
    )
    return materialize(histogram, "histogram")


def add_value_positions(histogram: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add each histogram value's position range within its group, in ascending order.

    A value occupies the zero-based positions `first_position` through `last_position`, out of
    `group_size` in total. Nulls occupy no positions.
    """
    non_null_count = "if(value IS NULL, 0, frequency)"
    cumulative = SlicedWindow(histogram, group_keys, ["value"]).add(
        histogram,
        reached=running_aggregate("sum", non_null_count),
        group_size=partition_aggregate("sum", non_null_count),
    )
    return cumulative.selectExpr(
        *histogram.columns,
        f"reached - {non_null_count} AS first_position",
        "reached - 1 AS last_position",
        "group_size",
    )


def value_at(position: str) -> str:
    """Return a SQL aggregate for the value at `position` in the output of `add_value_positions`."""
    return f"max(if({position} BETWEEN first_position AND last_position, value, NULL))"


def exact_quantiles(
    histogram: DataFrame,
    group_keys: Sequence[str],
    quantiles: Mapping[str, float],
    **aggregates: str,
) -> DataFrame:
    """Compute each named quantile as a linearly interpolated double; null if there are no values.

    Avoids Spark's `percentile`, which holds all distinct values of a group in one task's memory.
    `aggregates` are additional SQL aggregates over the histogram rows.
    """

    def build_quantile_sql(quantile: float) -> str:
        decimal_literal = f"{Decimal(str(quantile)):f}"
        position = f"{decimal_literal} * (group_size - 1)"
        lower = value_at(f"floor({position})")
        upper = value_at(f"ceil({position})")
        return f"double({lower} + ({upper} - {lower}) * max({position} - floor({position})))"

    measures = {
        name: build_quantile_sql(quantile) for name, quantile in quantiles.items()
    }
    return (
        add_value_positions(histogram, group_keys)
        .groupBy(*group_keys)
        .agg(*alias_expressions(**measures, **aggregates))
    )
