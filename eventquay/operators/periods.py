"""Collapse ordered observations into validity periods, as in a type 2 slowly changing dimension."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eventquay.operators.ordered import (
    SlicedWindow,
    lead_struct,
    partition_aggregate,
    lag_struct,
    running_aggregate,
)


def build_value_periods(
    df: DataFrame,
    window: SlicedWindow,
    tracked_columns: Sequence[str],
    time_column: str,
) -> DataFrame:
    """Return each row whose `tracked_columns` differ from the previous row, with its period.

    The comparison is null-safe. Adds `period_no`, starting at 1; `before`, a struct of the previous
    values; `valid_from` and `valid_to` from `time_column`, the latter null for the current period;
    and `row_count`, the number of rows in the period.
    """
    with_previous = window.add(
        df,
        before=lag_struct(*tracked_columns),
        _row_no=running_aggregate("sum", "1"),
        _rows=partition_aggregate("sum", "1"),
    )
    changes = with_previous.filter(
        f"NOT before <=> struct({', '.join(tracked_columns)})"
    )
    periods = window.add(
        changes,
        period_no=running_aggregate("sum", "1"),
        _next=lead_struct(time_column, "_row_no"),
    )
    return periods.selectExpr(
        *df.columns,
        "period_no",
        "before",
        f"{time_column} AS valid_from",
        f"_next.{time_column} AS valid_to",
        "coalesce(_next._row_no, _rows + 1) - _row_no AS row_count",
    )
