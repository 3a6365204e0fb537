"""As-of join: match each row to the nearest row in time from another DataFrame."""

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame

from eventquay.functions.utc import to_micros
from eventquay.operators.ordered import SlicedWindow, running_aggregate


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    *,
    direction: Literal["backward", "forward"],
    within: timedelta,
    time_col: str = "timestamp",
    tie_break_col: str = "event_id",
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a `match` struct to each left row: the nearest right row with equal, non-null join keys.

    A backward join picks the latest right row at or before the left row's time, breaking ties by
    the largest `tie_break_col`. A forward join picks the earliest at or after it, breaking ties by
    the smallest. `match` is null if no row falls inside the `within` tolerance. Both sides must
    have `join_keys` and `time_col`. `left_df` may also have `tie_break_col`, which allows rows with
    the same timestamp to be split across tasks.

    The two sides are unioned, sorted and scanned once, so matching is linear no matter how many
    rows share a key. If given, `like` is sampled for hot keys instead of the inputs.
    """
    is_backward = direction == "backward"
    time_order_expr = (
        f"unix_micros({time_col})" if is_backward else f"-unix_micros({time_col})"
    )
    payload_cols = [
        name
        for name in right_df.columns
        if name not in (*join_keys, time_col, tie_break_col)
    ]
    candidates = right_df.dropna(subset=list(join_keys)).selectExpr(
        *join_keys,
        time_col,
        tie_break_col,
        f"struct({', '.join([time_col, tie_break_col, *payload_cols])}) AS _candidate",
        "false AS _is_probe",
    )
    combined_df = left_df.selectExpr("*", "true AS _is_probe").unionByName(
        candidates, allowMissingColumns=True
    )
    if like is not None:
        like = like.selectExpr("*", "explode(array(false, true)) AS _is_probe")
    window = SlicedWindow(
        combined_df if like is None else like,
        join_keys,
        [time_order_expr, "_is_probe", tie_break_col],
    )
    nearest_df = window.add(
        combined_df,
        _nearest=running_aggregate("max" if is_backward else "min", "_candidate"),
    )
    time_diff_expr = f"abs(unix_micros({time_col}) - unix_micros(_nearest.{time_col}))"
    return nearest_df.filter("_is_probe").selectExpr(
        *left_df.columns,
        f"if({time_diff_expr} <= {to_micros(within)}, _nearest, NULL) AS match",
    )
