"""Window functions that stay parallel under key skew.

`Window.partitionBy(key)` sends all rows of a key to one task. This module range-partitions each hot
key into slices and runs the window on each slice. Values needed from other slices, such as the
preceding row or the running total, come from one summary row per slice. The result is identical to
that of a plain window, and without hot keys so is the query plan.

    by_session = SlicedWindow(events, ["session_id"], ["timestamp", "event_id"])
    by_session.add(events, before=lag_struct("event_type"), step=running_aggregate("sum", "1"))
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventquay.functions.expressions import alias_expressions
from eventquay.operators.skew import find_hot_keys
from eventquay.storage.workspace import materialize

_WINDOW_COUNTER = count()

_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# SQL templates for merging two partial aggregates, either of which may be null.
_MERGE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


@dataclass(frozen=True)
class _AdjacentRow:
    """A lag or lead that falls back to the adjacent slice's nearest row at a slice boundary."""

    offset_function: str
    edge_function: str
    value: str

    def within_slice(self, window: str) -> str:
        return f"{self.offset_function}({self.value}) OVER ({window})"

    def summary(self, sort_key: str) -> str:
        return f"{self.edge_function}({self.value}, {sort_key})"

    def across_slices(self, summary: str, window: str) -> str:
        return f"{self.offset_function}({summary}) OVER ({window})"

    def combine(self, local: str, carryover: str) -> str:
        return f"coalesce({local}, {carryover})"


@dataclass(frozen=True)
class _Aggregate:
    """A sum, min or max, either cumulative or over the whole window partition."""

    function: str
    value: str
    whole_key: bool

    def within_slice(self, window: str) -> str:
        frame = _UNBOUNDED_FRAME if self.whole_key else _CUMULATIVE_FRAME
        return f"{self.function}({self.value}) OVER ({window} {frame})"

    def summary(self, sort_key: str) -> str:
        return f"{self.function}({self.value})"

    def across_slices(self, summary: str, window: str) -> str:
        frame = _UNBOUNDED_FRAME if self.whole_key else _PRECEDING_FRAME
        return f"{self.function}({summary}) OVER ({window} {frame})"

    def combine(self, local: str, carryover: str) -> str:
        if self.whole_key:
            return f"coalesce({carryover}, {local})"
        return _MERGE_TEMPLATES[self.function].format(local, carryover)


WindowMeasure = _AdjacentRow | _Aggregate


def lag_struct(*columns: str) -> WindowMeasure:
    """Select `columns` from the previous row as a struct; null on a key's first row."""
    return _AdjacentRow("lag", "max_by", f"struct({', '.join(columns)})")


def lead_struct(*columns: str) -> WindowMeasure:
    """Select `columns` from the next row as a struct; null on a key's last row."""
    return _AdjacentRow("lead", "min_by", f"struct({', '.join(columns)})")


def running_aggregate(function: str, value: str) -> WindowMeasure:
    """Compute the sum, min or max of the SQL expression `value` up to and including each row."""
    return _Aggregate(function, value, whole_key=False)


def partition_aggregate(function: str, value: str) -> WindowMeasure:
    """Compute the sum, min or max of the SQL expression `value` over the window partition."""
    return _Aggregate(function, value, whole_key=True)


class SlicedWindow:
    """A window partitioned by `keys` and sorted ascending by the SQL expressions in `order`.

    The constructor samples `like` to choose slice boundaries. It can be any DataFrame with the key
    and order columns and a similar distribution, so pass the cheapest one. Null is treated as a
    regular key, and without keys the window is global.

    Rows with equal sort keys cannot be split across slices. If they are duplicates the caller can
    ignore, set `fold_copies` to deduplicate first when the sample has enough ties to fill a slice.

    With hot keys, `add` reads its input twice. If the input is expensive to compute, such as the
    result of an earlier `add`, set `store_rows` to materialize it to shared storage first.
    """

    def __init__(
        self,
        like: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        fold_copies: bool = False,
        store_rows: bool = False,
    ):
        self.keys = list(keys)
        self.order = list(order)
        self.hot = find_hot_keys(like, keys, order)
        self.slice_column = f"_slice_{next(_WINDOW_COUNTER)}"
        self._cuts = [
            boundary
            for key_hash in sorted(self.hot.cuts)
            for boundary in self.hot.cuts[key_hash]
        ]
        self._must_fold = fold_copies and len(set(self._cuts)) < len(self._cuts)
        self._must_store = store_rows and bool(self._cuts)

    def add(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure.

        The result also includes `slice_column`, so a subsequent `add` can reuse the shuffle.
        """
        if self.slice_column not in df.columns:
            df = self._with_slice(df.distinct() if self._must_fold else df)
        if self._must_store:
            df = materialize(df, "slices")
        partition_keys = (
            [*self.keys, self.slice_column]
            if self._cuts or not self.keys
            else self.keys
        )
        window = (
            f"PARTITION BY {', '.join(partition_keys)} ORDER BY {', '.join(self.order)}"
        )
        windowed = df.select(
            "*",
            *alias_expressions(
                **{n: m.within_slice(window) for n, m in measures.items()}
            ),
        )
        if not self._cuts:
            return windowed

        carryover = self._carried(df, measures)
        join_condition = " AND ".join(
            f"{name} <=> _carried_{name}" for name in partition_keys
        )
        # Safe to broadcast: there is one row per slice, bounded by `skew.MAX_SLICES`.
        return (
            windowed.join(F.broadcast(carryover), F.expr(join_condition), "left")
            .withColumns(
                {n: F.expr(m.combine(n, f"_carried_{n}")) for n, m in measures.items()}
            )
            .drop(*carryover.columns)
        )

    def _carried(self, df: DataFrame, measures: dict[str, WindowMeasure]) -> DataFrame:
        """For each slice of a hot key, compute each measure's carryover from the other slices."""
        group_keys = [*self.keys, self.slice_column]
        sort_key = f"struct({', '.join(self.order)})"
        summaries = (
            df.filter(self.hot.among(self.keys))
            .groupBy(*group_keys)
            .agg(
                *alias_expressions(
                    **{
                        name: measure.summary(sort_key)
                        for name, measure in measures.items()
                    }
                )
            )
        )
        partition_clause = f"PARTITION BY {', '.join(self.keys)}" if self.keys else ""
        window = f"{partition_clause} ORDER BY {self.slice_column}"
        columns = {name: name for name in group_keys}
        columns |= {
            name: measure.across_slices(name, window)
            for name, measure in measures.items()
        }
        return summaries.select(
            alias_expressions(**{f"_carried_{n}": sql for n, sql in columns.items()})
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add the slice id: the number of boundaries at or before a hot key's row, otherwise 0.

        Uses an unrolled binary search with one projection per step, which unlike a loop supports
        codegen. Each step resolves one bit of the id, using only the boundaries it can reach.
        """
        slice_id = self.slice_column
        sliced = df.selectExpr("*", f"0 AS {slice_id}")
        if not self._cuts:
            return sliced
        sort_key = f"CAST({self.hot.point} AS {self.hot.point_type})"
        sliced = sliced.selectExpr(
            "*", f"if({self.hot.among(self.keys)}, {sort_key}, NULL) AS _point"
        )
        next_bit_sql = (
            f"2 * {slice_id} + if(_point >= get(_cuts, {slice_id}), 1, 0) AS {slice_id}"
        )
        for bit in reversed(range(len(self._cuts).bit_length())):
            boundaries = self._constant(df, self._cuts[2**bit - 1 :: 2 ** (bit + 1)])
            sliced = sliced.withColumn("_cuts", boundaries).selectExpr(
                f"* EXCEPT (_cuts, {slice_id})", next_bit_sql
            )
        return sliced.drop("_point")

    def _constant(self, df: DataFrame, boundaries: list[str]) -> Column:
        """Return `boundaries` as an array in a scalar subquery that Catalyst constant-folds.

        If inlined, the JSON would be parsed for every row of a local DataFrame.
        """
        parsed = F.from_json(
            F.lit(f"[{','.join(boundaries)}]"), f"array<{self.hot.point_type}>"
        )
        return df.sparkSession.sql("SELECT 1").select(parsed).scalar()
