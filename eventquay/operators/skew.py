"""Hot key detection and skew-aware joins.

A guest login, a crawler session or a placeholder id can account for a third of a table. These keys
are detected from a fixed-size sample. The sample only affects how work is partitioned: every row is
processed, and results do not depend on which rows were sampled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventquay.functions.expressions import alias_expressions

# A key is hot if it would fill two slices. Slices are much smaller than shuffle partitions,
# which smooths out imbalance from hash partitioning.
SLICES_PER_PARTITION = 8
MAX_SLICES = 8192
MIN_SLICE_ROWS = 500
_SAMPLES_PER_SLICE = 32

# Roughly 10 MB at the maximum key length the event table allows.
MAX_BROADCAST_KEYS = 100_000


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a DataFrame and their slice boundaries.

    `point` is the SQL for a row's sort key, a struct of `point_type`. `cuts` maps each key hash to
    its boundary sort keys as JSON, at most about `MAX_SLICES` in total regardless of data size.
    """

    point: str
    point_type: str
    cuts: dict[int, list[str]]

    def among(self, keys: Sequence[str]) -> str:
        """Return a SQL predicate that is true where the `keys` columns match a hot key."""
        return f"{_key_hash(keys)} IN ({', '.join(f'{value}L' for value in sorted(self.cuts))})"

    def lanes(self, keys: Sequence[str]) -> str:
        """Return SQL for the number of salt buckets for `keys`, which is 1 unless the key is hot."""
        if not self.cuts:
            return "1"
        return f"if({self.among(keys)}, {max(map(len, self.cuts.values())) + 1}, 1)"


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> HotKeys:
    """Sample `rows` to find hot `keys` and boundaries that split each evenly by `order`.

    Scans the key and order columns twice and shuffles only the sample. Without keys, all rows
    form one group.
    """
    fields = ", ".join(
        f"{sql} AS f{i}" for i, sql in enumerate([_key_hash(keys), *order])
    )
    sort_key = f"struct({fields})"
    sort_keys_df = rows.selectExpr(f"{sort_key} AS point")
    sort_key_type = sort_keys_df.schema["point"].dataType.simpleString()

    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_count = rows.count()
    num_slices = min(MAX_SLICES, SLICES_PER_PARTITION * num_partitions)
    rows_per_slice = max(MIN_SLICE_ROWS, row_count // num_slices)
    if row_count <= 2 * rows_per_slice:
        return HotKeys(sort_key, sort_key_type, {})

    step = min(_SAMPLES_PER_SLICE, rows_per_slice)
    boundaries = (
        sort_keys_df.sample(step / rows_per_slice, seed=0)
        .groupBy("point.f0")
        .agg(*alias_expressions(seen="sort_array(collect_list(point))"))
        .filter(f"size(seen) > {2 * step}")
        .selectExpr(
            "f0",
            f"""transform(sequence({step}, size(seen) - 1, {step}), at -> to_json(seen[at], map(
                    'timeZone', 'UTC', 'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX')))""",
        )
    )
    return HotKeys(sort_key, sort_key_type, dict(boundaries.collect()))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join skewed `rows` to a `lookup` that has few rows per key but is too large to broadcast.

    Rows with a hot key are salted by the hash of `spread_by`, and only that key's lookup rows are
    replicated to every salt bucket. Adaptive query execution can't do this when a later step
    reuses the join's partitioning. `how` is inner, left, left_semi or left_anti. Pass `hot` if
    the hot keys are already known, or are cheaper to find on another DataFrame.
    """
    hot = hot or find_hot_keys(rows, keys)
    if not hot.cuts:
        return rows.join(lookup, list(keys), how)
    num_salts = hot.lanes(keys)
    salted = rows.selectExpr(
        "*", f"pmod(hash({', '.join(spread_by)}), {num_salts}) AS _lane"
    )
    replicated = lookup.selectExpr(
        "*", f"explode(sequence(0, {num_salts} - 1)) AS _lane"
    )
    return salted.join(replicated, [*keys, "_lane"], how).drop("_lane")


def filter_by_keys(
    rows: DataFrame,
    keys_df: DataFrame,
    spread_by: Sequence[str],
    how: str = "left_semi",
) -> DataFrame:
    """Keep (left_semi) or drop (left_anti) the `rows` that match a row of `keys_df`.

    Intended for key sets that are usually small but have no size guarantee. `keys_df` is counted
    and broadcast only if it is small; otherwise the join is salted.
    """
    if keys_df.count() <= MAX_BROADCAST_KEYS:
        return rows.join(F.broadcast(keys_df), keys_df.columns, how)
    return salted_join(rows, keys_df, keys_df.columns, spread_by, how)


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys) or 0})"
