"""Byte-balanced sharding using histogram sort (Kalé and Krishnan, 1993).

Documents are ordered by key, then by id. Each pass computes exact byte and row counts between
candidate boundaries, and adds candidates wherever no boundary is within tolerance of its target.
These passes read only the key, id and size. The documents themselves are shuffled once.

Each shard is split into partitions, so parallelism depends on cluster size rather than shard count.
The last pass provides each partition's row offset, so computing a document's slot in its shard only
requires a sort within the partition. Only built-in Spark expressions are used.
"""

from bisect import bisect_right
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from eventquay.functions.expressions import alias_expressions
from eventquay.llm.support.columns import array_literal, temp_column_name
from eventquay.storage.workspace import scratch_tables

# Maximum number of sub-bins per coarse bin in one pass. The fan-out is reduced when the number of
# probes would otherwise exceed the budget.
MAX_FAN_OUT = 32
PROBE_BUDGET = 1 << 17
# Partitions only distribute work, so their size may deviate from the target by this fraction.
PART_TOLERANCE = 0.2

_MIN_LONG, _MAX_LONG = -(2**63), 2**63 - 1

# A (key, id) position in the sort order.
Point = tuple[int, int]


class Boundary(NamedTuple):
    """A split point and the row and byte counts before it. `point` is None past the last row."""

    point: Point | None
    rows_below: int
    bytes_below: int


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: Column | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return `docs` with `size`, `shard` and `slot` columns, sorted by slot within each partition.

    `size` is the text's UTF-8 byte length plus one for a separator, so it is 1 for a null or empty
    text. Slots are consecutive and start at 0. A shard's byte size deviates from the mean by at
    most the relative `tolerance` or the size of the largest document, whichever is greater. Shards
    may be empty if documents are few or very large. Empty input returns no rows.

    `key` is a deterministic 64-bit integer and defaults to a hash of the text. The default
    randomises the corpus order and keeps identical texts together, unless balancing requires
    splitting them by `doc_id`. Null keys and ids sort first. Duplicate rows get adjacent slots in
    the same shard.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    spark = docs.sparkSession
    partitions_per_shard = -(
        -int(spark.conf.get("spark.sql.shuffle.partitions")) // num_shards
    )
    point_col = temp_column_name()
    partition_col = temp_column_name()
    sized_docs = docs.withColumns(
        {
            point_col: F.struct(
                _null_to_min_long(F.xxhash64("text") if key is None else key).alias(
                    "key"
                ),
                _null_to_min_long(F.col("doc_id")).alias("id"),
            ),
            "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1,
        }
    )
    with scratch_tables(spark, "shard-keys") as checkpoint:
        keys_df = checkpoint(sized_docs.select(f"{point_col}.*", "size"))
        starts = find_splitters(keys_df, num_shards, partitions_per_shard, tolerance)

    slot_offsets = [
        start.rows_below
        - starts[partition_id - partition_id % partitions_per_shard].rows_below
        for partition_id, start in enumerate(starts)
    ]
    splitters = [start.point for start in starts[1:] if start.point]
    row_number = F.row_number().over(
        Window.partitionBy(partition_col).orderBy(f"{point_col}.key", f"{point_col}.id")
    )
    return (
        sized_docs.withColumn(
            partition_col, _count_points_up_to(F.col(point_col), splitters)
        )
        .repartitionById(len(starts), partition_col)
        .withColumn("shard", F.expr(f"int({partition_col} div {partitions_per_shard})"))
        .withColumn(
            "slot",
            array_literal(slot_offsets, "array<long>")[F.col(partition_col)]
            + row_number
            - 1,
        )
        .drop(point_col, partition_col)
    )


def write_shards(docs: DataFrame, path: str, num_shards: int, **options) -> None:
    """Write `docs` as Parquet to the new directory `path`, partitioned as `shard=N`.

    Reading a shard's files in filename order yields its documents in slot order.
    """
    sharded_docs = assign_shards(docs, num_shards, **options)
    sharded_docs.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def find_splitters(
    keys_df: DataFrame, num_shards: int, partitions_per_shard: int, tolerance: float
) -> list[Boundary]:
    """Return the start boundary of each partition, given rows of `key`, `id` and `size`.

    Each pass collects at most `PROBE_BUDGET` bins plus six per partition, regardless of row count.
    """
    num_partitions = num_shards * partitions_per_shard
    probes = {
        (key, _MIN_LONG)
        for key in _evenly_spaced_values(
            _MIN_LONG, _MAX_LONG, _choose_fan_out(num_partitions) * num_partitions
        )
    }
    while True:
        bins, edges = _compute_histogram(keys_df, sorted(probes))
        if not bins:
            return edges * num_partitions
        total_bytes = edges[-1].bytes_below
        max_doc_bytes = max(bin_stats.largest for bin_stats in bins)
        starts, probes, coarse_bins = [], set(), set()
        for partition_id in range(num_partitions):
            target = total_bytes * partition_id // num_partitions
            bin_index = (
                bisect_right(edges, target, key=lambda edge: edge.bytes_below) - 1
            )
            nearest = min(
                edges[bin_index : bin_index + 2],
                key=lambda edge: abs(edge.bytes_below - target),
            )
            starts.append(nearest)
            probes.update(
                edge.point for edge in edges[bin_index : bin_index + 2] if edge.point
            )

            is_shard_start = partition_id % partitions_per_shard == 0
            tolerance_bytes = total_bytes * (
                tolerance / num_shards
                if is_shard_start
                else PART_TOLERANCE / num_partitions
            )
            if bins[bin_index].low_key == bins[bin_index].high_key:
                tolerance_bytes = max(tolerance_bytes, max_doc_bytes)
            if 2 * abs(nearest.bytes_below - target) > tolerance_bytes:
                coarse_bins.add(bin_index)
        new_probes = {
            point
            for bin_index in coarse_bins
            for point in _split_bin(bins[bin_index], _choose_fan_out(len(coarse_bins)))
        }
        if not new_probes:
            return starts
        probes |= new_probes


def _compute_histogram(
    keys_df: DataFrame, probes: list[Point]
) -> tuple[list[Row], list[Boundary]]:
    """Return the non-empty bins between `probes` and their edges."""
    histogram_df = keys_df.groupBy(
        _count_points_up_to(F.struct("key", "id"), probes).alias("number")
    ).agg(
        *alias_expressions(rows="count(*)", bytes="sum(size)", largest="max(size)"),
        *alias_expressions(
            low_key="min(key)", high_key="max(key)", low_id="min(id)", high_id="max(id)"
        ),
    )
    bins = sorted(histogram_df.collect())
    lower_bounds = [(_MIN_LONG, _MIN_LONG), *probes]
    edges, rows_below, bytes_below = [], 0, 0
    for bin_stats in bins:
        edges.append(Boundary(lower_bounds[bin_stats.number], rows_below, bytes_below))
        rows_below = rows_below + bin_stats.rows
        bytes_below = bytes_below + bin_stats.bytes
    return bins, [*edges, Boundary(None, rows_below, bytes_below)]


def _choose_fan_out(num_coarse_bins: int) -> int:
    return max(min(MAX_FAN_OUT, PROBE_BUDGET // num_coarse_bins), 4)


def _split_bin(bin_stats: Row, count: int) -> list[Point]:
    """Return points that split a bin by key, or by id if it contains a single key."""
    if bin_stats.low_key < bin_stats.high_key:
        return [
            (key, _MIN_LONG)
            for key in _evenly_spaced_values(
                bin_stats.low_key, bin_stats.high_key, count
            )
        ]
    return [
        (bin_stats.low_key, split_id)
        for split_id in _evenly_spaced_values(
            bin_stats.low_id, bin_stats.high_id, count
        )
    ]


def _evenly_spaced_values(low: int, high: int, count: int) -> set[int]:
    """Return up to `count` evenly spaced integers greater than `low`, ending at `high`."""
    return {high - (high - low) * step // count for step in range(count)} - {low}


def _count_points_up_to(point: Column, points: list[Point]) -> Column:
    """Count the sorted `points` that are less than or equal to `point`, using binary search."""
    points_array = array_literal(
        [{"key": key, "id": doc_id} for key, doc_id in points],
        "array<struct<key: long, id: long>>",
    )
    strides = [1 << bit for bit in reversed(range(len(points).bit_length()))]
    return F.aggregate(
        array_literal(strides, "array<int>"),
        F.lit(0),
        lambda acc, stride: F.when(
            F.try_element_at(points_array, acc + stride) <= point, acc + stride
        ).otherwise(acc),
    )


def _null_to_min_long(value: Column) -> Column:
    return F.coalesce(value.cast("long"), F.lit(_MIN_LONG))
