"""Approximate nearest-neighbour search in Euclidean space using random-projection forests.

Vectors are hash-partitioned by id into segments of bounded size, with one `Forest` per segment. The
index is a DataFrame of serialized forests and can be stored like any other. Queries are sent to the
segments in blocks, each segment reranks its candidates exactly, and Spark merges the top results.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventquay.llm.forest import Forest
from eventquay.llm.support.arrays import from_arrow_lists
from eventquay.llm.support.tasks import distribute_library
from eventquay.storage.workspace import materialize

# Number of vector components per segment (8 MB) and per query block (2 MB).
SEGMENT_VALUES = 1 << 20
BLOCK_VALUES = 1 << 18

# Small tables still use up to this many segments, provided there are 256 vectors per segment.
_MIN_SEGMENTS = 8
# Parquet buffers thousands of rows at a time, so a forest is stored in chunks.
_CHUNK_BYTES = 1 << 15


def build_index(
    vectors: DataFrame, trees: int = 12, k: int = 10, recall: float = 0.98
) -> DataFrame:
    """Build an index of `vectors` (`vec_id`, `embedding`) and materialize it in shared storage.

    The required search budget depends on the data. Each segment therefore runs `TUNING_QUERIES`
    of its own vectors against a brute-force baseline to find how many leaves a search must visit
    to reach the target `recall` for the `k` nearest neighbours.

    Rows are dropped if their id is null, or if their vector is null, empty, zero or has a null or
    non-finite component. Rows are deduplicated by id. Identical vectors with different ids share
    one entry in the trees. Empty input produces an empty index.
    """
    distribute_library(vectors.sparkSession)
    valid_vectors = _filter_valid_vectors(vectors)
    num_rows, num_values = _get_count_and_dimension(valid_vectors)
    num_segments = max(
        -(-num_values // SEGMENT_VALUES), min(_MIN_SEGMENTS, num_rows // 256), 1
    )
    num_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def build_forest(segment: pa.Table) -> pa.Table:
        forest_bytes = Forest.grow(
            *_to_ids_and_matrix(segment), trees, k, recall
        ).to_bytes()
        starts = range(0, len(forest_bytes), _CHUNK_BYTES)
        keys = segment.select(["segment", "dimension"]).take([0] * len(starts))
        chunks = [forest_bytes[start : start + _CHUNK_BYTES] for start in starts]
        return keys.append_column("start", [list(starts)]).append_column(
            "chunk", [chunks]
        )

    index = (
        valid_vectors.withColumn(
            "segment", F.pmod(F.xxhash64("vec_id"), num_segments).cast("int")
        )
        .repartitionById(min(num_segments, num_partitions), "segment")
        .groupBy("segment", "dimension")
        .applyInArrow(
            build_forest, "segment int, dimension int, start long, chunk binary"
        )
    )
    return materialize(index, "forests")


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 10, exclude_self: bool = True
) -> DataFrame:
    """Return the top `k` matches per query: `query_id`, 1-based `rank`, `vec_id` and `distance`.

    Distances are exact, in double precision, and ties go to the smaller id. With `exclude_self`, a
    query never matches the row with its own id. A query is compared only with vectors of the same
    dimension, and returns all of them if there are fewer than `k`. Queries are filtered and
    deduplicated like indexed rows. Empty input produces no rows.
    """
    distribute_library(index.sparkSession)
    valid_queries = _filter_valid_vectors(queries)
    num_blocks = _get_count_and_dimension(valid_queries)[1] // BLOCK_VALUES + 1
    last_segment = index.agg(F.max("segment")).first()[0] or 0

    def search_segment(segment: pa.Table, block: pa.Table) -> pa.Table:
        hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if segment.num_rows and block.num_rows:
            forest = Forest.from_bytes(
                b"".join(segment.sort_by("start")["chunk"].to_pylist())
            )
            for query_id, query in zip(*_to_ids_and_matrix(block)):
                ids, distances = forest.nearest(query, k + exclude_self)
                hits.append((np.full(len(ids), query_id), ids, distances))
        return pa.table(
            list(map(np.concatenate, zip(*hits))), ["query_id", "vec_id", "distance"]
        )

    cogroup_keys = ["segment", "block", "dimension"]
    replicated_index = index.selectExpr(
        "*", f"explode(sequence(0, {num_blocks - 1})) AS block"
    )
    replicated_queries = valid_queries.selectExpr(
        "*",
        f"int(pmod(xxhash64(vec_id), {num_blocks})) AS block",
        f"explode(sequence(0, {last_segment})) AS segment",
    )
    rank_window = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return (
        replicated_index.groupBy(*cogroup_keys)
        .cogroup(replicated_queries.groupBy(*cogroup_keys))
        .applyInArrow(search_segment, "query_id long, vec_id long, distance double")
        .filter("vec_id <> query_id" if exclude_self else "true")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "distance",
        )
        .filter(F.col("rank") <= k)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "CAST(embedding AS array<double>) AS embedding",
        "size(embedding) AS dimension",
    ).filter(
        """vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)
           AND forall(embedding, x -> abs(x) < double('infinity'))"""
    )


def _get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and the sum of their dimensions."""
    return vectors.selectExpr("count(*)", "coalesce(sum(dimension), 0)").first()


def _to_ids_and_matrix(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and a matrix with their vectors as rows."""
    ids, first_rows = np.unique(vectors["vec_id"].to_numpy(), return_index=True)
    return (
        ids,
        from_arrow_lists(vectors["embedding"])[0].reshape(vectors.num_rows, -1)[
            first_rows
        ],
    )
