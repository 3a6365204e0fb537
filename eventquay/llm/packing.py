"""Pack tokenized documents into few bounded-length sequences, splitting only oversized documents.

The packing plan is computed from the histogram of piece lengths; see `patterns`. Spark then indexes
the pieces in length order, and a piece's index alone determines its sequence and offset.
"""

import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventquay.functions.expressions import alias_expressions
from eventquay.llm.patterns import Seating, plan_packing
from eventquay.llm.support.arrays import (
    lengths_to_bounds,
    concat_ranges,
    to_arrow_lists,
)
from eventquay.llm.support.columns import array_literal, temp_column_name
from eventquay.llm.support.tasks import Columns, scan_texts, distribute_library
from eventquay.llm.tokenizing import SharedTokenizer
from eventquay.storage.workspace import materialize

# Pieces of equal length are indexed in evenly weighted salt buckets, assigned to partitions
# round-robin. A piece's weight is its token count plus a fixed overhead.
_SALTS_PER_PARTITION = 16
_PIECE_WEIGHT = 512


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize and split documents with `split_into_pieces`, then pack them with `pack_pieces`."""
    return pack_pieces(
        split_into_pieces(docs, tokenizer_path, capacity, eos_token_id, with_ids),
        capacity,
    )


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each document, append `eos_token_id` and split it every `capacity` tokens.

    Returns `doc_id`, the 0-based `piece` index, its `start` in the document, its `length`,
    `ids_crc32` over little-endian 32-bit token ids and, if `with_ids` is set, the `ids`.

    A null, empty or blank text yields one piece containing only `eos_token_id`. Texts may have any
    length. Rows are split independently, even if their id is null or duplicated. Empty input
    produces no rows.
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one token, not {capacity}")
    tokenizer = SharedTokenizer.load(docs.sparkSession, tokenizer_path)

    def split_batch(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        ids, text_bounds = tokenizer.encoder().encode(texts)
        ids = np.insert(ids, text_bounds[1:], eos_token_id).astype("<i4", copy=False)
        token_counts = np.diff(text_bounds) + 1
        piece_counts = -(-token_counts // capacity)
        rows = np.repeat(np.arange(len(texts)), piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        lengths = np.minimum(token_counts[rows] - piece_indices * capacity, capacity)
        bounds = lengths_to_bounds(lengths)
        return {
            "doc_id": doc_ids.take(rows),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": lengths,
            "ids_crc32": [
                zlib.crc32(ids[start:end]) for start, end in pairwise(bounds.tolist())
            ],
            "ids": to_arrow_lists(ids, bounds),
        }

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return scan_texts(
        docs, split_batch, f"{schema}, ids array<int>" if with_ids else schema
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, both 0-based and contiguous.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `capacity`; any other length
    raises `ValueError`. The input is computed once and shuffled once. Frequent lengths are salted
    across tasks to avoid skew.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in pieces.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")

    distribute_library(spark)
    broadcast_layout = spark.sparkContext.broadcast(Seating.of(plan_packing(histogram)))

    @F.arrow_udf("sequence_id long, offset long")
    def lookup_slots(piece_indices: pa.Array) -> pa.Array:
        slots = broadcast_layout.value.seats(piece_indices.to_numpy())
        return pa.StructArray.from_arrays(slots, ["sequence_id", "offset"])

    slot_col = temp_column_name()
    packed = _number_by_length(pieces, histogram, slot_col).withColumn(
        slot_col, lookup_slots(slot_col)
    )
    return packed.select("*", f"{slot_col}.*").drop(slot_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per `sequence_id`, with its token `ids`, `doc_ids` and `offsets`."""
    grouped = packed.groupBy("sequence_id").agg(
        *alias_expressions(
            pieces="sort_array(collect_list(struct(offset, doc_id, ids)))"
        )
    )
    return grouped.select(
        "sequence_id",
        *alias_expressions(
            ids="flatten(pieces.ids)", doc_ids="pieces.doc_id", offsets="pieces.offset"
        ),
    )


def _number_by_length(
    pieces: DataFrame, histogram: np.ndarray, index_col: str
) -> DataFrame:
    """Add `index_col`, a global 0-based row index ordered by piece length."""

    def lookup_by_length(values: np.ndarray) -> Column:
        return array_literal(values.tolist(), "array<long>")[F.col("length")]

    num_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weights = histogram * (np.arange(len(histogram)) + _PIECE_WEIGHT)
    salt_counts = (
        weights // (weights.sum() // (_SALTS_PER_PARTITION * num_partitions) + 1) + 1
    )
    salt = F.pmod(F.xxhash64("doc_id", "piece"), lookup_by_length(salt_counts))
    bucket_col = temp_column_name()
    offset_col = temp_column_name()
    salted = pieces.withColumn(
        bucket_col,
        (lookup_by_length(lengths_to_bounds(salt_counts)) + salt).cast("int"),
    )

    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy(bucket_col)
    ) - F.col("count")
    offsets = salted.groupBy("length", bucket_col).count()
    offsets = offsets.select(
        bucket_col,
        (lookup_by_length(lengths_to_bounds(histogram)) + preceding_count).alias(
            offset_col
        ),
    )
    # Safe to broadcast: one bucket per length, plus at most `_SALTS_PER_PARTITION` per partition.
    joined = salted.join(F.broadcast(offsets), bucket_col).repartitionById(
        num_partitions, bucket_col
    )
    tiebreak_cols = [
        name for name in ("doc_id", "piece", "ids_crc32") if name in pieces.columns
    ]
    row_number = F.row_number().over(
        Window.partitionBy(bucket_col).orderBy(*tiebreak_cols)
    )
    return joined.withColumn(index_col, F.col(offset_col) + row_number - 1).drop(
        bucket_col, offset_col
    )
