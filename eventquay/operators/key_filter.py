"""Key predicates that let rows skip the shuffle of a join or aggregation.

Each predicate is a size-bounded Bloom filter built from key hashes. It may give false positives but
never false negatives, and it returns the same value for all rows with the same key. It only decides
which rows are shuffled: as long as those go through the exact operation, the result is unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventquay.functions.expressions import alias_expressions

# Up to this many rows, a filter costs more than it saves, so the predicate is always true.
MAX_UNFILTERED_ROWS = 100_000

# 64-bit words, 16 MB in total. The false positive rate rises beyond roughly ten million keys.
MAX_WORDS = 2**21

_ROWS_PER_WORD = 4
_BITS_PER_KEY = 3
_WORDS_PER_BLOCK = 4096


def is_large(rows: DataFrame) -> bool:
    """Return whether `rows` is large enough to benefit from a Bloom filter."""
    return rows.count() > MAX_UNFILTERED_ROWS


def might_contain(key: str, rows: DataFrame) -> Column:
    """Return a predicate on column `key` that is false only for values absent from `rows`."""
    return _build_filter_condition(
        rows.select(F.xxhash64(key).alias("hash")), rows.count(), key
    )


def might_be_duplicate(key: str, first: DataFrame, *others: DataFrame) -> Column:
    """Return a predicate on column `key` that is false only for values with no duplicates.

    Duplicates are counted across all the DataFrames. Null is treated as a regular value.
    """
    keys = first.select(key)
    for df in others:
        keys = keys.union(df.select(key))
    counts = keys.groupBy(F.xxhash64(key).alias("hash")).count()
    return _build_filter_condition(counts.filter("count > 1"), keys.count(), key)


def _build_filter_condition(hashes: DataFrame, row_count: int, key: str) -> Column:
    """Build the filter as a subquery, not a join, so Catalyst applies it right after the scan."""
    if row_count <= MAX_UNFILTERED_ROWS:
        return F.lit(True)
    num_words = min(MAX_WORDS, row_count // _ROWS_PER_WORD + 1)

    def word_index(hash_sql: str) -> Column:
        return F.expr(
            f"int(shiftrightunsigned({hash_sql}, {6 * _BITS_PER_KEY}) % {num_words})"
        )

    def bit_mask(hash_sql: str) -> Column:
        offsets = (
            f"int(shiftright({hash_sql}, {6 * i}) & 63)" for i in range(_BITS_PER_KEY)
        )
        return F.expr(" | ".join(f"shiftleft(1L, {offset})" for offset in offsets))

    bitset = (
        hashes.select(word_index("hash").alias("word"), bit_mask("hash").alias("bits"))
        .union(hashes.sparkSession.range(num_words).selectExpr("int(id)", "0L"))
        .groupBy("word")
        .agg(*alias_expressions(bits="bit_or(bits)"))
        .groupBy(*alias_expressions(block=f"word DIV {_WORDS_PER_BLOCK}"))
        .agg(
            *alias_expressions(
                words="sort_array(collect_list(struct(word, bits))).bits"
            )
        )
        .selectExpr("flatten(sort_array(collect_list(struct(block, words))).words)")
    )
    hash_sql = f"xxhash64(`{key}`)"
    return F.get(bitset.scalar(), word_index(hash_sql)).bitwiseAND(
        bit_mask(hash_sql)
    ) == bit_mask(hash_sql)
