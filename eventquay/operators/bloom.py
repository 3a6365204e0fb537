"""A split-block Bloom filter stored as a table, so it can scale beyond one machine's memory.

The filter consists of 256-bit blocks. Each key sets eight bits in a single block, so building the
filter is an aggregation by block and probing it is a join on the block index.
"""

import math

from pyspark.sql import DataFrame

from eventquay.functions.expressions import alias_expressions

# 16 bits per key gives a false positive rate of about 0.15%.
BITS_PER_KEY = 16

_WORD_COLUMNS = [f"word_{i}" for i in range(4)]


def build_bloom_filter(
    df: DataFrame, key_col: str, bits_per_key: int = BITS_PER_KEY
) -> DataFrame:
    """Build a Bloom filter over `key_col`, with one row per non-empty block."""
    num_blocks = max(
        1, math.ceil(df.count() * bits_per_key / (64 * len(_WORD_COLUMNS)))
    )
    word_exprs = {
        word_col: f"bit_or({_bits(key_col, i)})"
        for i, word_col in enumerate(_WORD_COLUMNS)
    }
    return df.groupBy(*alias_expressions(block=_block_index(key_col, num_blocks))).agg(
        *alias_expressions(**word_exprs, blocks=f"{num_blocks}L")
    )


def probe_bloom_filter(
    df: DataFrame, key_col: str, bloom_df: DataFrame, result_col: str
) -> DataFrame:
    """Add a boolean `result_col`: true if the row's key may be in the filter, false if absent."""
    metadata = bloom_df.select("blocks").first()
    probe_df = df.selectExpr(
        "*", f"{_block_index(key_col, metadata.blocks if metadata else 1)} AS block"
    )
    all_bits_set = " AND ".join(
        f"({_bits(key_col, i)} & ~{word_col}) = 0"
        for i, word_col in enumerate(_WORD_COLUMNS)
    )
    return probe_df.join(bloom_df, "block", "left").selectExpr(
        *df.columns, f"coalesce({all_bits_set}, false) AS {result_col}"
    )


def _block_index(key_col: str, num_blocks: int) -> str:
    return f"pmod(xxhash64({key_col}), {num_blocks}L)"


def _bits(key_col: str, word_index: int) -> str:
    """Return SQL for the key's two-bit mask in one word, using six second-hash bits per position."""
    bit_positions = (
        f"int((xxhash64('bits', {key_col}) >>> {12 * word_index + shift}) & 63)"
        for shift in (0, 6)
    )
    return (
        "("
        + " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        + ")"
    )
