"""Exact token counts using a two-tier lookup, without shuffling texts or pre-tokens.

The first tier is a broadcast hash table of token counts for frequent pre-tokens. Misses fall back
to a per-worker cache, and only misses in both tiers reach the tokenizer.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventquay.llm.support.arrays import SHORT_WORD_BYTES, Words, segment_sums
from eventquay.llm.support.tasks import Columns, annotate_documents, scan_texts
from eventquay.llm.tokenizing import HashTable, SharedTokenizer

# Cap on the average number of pre-tokens a sampled document contributes to the broadcast table.
_WORDS_PER_SAMPLE = 256


def count_tokens(
    docs: DataFrame, tokenizer_path: str, length_table: HashTable | None = None
) -> DataFrame:
    """Add `n_tokens` to `docs`: the token count of the full text, without added special tokens.

    `length_table` must come from `build_token_length_table` with the same tokenizer, and is built
    from `docs` by default. It affects performance only, not the result.

    Null, empty and blank texts have 0 tokens. There is no limit on text length. Each row is counted
    independently, regardless of its id. Empty input returns no rows.
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer.load(spark, tokenizer_path)
    broadcast_table = spark.sparkContext.broadcast(
        length_table or build_token_length_table(docs, tokenizer)
    )

    def count_batch_tokens(texts: pa.Array) -> Columns:
        words = tokenizer.encoder().pre_tokens(texts)
        hashes = words.hashes()
        cached_lengths, misses = broadcast_table.value.get(hashes)
        lengths = cached_lengths.astype(np.int64)
        lengths[misses] = tokenizer.encoder().lengths(words, hashes, misses)
        return {"n_tokens": segment_sums(lengths, words.bounds)}

    return annotate_documents(docs, count_batch_tokens, "n_tokens long")


def build_token_length_table(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    entries: int = 1 << 17,
    sample_size: int = 5000,
) -> HashTable:
    """Build a table of token counts for up to `entries` frequent pre-tokens (about 18 bytes each).

    Frequencies are estimated from roughly `sample_size` random documents. Each task counts locally
    and emits its most frequent short pre-tokens, so the data collected to the driver doesn't grow
    with the corpus.
    """

    def count_frequent_words(_: pa.Array, texts: pa.Array) -> Columns:
        words = tokenizer.encoder().pre_tokens(texts)
        short_indices = np.flatnonzero(words.lengths <= SHORT_WORD_BYTES)
        _, first_indices, counts = np.unique(
            words.hashes()[short_indices], return_index=True, return_counts=True
        )
        top_indices = np.argsort(-counts)[: _WORDS_PER_SAMPLE * len(texts)]
        return {
            "word": words.strings(short_indices[first_indices[top_indices]]),
            "seen": counts[top_indices],
        }

    sample_df = docs.sample(min(1.0, sample_size / max(docs.count(), 1)), seed=0)
    partial_counts = scan_texts(
        sample_df, count_frequent_words, "word string, seen long"
    ).toArrow()
    totals = partial_counts.group_by("word", use_threads=False).aggregate(
        [("seen", "sum")]
    )
    frequencies = totals["seen_sum"].to_numpy()
    top_words = totals["word"].take(
        np.argsort(-frequencies)[: min(entries, np.count_nonzero(frequencies > 1))]
    )

    _, lengths = tokenizer.encoder().encode_strings(top_words.to_pylist())
    table = HashTable(len(top_words), np.min_scalar_type(lengths.max(initial=0)))
    table.add(Words.of(top_words.combine_chunks()).hashes(), lengths)
    return table
