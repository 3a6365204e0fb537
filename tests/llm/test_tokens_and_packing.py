"""Tests for token counting and sequence packing, using the tokenizer as the reference."""

import json
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventquay.llm import jobs, patterns, tokenizing
from eventquay.llm.packing import assemble_sequences, pack_documents, pack_pieces
from eventquay.llm.support.arrays import Words, to_arrow_lists
from eventquay.llm.token_counts import count_tokens, build_token_length_table
from eventquay.llm.tokenizing import (
    CachedEncoder,
    HashTable,
    SharedTokenizer,
    resolve_tokenizer_path,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, read_table_rows
from tests.support.builders import make_df
from tests.support.compare import collect_tuples

# Special tokens, contractions, combining marks, unusual whitespace and lowercasing edge cases.
EDGE_CASE_CHARS = [*"aJİΣßé'=<7😀 \n\v\x1c\x85\xa0\u2028\u0301\u030c\u0338\0"]
EDGE_CASE_CHARS += [
    "'ll",
    "<|endoftext|>",
    "<|END",
    "<|ENDOFTEXT|>",
    "'S",
    "The",
    *",.;?",
]


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path(jobs.TOKENIZER_FILENAME)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return CachedEncoder(Path(vocabulary).read_text(encoding="utf-8"))


def validate_and_count_sequences(packed_df, capacity):
    """Assert that pieces are contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity and set(sequence_lengths) == set(
        range(len(sequence_lengths))
    )
    return len(sequence_lengths)


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_CHARS)).map("".join) | st.text(), min_size=1
    )
)
def test_cached_encoder_matches_tokenizer(encoder, ids_of, texts):
    assert to_arrow_lists(*encoder.encode(pa.array(texts))).to_pylist() == list(
        map(ids_of, texts)
    )


def test_word_variants_normalize_to_same_pre_token(encoder):
    words = encoder.pre_tokens(pa.array(["Word word, Word.", "", "? I 3. word..."]))
    pre_tokens = words.strings(np.arange(len(words.starts)))
    assert to_arrow_lists(pa.array(pre_tokens), words.bounds).to_pylist() == [
        ["word", "word", ",", "word", "."],
        [],
        ["?", "I", "3.", "word..."],
    ]


@pytest.mark.parametrize(
    ("without", "added"),
    [
        (["normalizer"], []),
        (["pre_tokenizer"], []),
        ([], ["etc."]),
        ([], ["Stop"]),
        ([], ["stop"]),
    ],
)
def test_word_variants_are_preserved_when_tokenizer_distinguishes_them(
    vocabulary, without, added
):
    config = json.loads(Path(vocabulary).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_str(json.dumps(config | dict.fromkeys(without)))
    tokenizer.add_special_tokens(added)
    texts = ["Word", "word,", "etc.", "Stop", "stop"]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = CachedEncoder(tokenizer.to_str()).encode(pa.array(texts))
    assert to_arrow_lists(*encoded).to_pylist() == expected


def test_encoding_is_correct_after_full_cache_resets(vocabulary, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_WORDS", 64)
    text = random_text(0, 3000, "ab")
    ids, _ = CachedEncoder(Path(vocabulary).read_text(encoding="utf-8")).encode(
        pa.array([text])
    )
    assert ids.tolist() == ids_of(text)


def test_hash_table_resolves_collisions_with_wraparound():
    colliding_keys = np.uint64(2**64 - 1) - np.arange(0, 18, 2, dtype=np.uint64)
    table = HashTable(8, np.uint8)
    table.add(colliding_keys[:8], np.arange(8))
    values, missing = table.get(colliding_keys)
    assert (values[:8].tolist(), missing.tolist()) == (list(range(8)), [8])


def test_sample_corpus_token_counts_are_exact_without_shuffle(
    spark, sample_dir, ids_of, capsys
):
    counts_df = jobs.token_counts(spark, sample_dir)
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert collect_tuples(counts_df) == [
        (doc_id, len(text.encode()), n_tokens := len(ids_of(text)), n_tokens > 2048)
        for doc_id, text in sorted(
            read_table_rows(sample_dir, "documents", "doc_id", "text")
        )
    ]


def test_token_length_table_contains_only_frequent_words(spark, vocabulary):
    docs_df = documents(spark, enumerate(["Often often often. (twice (twice once"]))
    table = build_token_length_table(
        docs_df, SharedTokenizer.load(spark, vocabulary), entries=2
    )
    lengths, missing = table.get(Words.of(pa.array(["often (twice once"])).hashes())
    assert (lengths[:2].tolist(), missing.tolist()) == ([1, 2], [2])


def test_count_tokens_handles_edge_case_rows(spark, vocabulary, ids_of):
    rows = [*EDGE_CASE_ROWS, (9, "".join(EDGE_CASE_CHARS) * 3)]
    counts_df = count_tokens(documents(spark, rows), vocabulary)
    actual = collect_tuples(counts_df, "doc_id", "n_tokens", "ids")
    assert Counter(actual) == Counter(
        (doc_id, len(ids_of(text)), "mine") for doc_id, text in rows
    )


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        SharedTokenizer.load(spark, resolve_tokenizer_path("byte_bpe_50k.json"))


def test_least_squares_recovers_a_perfect_packing_that_best_fit_misses():
    histogram = np.zeros(101, dtype=np.int64)
    histogram[[44, 32, 24]] = 3 * 10**9
    exact_patterns = patterns.find_exact_patterns(histogram)
    assert exact_patterns.T.tolist() == [[44, 32, 24]]
    assert patterns.plan_packing(histogram) == [((44, 32, 24), 3 * 10**9)]
    assert (
        sum(count for _, count in patterns.best_fit_decreasing(histogram.tolist()))
        > 3.2 * 10**9
    )


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 3) | st.integers(0, 10**10), min_size=1, max_size=40))
def test_packing_plan_uses_each_piece_exactly_once(counts):
    planned_counts = Counter()
    for lengths, count in patterns.plan_packing(np.array([0, *counts])):
        assert sum(lengths) <= len(counts) and count > 0
        for length in lengths:
            planned_counts[length] += count
    assert [planned_counts[length] for length in range(1, len(counts) + 1)] == counts


def test_sample_corpus_packing_is_lossless_and_near_optimal(spark, sample_dir, ids_of):
    expected = []
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        ids = [*ids_of(text), 0]
        for piece_index, start in enumerate(range(0, len(ids), 2048)):
            piece = ids[start : start + 2048]
            checksum = zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))
            expected.append((doc_id, piece_index, start, len(piece), checksum))

    packed_df = jobs.packed_pieces(spark, sample_dir)
    assert collect_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    assert (
        validate_and_count_sequences(packed_df, 2048)
        <= sum(piece[3] for piece in expected) // 2048 + 2
    )


def test_edge_case_rows_round_trip_through_packing(spark, vocabulary, ids_of):
    rows = [*EDGE_CASE_ROWS, (9, "a " * 63), (10, "a " * 64)]
    packed_df = pack_documents(documents(spark, rows), vocabulary, capacity=64)
    validate_and_count_sequences(packed_df, 64)
    unpacked = Counter(
        (doc_id, tuple(ids[start:stop]))
        for _, ids, doc_ids, offsets in assemble_sequences(packed_df).collect()
        for doc_id, start, stop in zip(doc_ids, offsets, [*offsets[1:], None])
    )
    assert unpacked == Counter(
        (doc_id, tuple(ids[start : start + 64]))
        for doc_id, ids in ((doc_id, [*ids_of(text), 0]) for doc_id, text in rows)
        for start in range(0, len(ids), 64)
    )


def test_skewed_piece_length_is_distributed_across_partitions(spark):
    pieces_df = make_df(
        spark, [(n, 0, 5) for n in range(3000)], "doc_id long, piece int, length long"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        packed_df = pack_pieces(pieces_df, 15)
        offset_partition_counts = Counter(
            collect_tuples(packed_df.selectExpr("offset", "spark_partition_id()"))
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert validate_and_count_sequences(packed_df, 15) == 1000
    assert max(offset_partition_counts.values()) < 330
    with pytest.raises(ValueError, match="3000 pieces"):
        pack_pieces(pieces_df, 4)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert count_tokens(documents(spark, []), vocabulary).isEmpty()
    assert pack_documents(documents(spark, []), vocabulary).isEmpty()
