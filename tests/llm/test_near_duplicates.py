"""Tests comparing near-duplicate groups with brute-force pairwise Jaccard similarity."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from eventquay.llm import jobs, near_duplicates
from eventquay.llm.minhash import UNIVERSE_BITS, CirculantMinHash, build_shingle_sets
from eventquay.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from eventquay.llm.support import joins
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    read_table_rows,
    words,
)
from tests.support.compare import collect_tuples


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width, 0) + 1)
        if tokens
    }


def brute_force(rows, width, threshold_pct):
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in sets}
    for a, b in combinations(
        sorted(filter(sets.get, sets), key=lambda x: len(sets[x])), 2
    ):
        if (
            100 * len(sets[a]) >= threshold_pct * len(sets[b])
            and groups[a] is not groups[b]
        ):
            overlap = len(sets[a] & sets[b])
            if 100 * overlap >= threshold_pct * (len(sets[a]) + len(sets[b]) - overlap):
                merged = groups[a] | groups[b]
                groups.update(dict.fromkeys(merged, merged))
    return sorted((x, len(sets[x]), min(groups[x]), x == min(groups[x])) for x in sets)


def apply_random_edits(rng, tokens, n_edits):
    edited = list(tokens)
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = rng.choice(["one", "two", "three"])
    return edited


def test_signatures_are_minima_under_a_shifted_permutation():
    minhash = CirculantMinHash(bands=5, rows=4)
    hashes, bounds = build_shingle_sets(pa.array([random_text(0, 1500)]), 3)
    first, second = minhash.permutations()
    assert np.array_equal(np.sort(first), np.sort(second)) and not np.array_equal(
        first, second
    )
    permuted = first[hashes >> (64 - UNIVERSE_BITS)]
    expected = [np.roll(second, -shift)[permuted].min() for shift in range(20)]
    assert minhash.signatures(hashes, bounds).tolist() == [expected]


def test_signature_match_rate_estimates_jaccard_similarity():
    tokens = words(Random(0), 600)
    shingle_sets = build_shingle_sets(
        pa.array([" ".join(tokens[:450]), " ".join(tokens[150:])]), 3
    )
    signature_a, signature_b = CirculantMinHash(bands=250, rows=8).signatures(
        *shingle_sets
    )
    assert (signature_a == signature_b).mean() == pytest.approx(0.5, abs=0.04)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = brute_force(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 3, 85
    )
    assert sum(not kept for *_, kept in expected) > 50
    assert collect_tuples(jobs.near_duplicates(spark, sample_dir)) == expected


def test_large_clusters_chains_and_boilerplate_match_brute_force(
    spark, tiny_slices, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 10_000)
    monkeypatch.setattr(near_duplicates, "FINAL_EDGES", 100)
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 0)
    rng = Random(1)
    base = words(rng, 100)
    boilerplate = words(rng, 80)
    chain_tokens = words(rng, 400)
    texts = [
        apply_random_edits(rng, base, rng.choice([1, 2, 2, 3, 4])) for _ in range(400)
    ]
    texts += [boilerplate + words(rng, rng.randint(4, 25)) for _ in range(150)]
    texts += [chain_tokens[start : start + 100] for start in range(0, 300, 6)]
    rng.shuffle(texts)
    rows = list(enumerate(map(" ".join, texts)))
    groups = find_near_duplicate_groups(documents(spark, rows), 3, 0.85)
    assert collect_tuples(groups) == brute_force(rows, 3, 85)


def test_handles_edge_case_rows_short_texts_and_threshold_boundary(spark):
    tokens = words(Random(2), 25)
    rows = [
        *EDGE_CASE_ROWS,
        (10, "Two  WORDS"),
        (11, "two\nwords "),
        (12, "two wÖrds"),
        (13, "two wörds"),
        # A Jaccard similarity of 16/20 is exactly at the threshold; 12/16 is below it.
        (20, " ".join(tokens[:24])),
        (21, " ".join(tokens[:20])),
        (22, " ".join(tokens[:16])),
    ]
    assert collect_tuples(find_near_duplicate_groups(documents(spark, rows))) == [
        (None, 26, None, True),
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 119_996, 4, True),
        (5, 1, 5, True),
        (6, 26, 6, True),
        (7, 26, 6, False),
        (8, 26, 8, True),
        (8, 26, 8, True),
        (10, 1, 10, True),
        (11, 1, 10, False),
        (12, 1, 12, True),
        (13, 1, 13, True),
        (20, 20, 20, True),
        (21, 16, 20, False),
        (22, 12, 22, True),
    ]


def test_repeated_near_duplicate_rows_get_identical_results(spark):
    text = random_text(3, 100)
    groups = find_near_duplicate_groups(
        documents(spark, [(1, text)] * 2 + [(2, f"{text} more")] * 3)
    )
    assert collect_tuples(groups) == [(1, 96, 1, True)] * 2 + [(2, 97, 1, False)] * 3


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.isEmpty() and Counter(deduplicated.columns) == Counter(
        docs.columns
    )
