"""Tests comparing approximate nearest neighbour search with exact brute-force search."""

import math

import numpy as np
import pytest

from eventquay.llm import neighbours
from eventquay.llm.forest import LEAF_SIZE, Forest
from eventquay.llm.jobs import nearest_neighbours
from eventquay.llm.neighbours import build_index, search_index
from tests.llm.corpus import read_table_rows, with_clashing_columns
from tests.support.builders import make_df
from tests.support.compare import collect_tuples


def embeddings(spark, rows):
    return with_clashing_columns(
        make_df(spark, rows, "vec_id long, embedding array<float>")
    )


def test_recall_on_sample_vectors(spark, data_root, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 2000)
    data_dir = str(data_root / "sf0.1")
    rows = sorted(read_table_rows(data_dir, "embeddings", "vec_id", "embedding"))
    ids, vectors = map(np.array, zip(*rows))
    results = np.reshape(
        collect_tuples(nearest_neighbours(spark, data_dir, query_every=20)), (-1, 10, 4)
    )
    assert results[:, 0, 0].tolist() == ids[ids % 20 == 0].tolist()

    hits = 0
    for query_ids, ranks, neighbour_ids, scores in results.transpose(0, 2, 1):
        distances = np.linalg.norm(vectors - vectors[ids == query_ids[0]], axis=1)
        assert ranks.tolist() == list(range(1, 11)) and (np.diff(scores) >= 0).all()
        assert scores == pytest.approx(
            distances[np.searchsorted(ids, neighbour_ids)], rel=1e-12
        )
        hits += np.isin(neighbour_ids, ids[np.argsort(distances)[1:11]]).sum()
    assert hits / (10 * len(results)) >= 0.95


def test_low_rank_vectors_reach_high_recall_with_few_candidates():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(10_050, 6)) @ rng.normal(size=(6, 64))
    forest = Forest.grow(
        np.arange(10_000), points[:10_000], trees=12, k=10, recall=0.98
    )
    assert forest.effort * LEAF_SIZE < 1500

    def compute_recall(query):
        exact_ids = np.argsort(np.linalg.norm(points[:10_000] - query, axis=1))[:10]
        return np.isin(forest.nearest(query, 10)[0], exact_ids).mean()

    assert np.mean([compute_recall(query) for query in points[10_000:]]) >= 0.93


def test_duplicate_vectors_break_ties_by_smallest_id(spark):
    random_vectors = np.random.default_rng(0).normal(size=(1500, 4)).tolist()
    rows = [
        (n, vector if n % 3 else [1, 1, 1, 1])
        for n, vector in enumerate(random_vectors)
    ]
    vectors = embeddings(spark, rows)
    results = search_index(build_index(vectors), vectors.filter("vec_id = 3"), k=3)
    assert collect_tuples(results) == [(3, 1, 0, 0), (3, 2, 6, 0), (3, 3, 9, 0)]


def test_invalid_vectors_are_ignored(spark):
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [1, -math.inf]]
    rows = [
        (1, [3, 0]),
        (2, [0, 4]),
        (2, [0, 4]),
        (3, [6, 4]),
        (4, [1, 2, 3]),
        (None, [3, 0]),
    ]
    vectors = embeddings(spark, [*rows, *enumerate(invalid_vectors, start=10)])
    index = build_index(vectors)
    assert collect_tuples(search_index(index, vectors)) == [
        (1, 1, 2, 5),
        (1, 2, 3, 5),
        (2, 1, 1, 5),
        (2, 2, 3, 6),
        (3, 1, 1, 5),
        (3, 2, 2, 6),
    ]
    assert collect_tuples(
        search_index(index, vectors.filter("vec_id = 4"), 1, False)
    ) == [(4, 1, 4, 0)]

    empty_df = embeddings(spark, [])
    assert search_index(index, empty_df).isEmpty()
    assert search_index(build_index(empty_df), vectors).isEmpty()
