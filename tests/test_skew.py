"""Tests that skew-aware operators split hot keys and match their standard equivalents."""

import statistics
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from eventquay.operators import skew
from eventquay.operators.cooccurrence import find_cooccurring_pairs
from eventquay.operators.ordered import (
    SlicedWindow,
    lead_struct,
    partition_aggregate,
    lag_struct,
    running_aggregate,
)
from eventquay.operators.ranking import exact_quantiles, value_counts
from eventquay.operators.skew import filter_by_keys, find_hot_keys, salted_join
from eventquay.operators.upsert import arrival_window
from eventquay.plans.table.merging import deduplicate
from eventquay.sources.datasets import WIRE_EVENTS
from tests.support.builders import START, make_df, sent
from tests.support.compare import assert_same_rows, collect_dicts, collect_tuples

pytestmark = pytest.mark.usefixtures("tiny_slices")


@pytest.fixture
def skewed(spark):
    """Return rows sharing one timestamp, about a third with a hot key and a third with a null key."""
    choice = Random(0).choice
    rows = [
        (choice(["hot", None, f"k{n % 200}"]), START, f"id{n}", choice([None, n % 17]))
        for n in range(3000)
    ]
    return make_df(spark, rows, "key string, time timestamp, id string, n int")


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_window_matches_native_window(skewed, keys):
    window = SlicedWindow(skewed, keys, ["time", "id"])
    sliced_df = window.add(
        skewed,
        before=lag_struct("n"),
        after=lead_struct("n"),
        total=running_aggregate("sum", "n"),
        rare=running_aggregate("max", "if(n = 3 AND endswith(id, '00'), id, NULL)"),
        least=partition_aggregate("min", "id"),
        size=partition_aggregate("sum", "1"),
    )
    partition_clause = "PARTITION BY key" if keys else ""
    expected_df = skewed.selectExpr(
        "*",
        f"lag(struct(n)) OVER ({partition_clause} ORDER BY id) AS before",
        f"lead(struct(n)) OVER ({partition_clause} ORDER BY id) AS after",
        f"sum(n) OVER ({partition_clause} ORDER BY id) AS total",
        f"max(if(n = 3 AND endswith(id, '00'), id, NULL)) OVER ({partition_clause} ORDER BY id) AS rare",
        f"min(id) OVER ({partition_clause}) AS least",
        f"count(*) OVER ({partition_clause}) AS size",
    )
    assert_same_rows(sliced_df.drop(window.slice_column), collect_dicts(expected_df))
    assert (
        max(Counter(collect_tuples(sliced_df, *keys, window.slice_column)).values())
        < 200
    )


def test_slice_boundaries_from_other_data_do_not_affect_results(skewed):
    subset_df = skewed.filter("endswith(id, '77')")
    window = SlicedWindow(skewed, ["key"], ["id"])
    sliced_df = window.add(subset_df, before=lag_struct("id")).drop(window.slice_column)
    expected_df = subset_df.selectExpr(
        "*", "lag(struct(id)) OVER (PARTITION BY key ORDER BY id) AS before"
    )
    assert_same_rows(sliced_df, collect_dicts(expected_df))


def test_windows_with_different_partition_keys_can_be_chained(skewed):
    by_key_df = SlicedWindow(skewed, ["key"], ["id"]).add(
        skewed, in_key=running_aggregate("sum", "1")
    )
    chained_df = SlicedWindow(skewed, [], ["id"]).add(
        by_key_df, place=running_aggregate("sum", "1")
    )
    assert [
        row_number for _, row_number in collect_tuples(chained_df, "id", "place")
    ] == list(range(1, 3001))


def test_exact_duplicates_are_removed_before_windowing(spark):
    distinct_rows = [sent(f"e{line_no % 50}", line_no) for line_no in range(1, 400)]
    feed_df = make_df(spark, distinct_rows + [sent("e0", 0)] * 200, WIRE_EVENTS)
    assert (
        arrival_window(feed_df).add(feed_df, turn=running_aggregate("sum", "1")).count()
        == 400
    )
    assert set(collect_tuples(deduplicate(feed_df), "deliveries")) == {(8,)}


def test_only_hot_keys_are_split(skewed):
    assert len(find_hot_keys(skewed, ["key"]).cuts) == 2
    assert not find_hot_keys(skewed, ["id"]).cuts
    assert not find_hot_keys(skewed.filter("false"), ["key"]).cuts


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = make_df(
        spark, [("hot", 1), ("hot", 2), ("k1", 3), (None, 4)], "key string, found int"
    )
    salted_df = salted_join(skewed, lookup_df, ["key"], ["id"], how)
    assert_same_rows(salted_df, collect_dicts(skewed.join(lookup_df, "key", how)))


@pytest.mark.parametrize("broadcast_limit", [1, 100])
def test_filter_by_keys_returns_same_rows_above_and_below_broadcast_limit(
    spark, skewed, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", broadcast_limit)
    filtered_df = filter_by_keys(
        skewed, make_df(spark, [("hot",), ("k1",)], "key string"), ["id"]
    )
    assert_same_rows(filtered_df, collect_dicts(skewed.filter("key IN ('hot', 'k1')")))


def test_exact_quantiles_interpolate(skewed):
    histogram_df = value_counts(
        skewed.filter("key = 'hot'"), ["key"], "n * bigint(substr(id, 3))"
    )
    (actual,) = collect_dicts(
        exact_quantiles(histogram_df, ["key"], {"low": 0, "mid": 0.5, "high": 0.95})
    )
    rows = collect_tuples(skewed.filter("key = 'hot' AND n IS NOT NULL"), "n", "id")
    values = [n * int(row_id[2:]) for n, row_id in rows]
    quantiles = statistics.quantiles(values, n=20, method="inclusive")
    assert (actual["low"], actual["mid"], actual["high"]) == pytest.approx(
        (0, quantiles[9], quantiles[18])
    )


def test_cooccurrence_counts_are_exact_with_large_baskets(spark):
    rng = Random(0)
    sizes = [120, 90, 90, 40, *rng.choices(range(1, 6), k=150)]
    baskets = [sorted(rng.sample(range(130), size)) for size in sizes]
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    pairs_df = find_cooccurring_pairs(
        make_df(spark, basket_items, "basket int, item int"), block_items=16
    )

    support = Counter(item for _, item in basket_items)
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    expected = [
        (a, b, n, support[a], support[b]) for (a, b), n in pair_counts.items() if n >= 2
    ]
    assert collect_tuples(pairs_df) == sorted(expected)
