"""Tests that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, timedelta

import pytest

from eventquay.operators.bloom import build_bloom_filter, probe_bloom_filter
from eventquay.plans.audience.traffic import approx_distinct_reach
from eventquay.plans.health.key_summaries import (
    SKEW_PRONE_COLUMNS,
    approx_heavy_hitters,
    approx_known_key_screen,
    find_heavy_hitters,
)
from eventquay.plans.health.timeliness import approx_freshness_quantiles
from eventquay.storage.commits import publish
from tests.support.compare import read_dataset_rows, collect_dicts, collect_tuples


def test_approx_reach_is_within_tolerance_at_every_grain(spark, data_dir):
    users_by_group = defaultdict(list)
    for event in read_dataset_rows(data_dir, "stored_events"):
        day = event["timestamp"].astimezone(UTC).date()
        category = event["product_category"]
        if event["user_id"] is not None:
            for group in (
                ("category_day", category, day),
                ("category_week", category, day - timedelta(days=day.weekday())),
                ("day", None, day),
                ("total", None, None),
            ):
                users_by_group[group].append(event["user_id"])

    result = collect_tuples(approx_distinct_reach(spark, data_dir))
    assert len(result) == len(users_by_group)
    for *group, event_count, estimate in result:
        assert event_count == len(users_by_group[*group])
        assert estimate == pytest.approx(
            len(set(users_by_group[*group])), rel=0.05, abs=2
        )


def test_freshness_quantiles_are_observed_ages_within_rank_error(spark, data_dir):
    ages_by_group = defaultdict(list)
    for event in read_dataset_rows(data_dir, "stored_events"):
        ingested_at = event["ingestion_timestamp"].astimezone(UTC)
        ages_by_group[ingested_at.date(), event["device"]].append(
            (ingested_at - event["timestamp"]).total_seconds()
        )

    result = collect_tuples(approx_freshness_quantiles(spark, data_dir))
    assert len(result) == len(ages_by_group)
    for day, device, n, *estimates in result:
        ages = sorted(ages_by_group[day, device])
        assert n == len(ages)
        for quantile, age in zip((0.5, 0.95, 0.99), estimates):
            min_rank = bisect_left(ages, age) + 1
            max_rank = bisect_right(ages, age)
            tolerance = 0.005 * n + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * n <= max_rank + tolerance


def test_finds_all_heavy_hitters(spark, data_dir):
    events = read_dataset_rows(data_dir, "stored_events")
    result = collect_dicts(approx_heavy_hitters(spark, data_dir))
    for column in SKEW_PRONE_COLUMNS:
        exact_counts = Counter(
            event[column] for event in events if event[column] is not None
        )
        n = exact_counts.total()
        heavy_hitters = {
            row["key_value"]: row for row in result if row["key_column"] == column
        }
        assert {
            value for value in exact_counts if exact_counts[value] >= 0.005 * n
        } <= heavy_hitters.keys()
        for value, row in heavy_hitters.items():
            assert exact_counts[value] >= 0.004 * n
            assert abs(row["approx_count"] - exact_counts[value]) <= 0.001 * n + 1
            assert row["column_rows"] == n


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE id % 200 WHEN 0 THEN 'heavy' WHEN 1 THEN if(id < 3e5, 'light', string(id))"
    df = spark.range(400_000, numPartitions=8).selectExpr(
        f"{key_expr} ELSE string(id) END AS key"
    )
    ((_, value, estimate, total),) = collect_tuples(find_heavy_hitters(df, ["key"]))
    assert (value, total) == ("heavy", 400_000)
    assert estimate == pytest.approx(2000, abs=200)


def test_known_key_screen_has_no_false_negatives(spark, data_dir):
    stored_ids = {
        event["event_id"] for event in read_dataset_rows(data_dir, "stored_events")
    }
    incoming_counts = Counter(
        row["event_id"] for row in read_dataset_rows(data_dir, "wire_events")
    )
    del incoming_counts[None]

    result = collect_tuples(approx_known_key_screen(spark, data_dir))
    assert [(key, row_count) for key, row_count, _ in result] == sorted(
        incoming_counts.items()
    )
    flagged_ids = {key for key, _, maybe_stored in result if maybe_stored}
    assert incoming_counts.keys() & stored_ids <= flagged_ids
    assert (
        len(flagged_ids - stored_ids)
        <= 0.01 * len(incoming_counts.keys() - stored_ids) + 10
    )


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    keys_df = spark.range(200_000).selectExpr("id", "md5(string(id)) AS key")
    bloom_filter = publish(
        build_bloom_filter(keys_df.filter("id < 1e5"), "key"), str(tmp_path)
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 3 * 100_000
    )

    flagged_df = probe_bloom_filter(keys_df, "key", bloom_filter, "maybe").filter(
        "maybe"
    )
    true_positives, false_positives = flagged_df.selectExpr(
        "count_if(id < 1e5)", "count_if(id >= 1e5)"
    ).first()
    assert true_positives == 100_000
    assert false_positives < 300
