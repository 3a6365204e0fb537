"""Test that models beat baselines on held-out data, avoid data leakage and score every row."""

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import islice, pairwise
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventquay.functions.utc import timestamp_literal
from eventquay.plans.models import recommendations
from eventquay.plans.models.demand import forecast_demand, product_demand_forecast
from eventquay.plans.models.propensity import purchase_propensity, score_sessions
from eventquay.plans.models.recommendations import product_recommendations, recommend
from eventquay.plans.models.segments import segment_users, user_segments
from eventquay.sources.datasets import STORED_EVENTS
from tests.support.builders import at, make_df, make_stored_event
from tests.support.compare import (
    assert_same_rows,
    read_dataset_rows,
    collect_dicts,
    run_sql,
    collect_tuples,
)
from tests.support.metering import measure_shuffle_writes

CUTOFF = datetime(2025, 4, 14, tzinfo=UTC)
COUNT_COLUMNS = ["view_count", "click_count", "cart_count", "purchases"]


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def with_altered_future_events(events, cutoff):
    """Turn every event after `cutoff` into a purchase of 100 units, leaving the rest unchanged."""
    is_future = F.col("timestamp") > timestamp_literal(cutoff)
    overrides = {"event_type": "purchase", "quantity": 100}
    return events.withColumns(
        {
            name: F.when(is_future, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )


def test_propensity_beats_base_rate(spark, large_dir):
    scored = pd.DataFrame(collect_dicts(purchase_propensity(spark, large_dir)))
    labels = scored.purchased
    positives = labels.sum()
    negatives = (~labels).sum()
    rank_sum = scored.probability.rank()[labels].sum()
    auc = (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)

    def log_loss(probability):
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    assert auc > 0.7
    assert log_loss(scored.probability) < 0.95 * log_loss(labels.mean())


def test_propensity_scores_every_session_without_leakage(spark, hostile_dir):
    scored = collect_dicts(purchase_propensity(spark, hostile_dir))
    assert all(0 < row["probability"] < 1 for row in scored)
    sessions_sql = f"""SELECT session_id, min("timestamp") AS started_at,
                          bool_or(event_type = 'purchase') AS purchased
                   FROM stored_events WHERE session_id IS NOT NULL
                   GROUP BY session_id HAVING started_at >= '{CUTOFF}'"""
    expected = run_sql(sessions_sql, hostile_dir)
    actual = [{name: row[name] for name in expected.column_names} for row in scored]
    assert_same_rows(actual, expected.to_pylist())

    median_start = sorted(row["started_at"] for row in scored)[len(scored) // 2]
    altered = with_altered_future_events(
        STORED_EVENTS.read(spark, hostile_dir), median_start
    )
    rescored = dict(
        collect_tuples(score_sessions(altered, CUTOFF), "session_id", "probability")
    )
    for row in scored:
        if row["started_at"] <= median_start:
            assert rescored[row["session_id"]] == pytest.approx(row["probability"])


def products_by_user(data_dir: str) -> tuple[dict, dict]:
    """Return the products each user interacted with before the cutoff, and at or after it."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for event in read_dataset_rows(data_dir, "stored_events"):
        if event["user_id"] is not None and event["product_id"] is not None:
            split = train if event["timestamp"] < CUTOFF else holdout
            split[event["user_id"]].add(event["product_id"])
    return train, holdout


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    seen, holdout = products_by_user(large_dir)
    popularity = Counter(product for products in seen.values() for product in products)
    ranked_products = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    baseline_hits = sum(
        not holdout[user].isdisjoint(
            islice((p for p in ranked_products if p not in products), 10)
        )
        for user, products in seen.items()
    )
    recommended = collect_tuples(
        product_recommendations(spark, large_dir), "user_id", "product_id"
    )
    hits = len({user for user, product in recommended if product in holdout[user]})
    assert hits > 1.5 * baseline_hits


def test_recommends_up_to_ten_unseen_products_per_user(spark, data_dir):
    seen, _ = products_by_user(data_dir)
    catalogue = set().union(*seen.values())
    recs_by_user = defaultdict(list)
    for user, *entry in collect_tuples(product_recommendations(spark, data_dir)):
        recs_by_user[user].append(entry)

    assert recs_by_user.keys() == {user for user in seen if seen[user] != catalogue}
    for user, entries in recs_by_user.items():
        ranks, products, scores = zip(*entries)
        candidates = catalogue - seen[user]
        assert ranks == tuple(range(1, min(10, len(candidates)) + 1))
        assert len(set(products) & candidates) == len(ranks)
        assert list(scores) == sorted(filter(math.isfinite, scores), reverse=True)


def test_weak_cooccurrence_outranks_popularity_fallback(spark):
    def make_session(user, session, *products):
        return [
            make_stored_event(
                f"{session} {step}",
                user_id=user,
                session_id=session,
                product_id=product,
            )
            for step, product in enumerate(products)
        ]

    # "hub" co-occurs equally with 100 products; user "regular" has seen all but the last three.
    events = [
        event
        for n in range(100)
        for event in make_session(f"u{n}", f"s{n}", "hub", f"c{n:02}")
    ]
    events += [
        event
        for n in range(200)
        for event in make_session(f"fan{n}", f"f{n}", "bestseller")
    ]
    events += make_session("regular", None, "hub", *(f"c{n:02}" for n in range(97)))
    recs = recommend(make_df(spark, events, STORED_EVENTS), k=4).where(
        "user_id = 'regular'"
    )
    assert collect_tuples(recs, "product_rank", "product_id", "score") == [
        *((rank, f"c{96 + rank}", pytest.approx(1 / 105)) for rank in (1, 2, 3)),
        (4, "bestseller", 0),
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_recommendations_are_exact_without_shuffling_every_candidate(
    spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "MAX_GATHERED_PAGES", 55, raising=False)
    rng = Random(1)
    catalogue = [f"p{n:02}" for n in range(60)]
    lengths = [1, 52, 55, 58, *[20] * 200]
    histories = {
        f"u{n}": rng.sample(catalogue, length) for n, length in enumerate(lengths)
    }
    events = [
        make_stored_event(
            f"{user} {step:02}", user_id=user, session_id=user, product_id=product
        )
        for user, products in histories.items()
        for step, product in enumerate(products)
    ]
    popularity = Counter(event["product_id"] for event in events)
    transitions = defaultdict(Counter)
    for products in histories.values():
        for source, target in (*pairwise(products), *pairwise(reversed(products))):
            transitions[source][target] += 1
    expected = []
    for user, seen in histories.items():
        unseen = set(catalogue) - set(seen)
        scores = {
            item: max(transitions[p][item] / (transitions[p].total() + 5) for p in seen)
            for item in unseen
        }
        top_k = sorted(
            (-score, -popularity[item], item) for item, score in scores.items()
        )[:10]
        expected += [
            (user, rank, item, scores[item]) for rank, (*_, item) in enumerate(top_k, 1)
        ]

    actual, events = [], make_df(spark, events, STORED_EVENTS)
    stages = measure_shuffle_writes(
        spark, lambda: actual.extend(collect_tuples(recommend(events)))
    )
    assert sorted(actual) == sorted(expected)
    assert max(stage["rows"] for stage in stages) < 3 * sum(lengths)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_lower_inertia_than_activity_quintiles(spark, data_root, scale):
    users = pd.DataFrame(collect_dicts(user_segments(spark, str(data_root / scale))))
    users = users.assign(total=users[COUNT_COLUMNS].sum(axis=1)).sort_values(
        ["total", "user_id"]
    )
    features = np.log1p(users[COUNT_COLUMNS].to_numpy())
    segments = users.segment.to_numpy()
    assert set(segments) == set(range(5))

    def squared_distances(labels):
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    user_indices = np.arange(len(users))
    quintiles = 5 * user_indices // len(users)
    assert (squared_distances(segments).argmin(axis=1) == segments).mean() >= 0.98
    inertia = squared_distances(segments)[user_indices, segments].sum()
    assert inertia < squared_distances(quintiles)[user_indices, quintiles].sum()


def test_every_user_is_counted_and_segmented(spark, hostile_dir):
    counts = ", ".join(
        f"count(*) FILTER (event_type = '{event_type}') AS {name}"
        for event_type, name in zip(
            ["view", "click", "add_to_cart", "purchase"], COUNT_COLUMNS
        )
    )
    sql = f"SELECT user_id, {counts} FROM stored_events WHERE user_id IS NOT NULL GROUP BY user_id"
    users = user_segments(spark, hostile_dir).where("segment BETWEEN 0 AND 4")
    assert_same_rows(users.drop("segment"), run_sql(sql, hostile_dir).to_pylist())


def test_forecast_beats_previous_week_and_constant_baselines(spark, large_dir):
    result = pd.DataFrame(collect_dicts(product_demand_forecast(spark, large_dir)))
    actual = np.log1p(result.actual_units)
    squared_error = ((np.log1p(result.forecast_units) - actual) ** 2).sum()
    assert squared_error < 0.8 * ((np.log1p(result.previous_units) - actual) ** 2).sum()
    assert squared_error < 0.9 * ((actual.mean() - actual) ** 2).sum()


def test_forecast_covers_every_known_product_without_leakage(spark, hostile_dir):
    def weekly_units_sql(first_day: int) -> str:
        week = f"'{at(days=first_day)}' AND '{at(days=first_day + 7, microseconds=-1)}'"
        return f"""coalesce(sum(quantity) FILTER (event_type = 'purchase' AND quantity > 0
                                                  AND "timestamp" BETWEEN {week}), 0)::BIGINT"""

    sql = f"""SELECT product_id, {weekly_units_sql(14)} AS previous_units, {weekly_units_sql(21)} AS actual_units
              FROM stored_events WHERE product_id IS NOT NULL
              GROUP BY product_id HAVING min("timestamp") < '{CUTOFF}'"""
    events = STORED_EVENTS.read(spark, hostile_dir)
    forecast = forecast_demand(events, CUTOFF).where(
        "forecast_units BETWEEN 0 AND 1e300"
    )
    assert_same_rows(
        forecast.drop("forecast_units"), run_sql(sql, hostile_dir).to_pylist()
    )

    altered = forecast_demand(
        with_altered_future_events(events, at(days=21, microseconds=-1)), CUTOFF
    )
    assert_same_rows(
        altered.drop("actual_units"), collect_dicts(forecast.drop("actual_units"))
    )


def test_forecast_uses_long_term_sales_history(spark, sample_dir):
    old_purchase = {"event_type": "purchase", "timestamp": at(weeks=-7)}
    purchases = [
        make_stored_event(key, product_id=key, quantity=n, **old_purchase)
        for key, n in (("a", 1), ("b", 9))
    ]
    events = STORED_EVENTS.read(spark, sample_dir).union(
        make_df(spark, purchases, STORED_EVENTS)
    )
    forecasts = dict(
        collect_tuples(forecast_demand(events, CUTOFF), "product_id", "forecast_units")
    )
    assert forecasts["a"] != pytest.approx(forecasts["b"])


def test_models_handle_single_event(spark):
    events = make_df(spark, [make_stored_event("only")], STORED_EVENTS)
    assert collect_tuples(score_sessions(events, at()), "probability") == [
        (pytest.approx(0.25),)
    ]
    assert collect_tuples(forecast_demand(events, at(days=1)), "forecast_units") == [
        (0.0,)
    ]
    assert collect_tuples(segment_users(events), "segment") == [(0,)]
