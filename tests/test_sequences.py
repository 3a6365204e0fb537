"""Tests for time-ordered operators and reports, using hand-computed expected results."""

from datetime import timedelta

import pytest

from eventquay.operators.asof import asof_join
from eventquay.operators.ordered import SlicedWindow
from eventquay.operators.periods import build_value_periods
from eventquay.plans.audience.sessions import detect_bursts, build_funnel
from eventquay.plans.audience.users import sessionize_events
from eventquay.plans.health.timeliness import profile_lateness
from eventquay.sources.datasets import STORED_EVENTS, WIRE_EVENTS
from tests.support.builders import at, make_df, sent, make_stored_event
from tests.support.compare import collect_tuples


@pytest.mark.parametrize(
    ("direction", "expected"),
    [
        (
            "backward",
            {"early": None, "tied": "c2", "edge": "c2", "late": None, "keyless": None},
        ),
        (
            "forward",
            {"early": "c1", "tied": "c1", "edge": None, "late": None, "keyless": None},
        ),
    ],
)
def test_asof_join_tolerance_bounds_are_inclusive(spark, direction, expected):
    def make_join_input(*rows):
        timestamped_rows = [
            (key, at(seconds=offset_s), event_id) for key, offset_s, event_id in rows
        ]
        return make_df(
            spark, timestamped_rows, "key string, timestamp timestamp, event_id string"
        )

    left_df = make_join_input(
        ("k", 0, "early"),
        ("k", 10, "tied"),
        ("k", 20, "edge"),
        ("k", 20.000001, "late"),
        (None, 10, "keyless"),
    )
    right_df = make_join_input(
        ("k", 10, "c1"), ("k", 10, "c2"), (None, 10, "c3"), ("other", 20, "c4")
    )
    joined_df = asof_join(
        left_df, right_df, ["key"], direction=direction, within=timedelta(0, 10)
    )
    matches_df = joined_df.selectExpr("event_id", "match.event_id AS matched")
    assert dict(collect_tuples(matches_df)) == expected


def test_recurring_value_starts_new_period(spark):
    df = make_df(
        spark, enumerate([None, None, 5, None, 7, 7, 7]), "time int, value int"
    )
    periods_df = build_value_periods(
        df, SlicedWindow(df, [], ["time"]), ["value"], "time"
    )
    assert collect_tuples(
        periods_df, "period_no", "value", "valid_from", "valid_to", "row_count"
    ) == [
        (1, None, 0, 2, 2),
        (2, 5, 2, 3, 1),
        (3, None, 3, 4, 1),
        (4, 7, 4, None, 3),
    ]


def events_at(spark, *offsets_s):
    rows = [
        make_stored_event(f"e{i}", timestamp=at(seconds=offset_s))
        for i, offset_s in enumerate(offsets_s)
    ]
    return make_df(spark, rows, STORED_EVENTS)


def test_visit_ends_after_exactly_thirty_minutes_of_inactivity(spark):
    visits_df = sessionize_events(
        events_at(spark, 0, 1799.999999, 3599.999999, 3599.999999)
    )
    assert collect_tuples(visits_df, "visit_no", "event_count") == [(1, 2), (2, 2)]


def test_burst_window_end_is_exclusive(spark):
    events_df = events_at(spark, 0, 30, 60, 60, 89.999999, 200, 200, 201, 202)
    peak = collect_tuples(
        detect_bursts(events_df, threshold=4), "peak_events", "peak_start"
    )
    assert peak == [(4, at(seconds=30))]
    assert detect_bursts(events_df, threshold=5).isEmpty()


def test_funnel_counts_tied_steps_but_not_out_of_order_steps(spark):
    steps = ("view", "click", "add_to_cart", "purchase")
    sessions = {
        "tied": (0, 0, 0, 0),
        "cart first": (1, 2, 0, 3),
        "paid first": (0, 1, 3, 2),
    }
    events = [
        make_stored_event(
            name + step,
            session_id=name,
            device=name,
            event_type=step,
            timestamp=at(hours=hour),
        )
        for name, hours in sessions.items()
        for step, hour in zip(steps, hours)
    ]
    funnel_df = build_funnel(make_df(spark, events, STORED_EVENTS))
    assert collect_tuples(funnel_df, "device", "clicked", "carted", "purchased") == [
        ("cart first", 1, 0, 0),
        ("paid first", 1, 1, 0),
        ("tied", 1, 1, 1),
    ]


def test_future_timestamps_and_same_landing_rows_do_not_cause_lateness(spark):
    landings = [(10, 10), (10, 0), (10, 99), (11, 9), (11, 8)]
    feed = [
        sent(
            "e",
            line_no,
            landed_at=at(minutes=landed_minute),
            timestamp=at(minutes=event_minute).isoformat(),
        )
        for line_no, (landed_minute, event_minute) in enumerate(landings)
    ]
    profile_df = profile_lateness(
        make_df(spark, feed, WIRE_EVENTS), limits_s=[0, 60, 120]
    )
    assert collect_tuples(profile_df, "limit_s", "late_rows") == [
        (0, 2),
        (60, 1),
        (120, 0),
    ]
