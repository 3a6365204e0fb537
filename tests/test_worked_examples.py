"""Job tests on small synthetic inputs, with hand-computed results for ties, boundaries and nulls."""

from decimal import Decimal

import pytest

from eventquay.catalog import jobs
from eventquay.sources.datasets import (
    BATCH_FILES,
    BATCH_LOG,
    LANDING_LINES,
    LATER_BATCH_LOG,
    STORED_EVENTS,
    WIRE_EVENTS,
)
from tests.support.builders import START, add_file, at, sent, make_stored_event
from tests.support.compare import collect_tuples

DATASETS = {
    "events": STORED_EVENTS,
    "feed": WIRE_EVENTS,
    "lines": LANDING_LINES,
    "log": BATCH_LOG,
    "later_log": LATER_BATCH_LOG,
    "files": BATCH_FILES,
}

# Null overrides that make a stored event match a default wire event built by `sent`.
NULL_FIELDS = dict.fromkeys(
    "user_id product_id price quantity discount_applied product_category session_id".split()
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that appends input rows, runs a job and collects the given columns (default: all)."""

    def run_job(job_name, *columns, **rows_by_dataset):
        for dataset, rows in rows_by_dataset.items():
            add_file(tmp_path, DATASETS[dataset], rows)
        return collect_tuples(jobs()[job_name](spark, str(tmp_path)), *columns)

    return run_job


def day(offset):
    return at(days=offset).date()


def make_numbered_events(*overrides, **defaults):
    """Build one stored event per dict in `overrides`, with sequential event IDs."""
    return [
        make_stored_event(f"e{i:03}", **defaults | fields)
        for i, fields in enumerate(overrides)
    ]


def make_landing_lines(file_name, *texts, landed_at=START, first_line=1):
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "landed_at": landed_at,
            "line_text": text,
        }
        for line_no, text in enumerate(texts, first_line)
    ]


def test_column_limits(run):
    feed = [
        sent("😀" * 50, 1, metadata='{"location":12345678.9}', session_id=None),
        *[sent("b", 2, user_id="u" * 50 + " ", metadata='{"location": 123456789.1}')]
        * 2,
        sent(None, 3, metadata="", event_type="t" * 21),
        sent("d", 4, metadata="17"),
    ]
    assert run("enforce_column_limits", feed=feed) == [
        ("f", 2, "location", "b", 11, 10),
        ("f", 2, "user_id", "b", 51, 50),
        ("f", 3, "event_type", None, 21, 20),
        ("f", 3, "metadata", None, 0, None),
    ]
    deduplicated_rows = run("dedup_latest_arrival", "event_id", "location")
    assert deduplicated_rows == [("d", None), ("😀" * 50, "12345678.9")]


def test_readers_parse_records_consistently(run):
    a, b, c, d = (f'{{"event_id": "{key}"}}' for key in "abcd")
    valid = [a, f"\ufeff{b}", f" [{c}, {d}]"]
    empty = ["", " \t", "[]", "\ufeff "]
    malformed = [a[:-1], f"[{a}, 1]", f" \ufeff{a}", "null", "42"]
    lines = make_landing_lines("f", *valid, *empty, *malformed, *malformed[-1:])

    assert run("scan_malformed_json", "line_no", lines=lines) == [
        (n,) for n in range(8, 14)
    ]
    assert run("scan_declared_schema", "event_id") == [(None,)] * 6 + [
        (key,) for key in "abcd"
    ]
    assert run("schema_drift_report", "field_name", "record_count") == [("event_id", 4)]


def test_schema_drift(run):
    next_day = at(days=1)
    initial_records = [
        '{"price": 1, "metadata": {"device": null, "price": []}}',
        '{"price": "1"}',
    ]
    drifted_record = r'{"price": 2.5, "Price": true, "metadata": "{\"a\": 1}"}'
    lines = make_landing_lines("f", *initial_records) + make_landing_lines(
        "g", drifted_record, landed_at=next_day
    )
    assert run("schema_drift_report", lines=lines) == [
        ("event", "Price", "boolean", 1, next_day, next_day, False),
        ("event", "metadata", "object", 1, START, START, True),
        ("event", "metadata", "string", 1, next_day, next_day, True),
        ("event", "price", "number", 2, START, next_day, True),
        ("event", "price", "string", 1, START, START, True),
        ("metadata", "device", "null", 1, START, START, True),
        ("metadata", "price", "array", 1, START, START, False),
    ]


def test_reconciliation(run):
    events = [
        make_stored_event(key, **NULL_FIELDS | {"price": Decimal(10)})
        for key in ("same", "differs", "extra")
    ]
    feed = [
        sent("same", 1, price="5"),
        sent("same", 2, price="1e1", metadata="{}"),
        sent("differs", 3, user_id=""),
        sent("extra", 4, event_type="unknown"),
        sent("SAME", 5),
    ]
    assert run("reconcile_source_sink", events=events, feed=feed) == [
        ("SAME", "missing", None),
        ("differs", "changed", "user_id,price"),
        ("extra", "unexpected", None),
        ("same", "matched", None),
    ]


def test_latency(run):
    events = [
        make_stored_event(key, ingestion_timestamp=at(seconds=30)) for key in "abcd"
    ]
    landings = [("a", 0), ("a", 30), ("b", 20), ("b", 31), ("c", 10), ("d", 31)]
    feed = [
        sent(key, line_no, landed_at=at(seconds=offset_s), timestamp=None)
        for line_no, (key, offset_s) in enumerate(landings)
    ]
    assert run("ingestion_latency", events=events, feed=feed) == [
        (day(0), 3, 0, 10, 19, 20, 1)
    ]


def test_redelivered_files(run):
    lines = [
        *make_landing_lines("late", "x", "", landed_at=at(days=1), first_line=7),
        *make_landing_lines("tie b", "x", ""),
        *make_landing_lines("tie a", "x", ""),
        *make_landing_lines("reversed", "", "x"),
        *make_landing_lines("shorter", "x"),
        *make_landing_lines("spaced", "x ", ""),
    ]
    assert run("redelivered_files", lines=lines) == [
        ("late", "tie a", 2, at(days=1), START),
        ("tie b", "tie a", 2, START, START),
    ]


def test_daily_close(run):
    purchase = {"event_type": "purchase", "quantity": "2"}
    feed = [
        *[sent("repriced", 1, price="5", **purchase)] * 2,
        sent("repriced", 2, price="7", landed_at=at(days=1), **purchase),
        sent("moved", 3, landed_at=at(days=1, microseconds=-1), **purchase),
        sent("moved", 4, timestamp="2025-03-23", landed_at=at(days=2)),
    ]
    daily_rows = run("daily_close_restatement", feed=feed)
    assert daily_rows == [(day(-1), 0, 1, 0, 0), (day(0), 2, 1, 10, 14)]


def test_column_changes(run):
    prices = ["10.0", "11", None, None, "3"]
    feed = [sent("a", line_no, price=price) for line_no, price in enumerate(prices)]
    feed += [feed[1], sent("a", 8, event_type=None), sent("new", 9, price="1")]
    counts = run("update_column_changes", events=[make_stored_event("a")], feed=feed)
    assert len(counts) == 12
    assert {
        ("price", 1, 1, 1, 2),
        ("user_id", 0, 1, 0, 4),
        ("device", 0, 0, 0, 5),
    } < set(counts)


def test_files_to_replay(run):
    def make_attempt(batch_id, outcome, offset_s=0):
        return dict(
            run_id=1,
            batch_id=batch_id,
            started_at=at(seconds=offset_s),
            outcome=outcome,
        )

    log = [
        make_attempt(0, "failed"),
        make_attempt(1, "failed"),
        make_attempt(2, "failed"),
        make_attempt(3, "failed"),
    ]
    later_log = [
        make_attempt(1, "upserted"),
        make_attempt(2, "empty", 1),
        make_attempt(3, None, 1),
    ]
    file_reads = [(0, "f"), (0, "f"), (1, "f"), (9, "f"), (0, "gone")]
    file_reads += [(0, "loaded later"), (2, "loaded later"), (3, "crashed")]
    files = [
        {
            "run_id": 1,
            "batch_id": batch_id,
            "file_name": file_name,
            "landed_at": at(seconds=-batch_id),
        }
        for batch_id, file_name in file_reads
    ]
    feed = [sent("a", 1), sent("a", 1), sent("b", 2), sent("c", 3), sent(None, 4)]
    feed += [
        sent("b", 1, file_name="g"),
        sent("c", 2, file_name="g", timestamp="never"),
    ]
    assert run(
        "files_to_replay", log=log, later_log=later_log, files=files, feed=feed
    ) == [
        ("f", at(seconds=-9), 2, 4, 3, 2),
        ("gone", START, 1, 0, 0, 0),
    ]


def test_abandoned_carts(run):
    add_to_cart = {"event_type": "add_to_cart"}
    purchase = {"event_type": "purchase"}
    events = [
        *make_numbered_events(add_to_cart, purchase, product_id="bought at once"),
        make_stored_event(
            "1", product_id="added again", timestamp=at(seconds=-1), **purchase
        ),
        make_stored_event("2", product_id="added again", quantity=2, **add_to_cart),
        make_stored_event("3", product_id="added again", quantity=3, **add_to_cart),
        make_stored_event(
            "4",
            product_id="added again",
            timestamp=at(hours=168),
            session_id=None,
            **purchase,
        ),
        make_stored_event("5", product_id="too late", price=None, **add_to_cart),
        make_stored_event(
            "6",
            product_id="too late",
            timestamp=at(hours=168.1),
            session_id="t",
            **purchase,
        ),
    ]
    assert run("abandoned_carts", events=events) == [
        ("s", "added again", "u", START, 30, at(hours=168)),
        ("s", "too late", "u", START, None, None),
    ]


def test_campaign_attribution(run):
    def make_touchpoint(campaign, user_id, **offset):
        return dict(
            metadata=f'{{"campaign": {campaign}}}',
            user_id=user_id,
            timestamp=at(**offset),
        )

    purchase = {"event_type": "purchase"}
    events = make_numbered_events(
        make_touchpoint('"loses the tie"', "a", hours=-168),
        make_touchpoint('"spring"', "a", hours=-168),
        make_touchpoint("7", "a", hours=-1),
        purchase | {"user_id": "a", "quantity": 2},
        purchase | make_touchpoint('"spring"', "b") | {"price": None},
        make_touchpoint('"expired"', "c", hours=-168, microseconds=-1),
        purchase | {"user_id": "c"},
        purchase | make_touchpoint('"anonymous"', None),
    )
    assert run("campaign_attribution", events=events) == [
        (None, 2, 1, 20),
        ("spring", 2, 2, 20),
    ]


def test_rolling_users(run):
    visits = [("a", 0), ("a", 0), ("", 6), ("", 7), (None, 8), ("", 27), ("", 28)]
    events = make_numbered_events(
        *({"user_id": user_id, "timestamp": at(days=days)} for user_id, days in visits)
    )
    assert run("active_users_rolling", events=events) == [
        (day(0), 1, 1, 1, 1),
        (day(6), 1, 1, 2, 2),
        (day(7), 0, 1, 1, 2),
        (day(27), 0, 1, 1, 2),
        (day(28), 0, 1, 1, 1),
    ]


def test_weekly_retention(run):
    visits = [
        ("a", -0.001),
        ("a", 0),
        ("b", 0),
        ("b", 6.9),
        ("", 3),
        ("", 14),
        ("", 15),
        (None, 7),
    ]
    events = make_numbered_events(
        *({"user_id": user_id, "timestamp": at(days=days)} for user_id, days in visits)
    )
    assert run("weekly_retention", events=events) == [
        (day(-7), 0, 1, 1, 1),
        (day(-7), 1, 1, 1, 1),
        (day(0), 0, 2, 2, 1),
        (day(0), 2, 1, 2, 0.5),
    ]


def test_value_scores(run):
    events = make_numbered_events(
        {"user_id": "a", "quantity": -1},
        {"user_id": "b", "price": None},
        {"user_id": "c", "timestamp": at(days=1)},
        {"user_id": "c"},
        {"user_id": None},
        {"user_id": "d", "event_type": "view"},
        event_type="purchase",
    )
    assert run("user_value_scores", events=events) == [
        ("a", START, 1, -10, 1, 1, 1),
        ("b", START, 1, 0, 1, 1, 2),
        ("c", at(days=1), 2, 20, 4, 4, 4),
    ]


def test_traffic_anomalies(run):
    counts = {(days, hour): 3 for days in range(4) for hour in range(4)}
    counts |= {(4, 0): 10, (4, 1): 9, (4, 2): 1, (4, 4): 1}
    timestamps = [
        at(days=days, hours=hour)
        for (days, hour), n in counts.items()
        for _ in range(n)
    ]
    hourly_rows = run(
        "hourly_traffic_anomalies",
        events=make_numbered_events(*({"timestamp": ts} for ts in timestamps)),
    )
    assert len(hourly_rows) == 5 * 24
    assert hourly_rows[3 * 24] == (at(days=3), 3, 0, "unknown")
    assert [row[1:] for row in hourly_rows[4 * 24 : 4 * 24 + 5]] == [
        (10, 3, "spike"),
        (9, 3, "normal"),
        (1, 3, "normal"),
        (0, 3, "drop"),
        (1, 0, "unknown"),
    ]


def test_revenue_trend(run):
    sales = [(0, 1), (6, 2), (7, -4), (7, None), (15, None)]
    overrides = (
        {"timestamp": at(days=days), "quantity": quantity} for days, quantity in sales
    )
    events = make_numbered_events(
        *overrides, event_type="purchase", product_category=None
    )
    assert run("daily_revenue_trend", events=[*events, make_stored_event("view")]) == [
        (None, day(0), 1, 10, 10, 0, 10),
        (None, day(6), 1, 20, 30, 0, 30),
        (None, day(7), 2, -40, -20, 10, -10),
        (None, day(15), 1, 0, 0, 0, -10),
    ]


def test_discount_effect(run):
    line_items = [
        (Decimal(-1), 0),
        (Decimal(2), 3),
        (Decimal(3), None),
        (Decimal(9), 3),
        (None, 2),
    ]
    sales = (
        {"event_type": "purchase", "price": price, "quantity": quantity}
        for price, quantity in line_items
    )
    null_discount_click = {"discount_applied": None, "event_type": "click"}
    assert run(
        "discount_effect",
        events=make_numbered_events(*sales, {}, {}, null_discount_click),
    ) == [
        ("c", None, 0, 0, None, None, None),
        ("c", False, 2, 5, 2.5, 2, 2.5),
    ]
