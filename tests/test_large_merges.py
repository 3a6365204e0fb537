"""Test that large merges shuffle by key only for duplicate keys. All events are synthetic."""

from random import Random

import pytest

from eventquay.operators import key_filter
from eventquay.operators.upsert import get_accepted_deliveries
from eventquay.plans.table.merging import upsert_and_compact, merge_feed
from eventquay.sources.datasets import STORED_EVENTS, WIRE_EVENTS
from eventquay.sources.event_table import EventTable
from tests.support.builders import START, add_file, at, make_df, sent, make_stored_event
from tests.support.compare import collect_tuples
from tests.support.metering import measure_shuffle_bytes

ROWS, WIDTH = 300, 4000
SINGLE_SHUFFLE_MAX_BYTES = 2 * ROWS * WIDTH


@pytest.fixture(autouse=True)
def as_if_large(no_broadcasts, monkeypatch):
    monkeypatch.setattr(key_filter, "MAX_UNFILTERED_ROWS", 0)


def incompressible_metadata(seed: str) -> str:
    """Return random JSON metadata that resists shuffle compression."""
    return f'{{"trace": "{Random(seed).randbytes(WIDTH // 2).hex()}"}}'


@pytest.fixture
def table(spark, tmp_path):
    events = [
        make_stored_event(f"old{n}", metadata=incompressible_metadata(f"old{n}"))
        for n in range(ROWS)
    ]
    add_file(tmp_path, STORED_EVENTS, events)
    return EventTable(spark, str(tmp_path / "events")).create(
        STORED_EVENTS.path(str(tmp_path))
    )


@pytest.fixture
def feed(spark, tmp_path):
    inserts = [
        sent(f"new{n}", n, metadata=incompressible_metadata(f"new{n}"), quantity="2")
        for n in range(ROWS)
    ]
    updates = [
        sent("new0", ROWS, quantity="3"),
        sent("old0", ROWS + 1, quantity="4"),
        sent("old1", ROWS + 2, quantity="5", timestamp=at(days=1).isoformat()),
        sent("old2", ROWS + 3, quantity="6", event_type="unknown"),
        sent("refused", ROWS + 4, timestamp="never"),
    ]
    add_file(tmp_path, WIRE_EVENTS, inserts + updates)
    return WIRE_EVENTS.read(spark, str(tmp_path))


def assert_merged(events):
    quantities = {f"old{n}": 1 for n in range(ROWS)} | {
        f"new{n}": 2 for n in range(ROWS)
    }
    quantities |= {"new0": 3, "old0": 4, "old1": 5}
    assert sorted(collect_tuples(events, "event_id", "quantity")) == sorted(
        quantities.items()
    )


@pytest.mark.parametrize(("words", "most_passed"), [(1, 2100), (2**21, 1100)])
def test_key_filter_has_no_false_negatives_even_if_saturated(
    spark, monkeypatch, words, most_passed
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", words)
    monkeypatch.setattr(key_filter, "_WORDS_PER_BLOCK", 16)
    duplicates = [None, "", *map(str, range(498))]
    df = make_df(
        spark,
        zip([*duplicates, *duplicates, *(f"once{n}" for n in range(1100))]),
        "id string",
    )
    is_candidate = key_filter.might_be_duplicate("id", df)
    candidates = [row.id for row in df.filter(is_candidate).collect()]
    assert set(candidates) >= set(duplicates) and len(candidates) <= most_passed
    assert df.filter(~is_candidate).count() == 2100 - len(candidates)


def test_upsert_and_compact_shuffles_most_rows_only_by_date(spark, table, feed):
    stats = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: stats.extend(collect_tuples(upsert_and_compact(table, feed)))
    )
    assert stats == [
        (START.date(), ROWS, ROWS, 1, 0, 1, 2 * ROWS - 1),
        (at(days=1).date(), 0, 0, 0, 1, 0, 1),
    ]
    assert_merged(table.read())
    deliveries = dict(collect_tuples(table.with_deliveries(), "event_id", "deliveries"))
    assert [deliveries[key] for key in ("new0", "new1", "old0", "old2")] == [
        2,
        1,
        1,
        None,
    ]
    assert shuffle_bytes < 1.3 * SINGLE_SHUFFLE_MAX_BYTES


@pytest.mark.parametrize("batches", [1, 2])
def test_read_after_large_upserts_avoids_shuffling_most_rows(
    spark, table, feed, batches
):
    for batch in range(batches):
        table.upsert(
            get_accepted_deliveries(
                feed.filter(f"line_no DIV {ROWS} % {batches} = {batch}")
            )
        )
    assert_merged(table.read())
    assert (
        measure_shuffle_bytes(spark, lambda: table.read().toArrow())
        < 0.2 * SINGLE_SHUFFLE_MAX_BYTES
    )


def test_merge_feed_shuffles_most_rows_only_by_date(spark, table, feed):
    merged = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: merged.append(merge_feed(table, feed))
    )
    actions = {f"old{n}": "updated" if n < 2 else "kept" for n in range(ROWS)}
    actions |= {f"new{n}": "inserted" for n in range(ROWS)}
    assert sorted(collect_tuples(merged[0], "event_id", "merge_action")) == sorted(
        actions.items()
    )
    assert_merged(table.read())
    assert shuffle_bytes < 1.3 * SINGLE_SHUFFLE_MAX_BYTES
