"""Test the JDBC event table against an embedded Derby database."""

import json
from datetime import UTC, datetime

import pytest
from py4j.protocol import Py4JJavaError

from eventquay.operators.screening import get_accepted_events
from eventquay.operators.upsert import with_arrival
from eventquay.schema import EVENT_COLUMN_TYPES
from eventquay.sources.datasets import WIRE_EVENTS
from eventquay.sources.jdbc import JdbcEventTable, create_in_memory_database
from tests.support.builders import at, make_df, sent
from tests.support.compare import collect_tuples


@pytest.fixture
def table(spark):
    return JdbcEventTable(spark, create_in_memory_database(spark)).create()


def upsert_rows(table, *rows):
    table.upsert(
        get_accepted_events(with_arrival(make_df(table.spark, rows, WIRE_EVENTS)))
    )


def table_names(table) -> set[str]:
    catalog = table.spark.read.jdbc(table.url, "sys.systables").filter(
        "tabletype = 'T'"
    )
    return {name.lower() for (name,) in collect_tuples(catalog, "tablename")}


def test_create_applies_schema_and_preserves_existing_rows(table):
    assert table.exists()
    assert {
        field.name: field.dataType for field in table.read().schema
    } == EVENT_COLUMN_TYPES
    upsert_rows(table, sent("a"))
    assert collect_tuples(table.create().read(), "event_id") == [("a",)]


def test_upsert_matches_keys_exactly_and_round_trips_values(table):
    keys = ["", " ", "a", "A", "a ", "a  ", "a |", "|", "😀" * 50, "😀" * 49 + " "]
    metadata = f'{{"device": "{"😀" * 20}", "trace": "{"x" * 70_000}"}}'
    rows = [
        sent(key, timestamp="1969-12-31T23:59:59.999999", metadata=metadata)
        for key in keys
    ]
    upsert_rows(table, *rows[:5])
    upsert_rows(table, *rows)

    timestamp = datetime(1969, 12, 31, 23, 59, 59, 999999, UTC)
    expected = [(key, timestamp, "😀" * 20, metadata) for key in sorted(keys)]
    assert (
        collect_tuples(table.read(), "event_id", "timestamp", "device", "metadata")
        == expected
    )


def test_upsert_keeps_latest_arrival_within_and_across_batches(table):
    upsert_rows(
        table, sent("a", 1, price="1"), sent("a", 2, price="2"), sent("b", 3, price="3")
    )
    upsert_rows(
        table, sent("a", price="0", file_name="e"), sent("b", landed_at=at(hours=2))
    )
    assert collect_tuples(table.read(), "event_id", "price") == [("a", 2), ("b", None)]


def test_upsert_breaks_ties_by_file_name_and_line_number_across_batches(table):
    upsert_rows(
        table, sent("a", 16, price="2"), sent("b", 1, price="2", file_name="f ")
    )
    upsert_rows(table, sent("a", 9, price="1"), sent("b", 99, price="1"))
    assert collect_tuples(table.read(), "event_id", "price") == [("a", 2), ("b", 2)]


def test_upsert_deduplicates_rows_staged_twice_by_task_retry(table, monkeypatch):
    load = table._load
    monkeypatch.setattr(table, "_load", lambda *args: (load(*args), load(*args)))
    upsert_rows(table, sent("a"), sent("b", 2))
    assert collect_tuples(table.read(), "event_id") == [("a",), ("b",)]


def test_database_error_rolls_back_entire_batch(table, monkeypatch):
    upsert_rows(table, sent("a", price="1"))
    statements = table._merge_statements
    monkeypatch.setattr(
        table, "_merge_statements", lambda *args: [*statements(*args), "NONSENSE"]
    )
    with pytest.raises(Py4JJavaError):
        upsert_rows(table, sent("a", price="2", file_name="g"), sent("b", 2))

    assert collect_tuples(table.read(), "event_id", "price") == [("a", 1)]
    assert table_names(table) == {"events", "events_arrivals"}


@pytest.mark.parametrize(
    ("url", "name"), [("jdbc:derby:x", "t; DROP"), ("jdbc:other:x", "t")]
)
def test_rejects_invalid_table_name_or_unsupported_url(spark, url, name):
    with pytest.raises(ValueError):
        JdbcEventTable(spark, url, name)
