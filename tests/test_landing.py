"""Test reading and writing landing files."""

import json
from decimal import Decimal

import pytest

from eventquay.plans.intake.scanning import scan_declared_schema
from eventquay.sources.datasets import STORED_EVENTS
from eventquay.sources.landing import read_events, write_events
from tests.support import brute_force
from tests.support.builders import START, at, make_df, land, line, make_stored_event
from tests.support.compare import (
    assert_same_rows,
    read_dataset_rows,
    collect_dicts,
    collect_tuples,
)


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("job", [scan_declared_schema])
def test_scan_matches_brute_force(spark, data_dir, job):
    expected = brute_force.records(read_dataset_rows(data_dir, "landing_lines"))
    actual = collect_dicts(job(spark, data_dir))
    assert_same_rows(
        brute_force.normalize_metadata(actual), brute_force.normalize_metadata(expected)
    )


def test_read_preserves_raw_values_and_nulls_fields_of_malformed_lines(spark, tmp_path):
    # The second line is intentionally truncated.
    truncated = '{"event_id": "b", "metadata": {"device":'
    land(
        tmp_path,
        "f",
        ['{"event_id": 1.50, "price": 1e2, "Price": 3, "new": 4}', truncated, " "],
    )
    records = read_events(spark, str(tmp_path))
    assert collect_tuples(records, "event_id", "price", "malformed_line") == [
        (None, None, truncated),
        ("1.50", "1e2", None),
    ]


def test_arrival_orders_by_landing_time_file_name_and_position(
    spark, tmp_path, small_splits
):
    land(tmp_path, "z", [line(str(n)) for n in range(300)], START)
    land(tmp_path, "a", [f"[{line('300')}, {line('301')}]"], at(seconds=1))
    land(tmp_path, "a+", [line("302")], at(seconds=1))
    land(tmp_path, "a^", [line("303")], at(seconds=1))
    records = read_events(spark, str(tmp_path))
    assert records.select("arrival.split_start").distinct().count() > 5
    sorted_rows = collect_dicts(records.orderBy("arrival"), "event_id")
    assert [int(row["event_id"]) for row in sorted_rows] == list(range(304))


def test_export_writes_wire_types_and_respects_lines_per_file(spark, tmp_path):
    events = [
        make_stored_event(
            "a",
            metadata='{"n":\n1.10}',
            timestamp=at(microseconds=1),
            price=Decimal("0.50"),
        ),
        make_stored_event("b", metadata="[1]", user_id=None, product_id='"\n😀'),
        *(make_stored_event(f"more{n}") for n in range(5)),
    ]
    write_events(
        make_df(spark, events, STORED_EVENTS).coalesce(1),
        str(tmp_path),
        lines_per_file=2,
    )

    files = [path.read_text("utf-8").splitlines() for path in tmp_path.glob("part-*")]
    assert sorted(map(len, files)) == [1, 2, 2, 2]
    parsed = (
        json.loads(text, parse_float=Decimal) for lines in files for text in lines
    )
    records_by_id = {record["event_id"]: record for record in parsed}
    assert records_by_id["a"] == {
        "event_id": "a",
        "event_type": "view",
        "user_id": "u",
        "product_id": "p",
        "timestamp": "2025-03-24T00:00:00.000001",
        "metadata": {"n": Decimal("1.10")},
        "price": Decimal("0.50"),
        "quantity": 1,
        "discount_applied": False,
        "product_category": "c",
        "session_id": "s",
    }
    assert (records_by_id["b"]["metadata"], records_by_id["b"]["product_id"]) == (
        "[1]",
        '"\n😀',
    )
