"""Tests for the Parquet event table, the keyed table and their underlying commit log."""

import hashlib
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from eventquay.operators.screening import get_accepted_events
from eventquay.operators.upsert import with_arrival
from eventquay.plans.table.merging import catch_up, merge_feed
from eventquay.schema import EVENT_COLUMN_TYPES
from eventquay.sources import keyed_table, snapshot
from eventquay.sources.datasets import STORED_EVENTS, WIRE_EVENTS
from eventquay.sources.event_table import EventTable
from eventquay.sources.keyed_table import KeyedTable
from eventquay.storage import commits, filesystem
from eventquay.storage.commits import CommitFolder
from tests.support.builders import START, at, make_df, sent, make_stored_event
from tests.support.compare import collect_tuples
from tests.support.metering import bytes_read


@pytest.fixture
def table(spark, tmp_path):
    return EventTable(spark, str(tmp_path / "events")).create()


def deliveries(spark, *rows):
    return get_accepted_events(with_arrival(make_df(spark, rows, WIRE_EVENTS)))


def iso_timestamp_for_day(day: int) -> str:
    return at(days=day).isoformat()


def load_days(table, days):
    events = [make_stored_event(f"day{day}", timestamp=at(days=day)) for day in days]
    table.replace(make_df(table.spark, events, STORED_EVENTS))


def test_new_table_is_empty_with_expected_schema(table):
    assert {
        field.name: field.dataType for field in table.read().schema
    } == EVENT_COLUMN_TYPES
    assert table.read().isEmpty()


def test_rejects_missing_and_incompatible_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        EventTable(spark, str(tmp_path)).read()
    (tmp_path / "_table.json").write_text('{"columns": "id int"}')
    with pytest.raises(TypeError):
        EventTable(spark, str(tmp_path)).create()


def test_rejects_mismatched_column_types(spark, table):
    events_df = make_df(spark, [make_stored_event("a")], STORED_EVENTS).withColumn(
        "price", F.lit(1.5)
    )
    with pytest.raises(TypeError, match="price"):
        table.replace(events_df)


def test_upsert_replaces_entire_row_with_latest_arrival(spark, table):
    table.replace(
        make_df(
            spark,
            [
                make_stored_event("old"),
                make_stored_event("kept"),
                make_stored_event("safe"),
            ],
            STORED_EVENTS,
        )
    )
    batch_df = deliveries(
        spark,
        sent("old", 1, timestamp="2020"),
        sent("new", 3, price="2"),
        sent("new", 2, price="1"),
        sent("safe", 4, event_type="unknown"),
        sent("KEPT", 5),
    )
    table.upsert(batch_df)
    assert collect_tuples(table.read(), "event_id", "price") == [
        ("KEPT", None),
        ("kept", Decimal(10)),
        ("new", Decimal(2)),
        ("old", None),
        ("safe", Decimal(10)),
    ]


def test_upsert_with_same_label_is_idempotent(spark, table):
    for _ in range(2):
        table.upsert(deliveries(spark, sent("a", 1), sent("a", 2)), "run-0")
    assert collect_tuples(table.with_deliveries(), "event_id", "deliveries") == [
        ("a", 2)
    ]


def test_failed_writes_are_not_visible_to_readers(spark, table):
    load_days(table, [0])
    failing_df = deliveries(spark, sent("a"), sent("b", 2)).withColumn(
        "device",
        F.expr("if(event_id = 'b' AND rand() < 2, raise_error('disk full'), device)"),
    )
    for write in (table.upsert, table.replace):
        with pytest.raises(SparkRuntimeException):
            write(failing_df)
        assert collect_tuples(table.read(), "event_id") == [("day0",)]


def test_commit_without_success_marker_is_ignored(spark, tmp_path):
    commit_log = CommitFolder(spark, str(tmp_path), "id long")
    commit_log.write(spark.range(1), "first")
    Path(commit_log.write(spark.range(1, 2), "second").path, "_SUCCESS").unlink()
    assert (
        collect_tuples(commit_log.read())
        == collect_tuples(commit_log.read_latest())
        == [(0,)]
    )
    commit_log.write(spark.range(2, 3), "second")
    assert collect_tuples(commit_log.read()) == [(0,), (2,)]


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    keys=st.lists(st.sampled_from("abc"), min_size=9, max_size=9),
    order=st.permutations(range(9)),
    compact_after=st.integers(0, 2),
)
def test_upsert_result_is_independent_of_batching(
    spark, tmp_path_factory, keys, order, compact_after
):
    table = EventTable(spark, str(tmp_path_factory.mktemp("events"))).create()
    for batch in range(3):
        rows = [
            sent(keys[n], n, quantity=str(n), timestamp=iso_timestamp_for_day(n % 4))
            for n in order[batch::3]
        ]
        table.upsert(deliveries(spark, *rows))
        if batch == compact_after:
            table.compact()
    latest_by_key = {key: n for n, key in enumerate(keys)}
    assert collect_tuples(table.read(), "event_id", "quantity") == sorted(
        latest_by_key.items()
    )


def test_compaction_rewrites_only_changed_partitions(spark, table):
    load_days(table, range(4))
    table.upsert(deliveries(spark, sent("day0", timestamp=iso_timestamp_for_day(1))))
    pre_compaction_df = table.read()
    table.compact()

    _, snapshot_dir = sorted(Path(table.path).glob("snapshots/0*"))
    assert [path.name for path in snapshot_dir.glob("event_date=*")] == [
        "event_date=2025-03-25"
    ]
    expected = [(f"day{day}", at(days=max(day, 1))) for day in range(4)]
    assert collect_tuples(table.read(), "event_id", "timestamp") == expected
    assert collect_tuples(pre_compaction_df, "event_id", "timestamp") == expected


def test_older_delivery_does_not_overwrite_row_in_reused_partition(spark, table):
    table.upsert(deliveries(spark, sent("a", price="2", landed_at=at(days=9))))
    table.compact()
    table.upsert(deliveries(spark, sent("b", timestamp=iso_timestamp_for_day(1))))
    table.compact()
    table.upsert(deliveries(spark, sent("a", price="1", landed_at=at(days=5))))
    assert collect_tuples(table.read(), "event_id", "price") == [("a", 2), ("b", None)]


def test_pre_upsert_state_is_readable_after_compaction(spark, table):
    load_days(table, [0])
    upsert_commit = table.upsert(
        deliveries(spark, sent("day0", price="1"), sent("new", 2))
    )
    table.compact()
    assert table.pending_upserts() == 0
    assert collect_tuples(table.rows(before=upsert_commit), "event_id", "price") == [
        ("day0", 10)
    ]


def test_obsolete_folders_are_not_read(spark, table, monkeypatch):
    monkeypatch.setattr(snapshot, "MAX_LENDERS", 1)
    load_days(table, range(5))
    for day in range(2):
        table.upsert(
            deliveries(
                spark,
                sent(f"day{day}", timestamp=iso_timestamp_for_day(day), quantity="7"),
            )
        )
        table.compact()

    obsolete = table.obsolete_folders()
    assert [Path(folder).parent.name for folder in obsolete] == ["snapshots", "changes"]
    assert not any(
        folder in file for folder in obsolete for file in table.read().inputFiles()
    )
    assert collect_tuples(table.read(), "quantity") == [(1,)] * 3 + [(7,)] * 2


def test_time_range_query_prunes_partitions_and_uses_updated_timestamps(spark, table):
    load_days(table, range(6))
    moved_out = sent("day2", timestamp="2020")
    moved_in = sent("day5", timestamp=iso_timestamp_for_day(1))
    table.upsert(deliveries(spark, moved_out, moved_in))
    # Corrupt an out-of-range partition so the query succeeds only if it is pruned.
    for file in Path(table.path).glob("snapshots/*/event_date=2025-03-24/*.parquet"):
        file.write_bytes(b"not parquet")
    in_range_df = table.between(at(days=1), at(days=3))
    assert collect_tuples(in_range_df, "event_id") == [("day1",), ("day5",)]


def test_merge_sets_ingestion_timestamp_only_on_upserted_rows(spark, table):
    load_days(table, range(2))
    merge_feed(table, make_df(spark, [sent("day1"), sent("new", 2)], WIRE_EVENTS))
    ingestion_times = dict(
        collect_tuples(table.read(), "event_id", "ingestion_timestamp")
    )
    assert (
        ingestion_times["day0"]
        == START
        < ingestion_times["day1"]
        == ingestion_times["new"]
    )


def test_catch_up_is_idempotent(spark, table):
    events = [
        make_stored_event("behind"),
        make_stored_event("current", ingestion_timestamp=at(hours=1)),
    ]
    table.replace(make_df(spark, events, STORED_EVENTS))
    feed_df = make_df(
        spark, [sent("behind"), sent("current", 2), sent("new", 3)], WIRE_EVENTS
    )
    merge_actions = collect_tuples(catch_up(table, feed_df), "event_id", "merge_action")
    assert merge_actions == [("behind", "updated"), ("new", "inserted")]
    assert catch_up(table, feed_df).isEmpty()
    assert collect_tuples(table.read(), "event_id", "user_id") == [
        ("behind", None),
        ("current", "u"),
        ("new", None),
    ]


def test_lookups_match_only_current_values(spark, table):
    events = [
        make_stored_event("a"),
        make_stored_event("b"),
        make_stored_event("c", session_id="s ", product_category=""),
    ]
    table.replace(make_df(spark, events, STORED_EVENTS))
    table.upsert(deliveries(spark, sent("a", session_id="t")))
    for _ in range(2):
        matches = [
            collect_tuples(table.of_session(value), "event_id")
            for value in ("s", "t", "S", None)
        ]
        assert matches == [[("b",)], [("a",)], [], []]
        matches = [
            collect_tuples(table.of_category(value), "event_id")
            for value in ("c", "", None)
        ]
        assert matches == [[("b",)], [("c",)], []]
        table.compact()


def test_lookups_scan_small_fraction_of_large_table(spark, table):
    template_df = make_df(spark, [make_stored_event("a")], STORED_EVENTS)
    column_exprs = {
        "event_id": "md5(string(n))",
        "metadata": "sha2(string(n), 512)",
        "timestamp": "timestamp_seconds(n * 2)",
        "session_id": "md5(string(n div 2))",
        "product_category": "string(n % 8)",
    }
    exploded_df = template_df.selectExpr("*", "explode(sequence(0, 199999)) AS n")
    spark.conf.set("parquet.page.row.count.limit", "2000")
    table.replace(
        exploded_df.withColumns(
            {name: F.expr(sql) for name, sql in column_exprs.items()}
        )
    )
    spark.conf.unset("parquet.page.row.count.limit")

    full_scan_bytes = bytes_read(spark, table.read().toArrow)
    session_df = table.of_session(hashlib.md5(b"99999").hexdigest())
    assert session_df.count() == 2
    assert bytes_read(spark, session_df.toArrow) < 0.25 * full_scan_bytes
    assert bytes_read(spark, table.of_category("3").toArrow) < 0.25 * full_scan_bytes


def test_write_avoids_directory_listing_regardless_of_commit_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(commits, "RECENT_COMMITS", 2)
    commit_log = CommitFolder(spark, str(tmp_path), "id long")
    for batch_id in range(3):
        commit_log.write(spark.range(batch_id, batch_id + 1), f"batch-{batch_id}")
    with monkeypatch.context() as patch:
        patch.delattr(filesystem, "list_names")
        assert commit_log.write(spark.range(3, 4), "batch-3") == commit_log.write(
            spark.range(9), "batch-3"
        )
    assert collect_tuples(commit_log.read()) == [(0,), (1,), (2,), (3,)]

    # Truncate the recent-commits cache to simulate a partial write.
    (tmp_path / "_recent.json").write_text('["00000')
    assert commit_log.write(spark.range(9), "batch-3").number == 3
    assert commit_log.write(spark.range(4, 5)).number == 4


def test_keyed_table_supports_null_keys_and_tiered_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_PENDING_UPSERTS", 1)
    schema = "a string, b string, n int"
    table = KeyedTable(spark, str(tmp_path), schema, ["a", "b"], shelf="xxhash64(a)")
    for rows in (
        [("x", None, 1), ("y", "1", 1)],
        [("y", "1", 2), ("x", "", 2)],
        [("x", None, 3)],
    ):
        table.upsert(make_df(spark, rows, schema))
        table.tidy()
    table.upsert(make_df(spark, [("x", None, 4)], schema))

    commit_ranges = sorted(
        path.name.split("_")[1] for path in tmp_path.glob("merged/0*")
    )
    assert commit_ranges == ["0-0", "0-1", "2-2"]
    assert collect_tuples(table.read()) == [("x", None, 4), ("x", "", 2), ("y", "1", 2)]
    for max_ranges in (256, 1):
        monkeypatch.setattr(keyed_table, "MAX_LOOKUP_RANGES", max_ranges)
        matches_df = table.lookup(make_df(spark, [("y",), ("z",)], "a string"))
        assert collect_tuples(matches_df) == [("y", "1", 2)]
