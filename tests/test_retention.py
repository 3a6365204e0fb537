"""Test archiving expired events and purging dormant users, including failure recovery."""

import pytest

from eventquay.plans.table.retention import (
    archive_expired,
    purge_dormant_user_data,
    read_archive,
)
from eventquay.sources.datasets import STORED_EVENTS, WIRE_EVENTS
from eventquay.sources.event_table import EventTable
from eventquay.storage.commits import CommitFolder, publish, read_published
from tests.support.builders import START, at, make_df, sent, make_stored_event
from tests.support.compare import assert_same_rows, collect_tuples

EVENTS = [
    make_stored_event("a", user_id="silent", timestamp=at(days=40), price=None),
    make_stored_event("b", user_id="writes", ingestion_timestamp=at(days=1)),
    make_stored_event("c", user_id=None),
    make_stored_event(
        "d", user_id="on time", ingestion_timestamp=at(days=2), timestamp=at(days=-40)
    ),
]
FEED = [
    *[sent(None, 1, user_id="")] * 2,
    sent("e", 2, user_id="writes", landed_at=at(days=3), event_type="unknown"),
    sent("f", 3),
]


@pytest.fixture
def table(spark, tmp_path):
    table = EventTable(spark, f"{tmp_path}/events").create()
    table.replace(make_df(spark, EVENTS, STORED_EVENTS))
    return table


def refuse(*_):
    raise OSError("disk full")


def test_archive_recovers_from_failure_and_is_idempotent(
    spark, table, tmp_path, monkeypatch
):
    archive_path = f"{tmp_path}/archive"
    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(table, "delete", refuse)
        archive_expired(table, archive_path, at(days=1))
    assert table.count() == 4

    for days, retained_ids in ((1, "bd"), (2, "d"), (2, "d")):
        archive_expired(table, archive_path, at(days=days))
        assert_same_rows(
            table.read(), [row for row in EVENTS if row["event_id"] in retained_ids]
        )
        archived = read_archive(spark, archive_path).drop("event_date")
        assert_same_rows(
            archived, [row for row in EVENTS if row["event_id"] not in retained_ids]
        )
    assert len(list(tmp_path.glob("archive/*/event_date=2025-03-24"))) == 2


def test_purge_recovers_from_failure_and_is_idempotent(
    spark, table, tmp_path, monkeypatch
):
    feed = make_df(spark, FEED, WIRE_EVENTS)
    output_paths = (f"{tmp_path}/new", f"{tmp_path}/feed")
    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(CommitFolder, "write", refuse)
        purge_dormant_user_data(table, feed, *output_paths, at(days=2))

    purged_users = purge_dormant_user_data(table, feed, *output_paths, at(days=2))
    assert collect_tuples(purged_users) == [
        ("", at(hours=1), 0, 2),
        ("silent", START, 1, 0),
    ]
    output_table = EventTable(spark, output_paths[0])
    output_feed = read_published(spark, output_paths[1])
    assert_same_rows(output_table.read(), EVENTS[1:])
    assert collect_tuples(output_feed) == collect_tuples(
        make_df(spark, FEED[2:], WIRE_EVENTS)
    )
    assert table.count() == 4
    assert purge_dormant_user_data(
        output_table, output_feed, *output_paths, at(days=2)
    ).isEmpty()


def test_purge_rejects_output_path_with_purged_rows_in_history(spark, table, tmp_path):
    feed = publish(make_df(spark, FEED, WIRE_EVENTS), f"{tmp_path}/feed")
    with pytest.raises(RuntimeError, match="erased users"):
        purge_dormant_user_data(
            table, feed, f"{tmp_path}/new", f"{tmp_path}/feed", at(days=2)
        )
