"""Test casting records to the event schema and splitting them into valid and rejected rows."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from eventquay.functions.rules import acceptance_rules
from eventquay.operators.normalize import normalize
from eventquay.operators.screening import split_rejects, filter_valid_events
from eventquay.plans.intake.acceptance import validate_and_publish_feed
from eventquay.schema import EVENT_COLUMN_TYPES
from eventquay.sources.datasets import WIRE_EVENTS
from tests.support.builders import START, make_df, sent
from tests.support.compare import assert_same_rows, collect_dicts, collect_tuples


@pytest.fixture
def feed(spark):
    rows = [
        sent("fine", 1, price="abc", user_id="😀" * 50),
        sent("", 2),
        sent(None, 3, timestamp="junk", event_type="x" * 21, metadata="", price=" 1e2"),
        sent("no type", 4, event_type=None),
        sent("wish", 5, event_type="wishlist"),
        sent("long place", 6, metadata='{"location": "elevenchars"}'),
    ]
    return make_df(spark, rows, WIRE_EVENTS)


def test_normalize_returns_table_schema_and_single_ingestion_timestamp(feed):
    before = datetime.now(UTC)
    events = normalize(feed)
    types = {field.name: field.dataType for field in events.schema}
    assert list(types.items())[3:] == list(EVENT_COLUMN_TYPES.items())
    ((ingested_at,),) = set(collect_tuples(events, "ingestion_timestamp"))
    assert before <= ingested_at <= datetime.now(UTC)
    assert set(collect_tuples(normalize(feed, clock=START), "ingestion_timestamp")) == {
        (START,)
    }


def test_reports_all_rejection_reasons_in_order(feed):
    valid_df, rejected_df = split_rejects(feed)
    assert collect_tuples(valid_df, "event_id", "price") == [("", None), ("fine", None)]
    assert collect_tuples(rejected_df, "line_no", "reasons") == [
        (3, "missing_key,bad_time,bad_type,too_long,bad_metadata"),
        (4, "bad_type"),
        (5, "bad_type"),
        (6, "too_long"),
    ]


def test_published_rejects_preserve_raw_fields(feed, tmp_path):
    valid_df, rejected_df = validate_and_publish_feed(feed, str(tmp_path))
    assert_same_rows(
        rejected_df.drop("reasons"), collect_dicts(feed.filter("line_no >= 3"))
    )
    assert collect_tuples(valid_df, "event_id", "timestamp") == [
        ("", START),
        ("fine", START),
    ]


def test_allowed_event_types_are_configurable(feed):
    assert collect_tuples(
        filter_valid_events(normalize(feed), ["wishlist"]), "event_id"
    ) == [("wish",)]
    valid_df, _ = split_rejects(feed, acceptance_rules(["wishlist"]))
    assert collect_tuples(valid_df, "event_id") == [("wish",)]


def test_rejects_row_when_rule_evaluates_to_null(feed):
    valid_df, rejected_df = split_rejects(feed, {"unpriced": F.col("price") > 0})
    assert collect_tuples(valid_df, "line_no") == [(3,)]
    assert collect_tuples(rejected_df, "reasons") == [("unpriced",)] * 5
