"""End-to-end CLI tests, from landing files to query results."""

import signal
import threading
import time

import pytest

from eventquay.cli import main
from eventquay.sources.datasets import WIRE_EVENTS
from eventquay.sources.event_table import EventTable
from eventquay.sources.jdbc import create_in_memory_database
from eventquay.streaming.table_views import CategoryTotals
from tests.support.builders import at, land, line
from tests.support.compare import collect_tuples


@pytest.fixture
def cli(spark, tmp_path, capsys):
    """Provide a CLI runner that maps kwargs to path options under `tmp_path` and returns stdout."""

    def run_command(*args: str, **paths: str) -> str:
        main(
            [
                *args,
                *(f"--{option}={tmp_path / path}" for option, path in paths.items()),
            ]
        )
        return capsys.readouterr().out

    original_line = line("a", price=1, product_category="first")
    updated_line = line("a", price=2, product_category="second", user_id="u")
    land(tmp_path / "landing", "a", [original_line, line("b", event_type=" VIEW")])
    land(
        tmp_path / "landing",
        "b",
        [updated_line, line("c", timestamp="2030")],
        at(hours=1),
    )
    return run_command


def read_prices(spark, path) -> list[tuple]:
    return collect_tuples(EventTable(spark, str(path)).read(), "event_id", "price")


def test_ingest_repair_compact_and_query(spark, tmp_path, cli):
    cli("create-table", table="events")
    assert cli("count", table="events") == "0\n"
    paths = {"source": "landing", "table": "events", "checkpoint": "c", "audit": "a"}
    cli("ingest", "--once", "--monitor", "--compact-after=1", **paths)
    assert EventTable(spark, str(tmp_path / "events")).pending_upserts() == 0
    assert "applied" in cli(
        "repair", table="events", quarantine="a/quarantine", verdicts="v"
    )
    cli("compact", table="events")

    assert read_prices(spark, tmp_path / "events") == [
        ("a", 2),
        ("b", None),
        ("c", None),
    ]
    assert "|c " in cli("latest", "--rows=1", table="events")
    assert "|c " in cli("between", "2030-01-01", "2030-01-01T00:01", table="events")
    assert "|3 " in cli("sql", "SELECT count(*) FROM events", table="events")
    assert "|a " in cli("lookup", "category", "second", table="events")


def test_erase_and_expire(spark, tmp_path, cli):
    cli("backfill", source="landing", table="events", quarantine="q")
    cli("feed", "--once", source="landing", data="data", checkpoint="c")
    output_paths = {"new-table": "cleared", "new-feed": "feed"}
    assert "|u " in cli(
        "erase", "9000-01-01", table="events", data="data", **output_paths
    )
    assert read_prices(spark, tmp_path / "cleared") == [("c", None)]
    cli("expire", "9000-01-01", table="cleared", archive="archive")
    assert read_prices(spark, tmp_path / "cleared") == []


def test_archive_replay_export_and_backfill_preserve_events(spark, tmp_path, cli):
    cli("archive", source="landing", archive="archive")
    cli("replay", archive="archive", folder="replayed")
    cli("backfill", source="replayed", table="first", quarantine="q")
    cli("export", table="first", folder="exported")
    cli("backfill", source="exported", table="second", quarantine="q")
    assert read_prices(spark, tmp_path / "second") == [("a", 2), ("c", None)]


def test_feed_streams_landing_files_into_live_view(spark, tmp_path, cli):
    for checkpoint in ("first", "again"):
        cli("feed", "--once", source="landing", data="data", checkpoint=checkpoint)
    feed_df = WIRE_EVENTS.read(spark, f"{tmp_path}/data")
    source_positions = collect_tuples(
        feed_df.distinct(), "file_name", "line_no", "event_id"
    )
    assert source_positions == [
        ("a", 1, "a"),
        ("a", 2, "b"),
        ("b", 1, "a"),
        ("b", 2, "c"),
    ]

    view = CategoryTotals(spark, f"{tmp_path}/view")
    totals_df = view.catch_up(WIRE_EVENTS.stream(spark, f"{tmp_path}/data"))
    assert collect_tuples(totals_df, "product_category", "event_count") == [
        (None, 1),
        ("second", 1),
    ]


def test_ingest_into_jdbc_database(spark, cli):
    jdbc_option = f"--jdbc-url={create_in_memory_database(spark)}"
    cli("ingest", "--once", jdbc_option, source="landing", checkpoint="c", audit="a")
    assert cli("count", jdbc_option) == "2\n"
    assert "|c " in cli("between", "2030-01-01", "2030-01-01T00:01", jdbc_option)


def test_ingest_commits_current_batch_and_stops_on_sigterm(spark, tmp_path, cli):
    def send_sigterm_during_first_batch():
        deadline = time.monotonic() + 60
        while time.monotonic() < deadline:
            if (tmp_path / "a" / "quarantine").exists():
                return signal.raise_signal(signal.SIGTERM)
            time.sleep(0.02)

    threading.Thread(target=send_sigterm_during_first_batch, daemon=True).start()
    cli("ingest", source="landing", table="events", checkpoint="c", audit="a")
    assert not spark.streams.active
    assert (tmp_path / "c" / "commits" / "0").exists()
    assert read_prices(spark, tmp_path / "events") == [("a", 2), ("c", None)]
