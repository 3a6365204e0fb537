"""Test live views across restarts and replayed micro-batches."""

import hashlib
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from eventquay.sources.datasets import STORED_EVENTS, WIRE_EVENTS
from eventquay.storage.commits import CommitFolder
from eventquay.streaming.feed_views import BatchCounts, RejectRates, SlidingTraffic
from eventquay.streaming.shopping_views import (
    CartMatches,
    SessionStates,
    TrendingProducts,
)
from eventquay.streaming.table_views import CategoryTotals, LateOverwrites, RunningCount
from tests.support.builders import add_file, at, sent, make_stored_event
from tests.support.compare import collect_tuples
from tests.support.hostile import scaled_down
from tests.support.metering import bytes_read

# Job name -> (view class, source dataset, tables written by each micro-batch).
VIEWS = {
    "stream_running_count": (RunningCount, WIRE_EVENTS, ["counts", "ledger"]),
    "stream_category_totals": (CategoryTotals, WIRE_EVENTS, ["totals", "ledger"]),
    "stream_late_overwrite": (LateOverwrites, WIRE_EVENTS, ["events"]),
    "stream_reject_rates": (RejectRates, WIRE_EVENTS, ["quality"]),
    "stream_sliding_traffic": (SlidingTraffic, WIRE_EVENTS, ["windows"]),
    "stream_batch_counts": (
        BatchCounts,
        WIRE_EVENTS,
        ["lines", "files", "queue", "log"],
    ),
    "stream_session_state": (SessionStates, STORED_EVENTS, ["sessions"]),
    "stream_cart_purchase_match": (CartMatches, STORED_EVENTS, ["actions"]),
    "stream_trending_products": (TrendingProducts, STORED_EVENTS, ["leaderboard"]),
}


@pytest.fixture(scope="module")
def recovered(spark, hostile_files, tmp_path_factory):
    """Return a future of each view's result after recovery from one post-write crash per table."""
    root = tmp_path_factory.mktemp("views")
    failing_paths = tuple(
        f"{root}/{name}/{table}/" for name in VIEWS for table in VIEWS[name][2]
    )
    baselines = {
        RunningCount: [STORED_EVENTS.path(hostile_files)],
        CategoryTotals: [STORED_EVENTS.path(hostile_files)],
    }
    original_fill = CommitFolder.fill

    def fill_then_crash(folder, commit, *args):
        original_fill(folder, commit, *args)
        if commit.number == 1 and commit.path.startswith(failing_paths):
            raise OSError("connection lost")
        return commit

    def run_view(name):
        view_cls, dataset, _ = VIEWS[name]
        view = view_cls(spark, f"{root}/{name}", *baselines.get(view_cls, []))
        return view.catch_up(dataset.stream(spark, hostile_files))

    def crash_and_restart(name):
        for _ in VIEWS[name][2]:
            with pytest.raises(StreamingQueryException, match="connection lost"):
                run_view(name)
        return run_view(name)

    with scaled_down(), patch.object(CommitFolder, "fill", fill_then_crash):
        with ThreadPoolExecutor(5) as pool:
            return {name: pool.submit(crash_and_restart, name) for name in VIEWS}


@pytest.fixture
def follow(spark, tmp_path):
    """Return a helper that appends rows to a dataset and runs a view until it catches up."""

    def add_and_catch_up(view, dataset, *rows):
        add_file(tmp_path / "data", dataset, rows)
        return view.catch_up(dataset.stream(spark, str(tmp_path / "data")))

    return add_and_catch_up


def test_running_count_ignores_redeliveries_and_updates(spark, tmp_path, follow):
    add_file(tmp_path, STORED_EVENTS, [make_stored_event("old")])
    view = RunningCount(spark, str(tmp_path), STORED_EVENTS.path(str(tmp_path)))
    first = follow(view, WIRE_EVENTS, sent("old"), sent("new", 2))
    assert collect_tuples(first) == [(at(hours=1), 1, 2)]
    second = follow(view, WIRE_EVENTS, sent("new", landed_at=at(hours=2)))
    assert collect_tuples(second) == [(at(hours=1), 1, 2), (at(hours=2), 0, 2)]


@pytest.mark.parametrize(
    "kind", [RunningCount, CategoryTotals, SessionStates, CartMatches, BatchCounts]
)
def test_small_batch_reads_scale_sublinearly_with_state_size(spark, tmp_path, kind):
    dataset = (
        WIRE_EVENTS
        if kind in (RunningCount, CategoryTotals, BatchCounts)
        else STORED_EVENTS
    )

    def make_row(index, key, **overrides):
        timestamp = at(seconds=10 * index)
        key = hashlib.md5(str(key).encode()).hexdigest()
        if dataset is WIRE_EVENTS:
            return sent(key, file_name=f"f{index}", landed_at=timestamp, **overrides)
        return make_stored_event(
            f"e{index}", session_id=key, timestamp=timestamp, event_type="add_to_cart"
        )

    def measure_batch_read_bytes(size):
        data_dir = tmp_path / str(size)
        add_file(data_dir, dataset, (make_row(index, index) for index in range(size)))
        view = kind(spark, f"{data_dir}/view")
        (query,) = view.start(dataset.stream(spark, str(data_dir)), interval_s=0.1)

        def process_small_batch():
            add_file(
                data_dir,
                dataset,
                [make_row(size, size), make_row(size + 1, 7, product_category="other")],
            )
            while (
                len([batch for batch in query.recentProgress if batch.numInputRows]) < 2
            ):
                query.processAllAvailable()

        try:
            query.processAllAvailable()
            return bytes_read(spark, process_small_batch)
        finally:
            query.stop()

    assert 0 < measure_batch_read_bytes(100_000) < 2 * measure_batch_read_bytes(5_000)


def test_late_overwrites_persist_after_compaction_and_cleanup(spark, tmp_path, follow):
    view = LateOverwrites(spark, str(tmp_path))
    follow(view, WIRE_EVENTS, sent("a", 1, timestamp=at(days=1).isoformat()))
    before = collect_tuples(follow(view, WIRE_EVENTS, sent("a", 2)))
    view.table.compact()

    (obsolete_folder,) = view.table.obsolete_folders()
    assert not any(obsolete_folder in file for file in view.read().inputFiles())
    assert (
        collect_tuples(view.read())
        == before
        == [("a", at(), at(days=1), None, at(hours=1))]
    )


def test_empty_category_is_removed_from_totals(spark, tmp_path, follow):
    view = CategoryTotals(spark, str(tmp_path))
    sale = sent(
        "a", event_type="purchase", price="2", quantity="3", product_category="first"
    )
    assert collect_tuples(follow(view, WIRE_EVENTS, sale)) == [("first", 1, 3, 6, 0)]
    assert collect_tuples(follow(view, WIRE_EVENTS, sent("a", 2))) == [
        (None, 1, 0, 0, 0)
    ]


def test_bounded_state_deduplicates_and_quarantines_late_events(
    spark, tmp_path, follow
):
    view = SlidingTraffic(spark, str(tmp_path), max_disorder=timedelta(0))
    next_day = {"landed_at": at(hours=24), "file_name": "g"}
    future_event = sent("ahead", timestamp=at(hours=25).isoformat(), **next_day)
    follow(
        view, WIRE_EVENTS, sent("a"), future_event, sent("late", 2, timestamp="2020")
    )
    windows = follow(
        view, WIRE_EVENTS, sent("a", 2, **next_day), sent("b", 3, **next_day)
    )

    counts = dict(collect_tuples(windows, "window_start", "event_count"))
    assert [counts.get(at(minutes=15 * step)) for step in range(-4, 2)] == [
        None,
        2,
        2,
        2,
        2,
        None,
    ]
    assert collect_tuples(view.set_aside.read(), "event_id") == [("late",)]


def test_partial_file_batch_is_filled_by_next_trigger(spark, tmp_path, follow):
    view = BatchCounts(spark, str(tmp_path), files_per_batch=2)
    files = [
        sent("a", file_name=f"f{hour}", landed_at=at(hours=hour)) for hour in range(7)
    ]
    follow(view, WIRE_EVENTS, *files[:5])
    log = follow(view, WIRE_EVENTS, *files[5:])
    expected = [(0, 2, 1), (1, 2, 1), (2, 2, 1), (3, 1, 1)]
    assert collect_tuples(log, "batch_no", "file_count", "written_rows") == expected


def test_product_can_reenter_top_k(spark, tmp_path, follow):
    view = TrendingProducts(spark, str(tmp_path), k=1)
    events = [
        make_stored_event(str(n), product_id=product)
        for n, product in enumerate("abbaa")
    ]
    columns = ("product_id", "view_count")
    assert collect_tuples(follow(view, STORED_EVENTS, *events[:3]), *columns) == [
        ("b", 2)
    ]
    assert collect_tuples(follow(view, STORED_EVENTS, *events[3:]), *columns) == [
        ("a", 3)
    ]
