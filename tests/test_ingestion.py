"""Test streaming ingestion, checkpoint recovery and progress monitoring."""

from dataclasses import replace

import pytest
from eventquay.streaming.monitor import stream_progress_monitor
from eventquay.streaming.recovery import stream_checkpoint_resume
from tests.support import brute_force
from tests.support.brute_force import normalize_metadata
from tests.support.builders import at, land
from tests.support.compare import assert_same_rows, read_dataset_rows, collect_dicts


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


def expected_outcome(data_dir: str) -> brute_force.IngestionResult:
    return brute_force.ingest(read_dataset_rows(data_dir, "landing_lines"))


def test_interrupted_ingestion_matches_brute_force(spark, data_dir):
    result = stream_checkpoint_resume(spark, data_dir)
    outcome = expected_outcome(data_dir)
    columns = ("event_id", "event_type", "timestamp", "price", "quantity", "session_id")
    expected = (
        {name: event[name] for name in columns}
        | {"deliveries": outcome.deliveries[key]}
        for key, event in outcome.events.items()
    )
    assert_same_rows(result, expected)


def test_monitor_counts_all_input_rows_under_load(spark, sample_dir):
    metrics = collect_dicts(
        stream_progress_monitor(spark, sample_dir, interval_s=1).orderBy("batch_id")
    )
    records = list(brute_force.records(read_dataset_rows(sample_dir, "landing_lines")))
    assert [batch["batch_id"] for batch in metrics] == list(range(len(metrics)))
    assert sum(batch["input_rows"] for batch in metrics) == len(records)
    assert all(batch["processing_rate"] > 0 < batch["duration_ms"] for batch in metrics)
    assert metrics[-1]["backlog_files"] == 0 < metrics[-1]["input_rate"]
