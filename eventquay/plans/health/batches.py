"""Batch log reports: ingestion throughput, outages and files to replay."""

from pyspark.sql import DataFrame, SparkSession

from eventquay.functions.expressions import alias_expressions
from eventquay.functions.utc import MICROS_PER_SECOND
from eventquay.operators.ordered import SlicedWindow, running_aggregate
from eventquay.operators.screening import IS_ACCEPTED, add_rejection_reasons
from eventquay.operators.skew import filter_by_keys
from eventquay.operators.upsert import get_latest_deliveries, latest_by_key
from eventquay.schema import ARRIVAL, EVENT_KEY
from eventquay.sources.datasets import (
    BATCH_FILES,
    BATCH_LOG,
    LATER_BATCH_LOG,
    WIRE_EVENTS,
)
from eventquay.sources.landing import TRIGGER_INTERVAL_S
from eventquay.storage.workspace import materialize


def get_latest_attempts(batch_log: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from each batch's latest attempt, with a `retried` flag."""
    batch_keys = ["run_id", "batch_id"]
    attempts = batch_log.select(*batch_keys, "started_at", *columns)
    return latest_by_key(
        attempts, batch_keys, "started_at", retried="min(started_at) < max(started_at)"
    )


def compute_throughput(
    batch_log: DataFrame, interval_s: float = TRIGGER_INTERVAL_S
) -> DataFrame:
    """Compute the input rate, processing rate and mean batch duration per run.

    A batch is slow if it takes longer than the trigger interval. A run keeps up if its processing
    rate exceeds its input rate.
    """
    has_metrics_filter = "FILTER (WHERE input_rows IS NOT NULL AND duration_ms > 0)"
    total_input = "coalesce(sum(input_rows), 0)"
    elapsed_s = f"(unix_micros(max(started_at)) - unix_micros(min(started_at))) / {MICROS_PER_SECOND}"
    processing_s = f"sum(duration_ms) {has_metrics_filter} / 1000"
    return (
        get_latest_attempts(batch_log, "duration_ms", "input_rows")
        .groupBy("run_id")
        .agg(
            *alias_expressions(
                batch_count="count(*)",
                retried_batches="count_if(retried)",
                slow_batches=f"count_if(duration_ms > {interval_s * 1000})",
                total_input=total_input,
                input_rate=f"try_divide({total_input}, {elapsed_s})",
                processing_rate=f"try_divide(sum(input_rows) {has_metrics_filter}, {processing_s})",
                mean_duration_ms="avg(duration_ms)",
            )
        )
        .selectExpr("*", "processing_rate > input_rate AS keeps_up")
    )


def find_outages(batch_log: DataFrame) -> DataFrame:
    """Find each sequence of consecutive failed batches in a run, and when the run resumed."""
    batches = get_latest_attempts(batch_log, "outcome", "valid_rows").selectExpr(
        "*", "outcome <=> 'failed' AS is_lost"
    )
    with_running_count = SlicedWindow(batch_log, ["run_id"], ["batch_id"]).add(
        batches, survivors=running_aggregate("sum", "int(NOT is_lost)")
    )
    # Gaps and islands: an outage and its recovery batch share a count of prior non-failed batches.
    failed_filter = "FILTER (WHERE is_lost)"
    return (
        with_running_count.groupBy(
            "run_id", *alias_expressions(stretch="survivors - int(NOT is_lost)")
        )
        .agg(
            *alias_expressions(
                first_batch_id=f"min(batch_id) {failed_filter}",
                last_batch_id=f"max(batch_id) {failed_filter}",
                batch_count="count_if(is_lost)",
                lost_rows=f"coalesce(sum(valid_rows) {failed_filter}, 0)",
                began_at="min_by(started_at, batch_id)",
                resumed_at="max(started_at) FILTER (WHERE NOT is_lost)",
            )
        )
        .filter("batch_count > 0")
        .drop("stretch")
    )


def lost_files(batch_log: DataFrame, files: DataFrame) -> DataFrame:
    """Return the `files` from failed batches that no earlier or later batch has loaded.

    A batch's status comes from its latest attempt. A batch that crashed or was never logged counts
    as neither failed nor loaded, because a restart will still replay it.
    """
    status_sql = """CASE WHEN outcome = 'failed' THEN 'lost'
                   WHEN outcome IN ('upserted', 'empty') THEN 'done' END"""
    batch_keys = ["run_id", "batch_id"]
    batch_statuses = batch_log.groupBy(*batch_keys).agg(
        *alias_expressions(fate=f"max(struct(started_at, {status_sql} AS fate)).fate")
    )
    return (
        files.distinct()
        .join(batch_statuses, batch_keys, "left")
        .groupBy("file_name")
        .agg(
            *alias_expressions(
                landed_at="min(landed_at)",
                lost_batches="count_if(fate = 'lost')",
                done_batches="count_if(fate = 'done')",
            )
        )
        .filter("lost_batches > 0 AND done_batches = 0")
        .drop("done_batches")
    )


def count_replayable_rows(files: DataFrame, feed: DataFrame) -> DataFrame:
    """Add each file's counts of retained, accepted and current rows in `feed` to `files`.

    A row is current if it is the latest accepted delivery of its event, so replaying it cannot
    overwrite a correction. Only rows from `files` and other deliveries of their events are parsed.
    """
    line_keys = ["file_name", "line_no"]
    validated_rows = add_rejection_reasons(
        filter_by_keys(feed, files.select("file_name"), ["line_no"])
    )
    retained_rows = materialize(
        validated_rows.selectExpr(
            *line_keys, f"if({IS_ACCEPTED}, {EVENT_KEY}, NULL) AS {EVENT_KEY}"
        ).distinct(),
        "retained-rows",
    )
    matching_deliveries = filter_by_keys(
        feed, retained_rows.select(EVENT_KEY).distinct(), line_keys
    )
    latest_deliveries = get_latest_deliveries(
        matching_deliveries, [EVENT_KEY]
    ).selectExpr(
        f"{ARRIVAL}.file_name", f"{ARRIVAL}.record_no AS line_no", "true AS is_current"
    )
    count_exprs = {
        "retained_rows": "count(*)",
        "accepted_rows": f"count({EVENT_KEY})",
        "current_rows": "count(is_current)",
    }
    per_file = (
        retained_rows.join(latest_deliveries, line_keys, "left")
        .groupBy("file_name")
        .agg(*alias_expressions(**count_exprs))
    )
    return files.join(per_file, "file_name", "left").fillna(0, list(count_exprs))


def batch_throughput_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's input rate, processing rate and batch duration, and whether it kept up."""
    return compute_throughput(BATCH_LOG.read(spark, data_dir))


def lost_batch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the logged sequences of failed batches that need to be replayed."""
    return find_outages(BATCH_LOG.read(spark, data_dir))


def files_to_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files left unloaded by failed batches, with their replayable row counts."""
    batch_log = BATCH_LOG.read(spark, data_dir).union(
        LATER_BATCH_LOG.read(spark, data_dir)
    )
    files = materialize(
        lost_files(batch_log, BATCH_FILES.read(spark, data_dir)), "lost-files"
    )
    return count_replayable_rows(files, WIRE_EVENTS.read(spark, data_dir))
