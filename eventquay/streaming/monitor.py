"""Monitoring for a running ingestion job: throughput, batch duration and backlog."""

import logging
import re
import time
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass
from queue import SimpleQueue

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from eventquay.sources.archive import Replay
from eventquay.sources.datasets import LANDING_LINES
from eventquay.sources.landing import (
    FILE_METADATA_EXPRS,
    FILES_PER_BATCH,
    TRIGGER_INTERVAL_S,
)
from eventquay.storage import filesystem
from eventquay.storage.journal import Journal
from eventquay.streaming import runner
from eventquay.streaming.ingest import Ingestion
from eventquay.streaming.replays import prepared_replay

logger = logging.getLogger(__name__)

_SCHEMA = (
    "batch_id bigint, started_at timestamp, input_rows bigint, input_rate double,"
    " processing_rate double, duration_ms bigint, backlog_files bigint, backlog_bytes bigint"
)


@dataclass(frozen=True)
class BatchMetrics:
    """Ingestion metrics captured just after a batch. Rates are in rows per second.

    The backlog is the files in the landing folder not yet read by this or any earlier batch. The
    job is keeping up as long as the backlog doesn't grow.
    """

    batch_id: int
    started_at: str
    input_rows: int
    input_rate: float
    processing_rate: float
    duration_ms: int
    backlog_files: int
    backlog_bytes: int

    def __str__(self) -> str:
        return (
            f"after batch {self.batch_id}: {self.input_rate:.0f} rows/s coming in,"
            f" {self.processing_rate:.0f} rows/s processed, {self.backlog_files} files waiting"
        )


class ProgressMonitor:
    """Context manager that runs `job` and collects metrics for each of its batches.

    Call `poll` regularly. Metrics are logged and persisted to the job's audit folder, where other
    sessions can `read` them while the job runs.
    """

    def __init__(self, job: Ingestion, interval_s: float | None = TRIGGER_INTERVAL_S):
        self.job = job
        self.interval_s = interval_s
        self.query: StreamingQuery | None = None
        self._readings = Journal(job.spark, f"{job.audit_folder}/progress", _SCHEMA)
        self._inbox = _QueueingListener()

    def __enter__(self) -> "ProgressMonitor":
        self.job.spark.streams.addListener(self._inbox)
        try:
            self.query = self.job.start(self.interval_s)
        except Exception:
            self.job.spark.streams.removeListener(self._inbox)
            raise
        return self

    def __exit__(self, *_) -> None:
        try:
            runner.stop_between_batches(self.query)
            # Listener events are ordered, so all progress events precede the termination event.
            while self._inbox.ended.get(timeout=60) != self.query.runId:
                continue
            self.poll()
        finally:
            self.job.spark.streams.removeListener(self._inbox)

    def poll(self) -> list[BatchMetrics]:
        """Record and return metrics for each batch completed since the last call."""
        new_metrics = []
        while not self._inbox.progress.empty():
            progress = self._inbox.progress.get()
            if (
                str(progress.runId) == self.query.runId
                and "addBatch" in progress.durationMs
            ):
                new_metrics.append(self._take_reading(progress))
        for metrics in new_metrics:
            logger.info("%s", metrics)
            self._readings.append(metrics)
        return new_metrics

    def read(self) -> DataFrame:
        """Return all recorded batch metrics."""
        return self._readings.read()

    def _take_reading(self, progress: StreamingQueryProgress) -> BatchMetrics:
        listing = self.job.spark.read.format("binaryFile").load(self.job.source)
        files = listing.selectExpr(
            f"{FILE_METADATA_EXPRS['file_name']} AS file_name", "length"
        )
        backlog = files.join(self._files_read(progress), "file_name", "left_anti")
        return BatchMetrics(
            progress.batchId,
            progress.timestamp,
            progress.numInputRows,
            progress.inputRowsPerSecond,
            progress.processedRowsPerSecond,
            progress.batchDuration,
            *backlog.selectExpr("count(*)", "coalesce(sum(length), 0)").first(),
        )

    def _files_read(self, progress: StreamingQueryProgress) -> DataFrame:
        """Return each `file_name` in the checkpoint, up to and including the batch of `progress`.

        Spark logs each batch's files as JSON lines and periodically writes a `.compact` file that
        includes all earlier entries.
        """
        spark = self.job.spark
        log_dir = f"{self.job.checkpoint}/sources/0"
        end_offset = int(re.search(r"\d+", progress.sources[0].endOffset)[0])
        log_paths = []
        for offset in range(end_offset, -1, -1):
            if filesystem.exists(spark, f"{log_dir}/{offset}.compact"):
                log_paths.append(f"{log_dir}/{offset}.compact")
                break
            log_paths.append(f"{log_dir}/{offset}")
        name_expr = "url_decode(replace(substring_index(path, '/', -1), '+', '%2B'))"
        return (
            spark.read.schema("path string")
            .json(log_paths)
            .selectExpr(f"{name_expr} AS file_name")
        )


class _QueueingListener(StreamingQueryListener):
    """Queues events for another thread, because a slow listener blocks Spark's listener bus."""

    def __init__(self):
        self.progress = SimpleQueue()
        self.ended = SimpleQueue()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.progress.put(event.progress)

    def onQueryTerminated(self, event) -> None:
        self.ended.put(str(event.runId))


def run_under_load(
    replay: Replay, job: Ingestion, interval_s: float, load_factor: float
) -> DataFrame:
    """Ingest `replay` while its files land at `load_factor` times the trigger's rate limit.

    Returns the batch metrics. With a factor above 1, they show a backlog building up and draining.
    """
    replay.land(job.files_per_batch)
    with ThreadPoolExecutor(1) as pool, ProgressMonitor(job, interval_s) as monitor:
        while replay.waiting and monitor.query.isActive:
            monitor.poll()
            time.sleep(interval_s / (load_factor * job.files_per_batch))
            replay.land(1)
        # An empty backlog signals completion a full trigger interval before the query does.
        drain_future = pool.submit(monitor.query.processAllAvailable)
        while not drain_future.done() and all(
            metrics.backlog_files for metrics in monitor.poll()
        ):
            wait([drain_future], timeout=0.1)
    return monitor.read()


def stream_progress_monitor(
    spark: SparkSession,
    data_dir: str,
    interval_s: float = TRIGGER_INTERVAL_S,
    load_factor: float = 3.0,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Replay the landing data under load and return each batch's rates, duration and backlog."""
    lines = LANDING_LINES.read(spark, data_dir)
    with prepared_replay(lines, files_per_batch, min_batches=3) as (replay, job):
        return run_under_load(replay, job, interval_s, load_factor)
