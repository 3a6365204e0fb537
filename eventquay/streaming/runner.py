"""Helpers to start, drain and stop `foreachBatch` streaming queries."""

import logging
import signal
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventquay.sources.landing import TRIGGER_INTERVAL_S
from eventquay.storage import filesystem

logger = logging.getLogger(__name__)

# State without a watermark is unbounded and must stay off the heap, so default to RocksDB.
# Explicit session settings take precedence.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = threading.Lock()

_POLL_INTERVAL_S = 0.1


@dataclass(frozen=True)
class Batch:
    """A micro-batch. A run spans the lifetime of one checkpoint, and its batch IDs start at 0."""

    rows: DataFrame
    run_id: int
    batch_id: int

    @property
    def label(self) -> str:
        """Idempotency key that is stable on replay and unique across batches and runs."""
        return f"{self.run_id}-{self.batch_id}"


class Upkeep:
    """Runs a maintenance task after batches, on a background thread to avoid blocking them.

    At most one task runs at a time. Failures are logged and retried after the next batch. When
    used as a context manager, this waits on exit for a running task to finish.
    """

    def __init__(self, task: Callable[[], None]):
        self._chore = task
        self._idle = threading.Lock()

    def after(self, batch_handler: Callable[[Batch], None]) -> Callable[[Batch], None]:
        """Wrap `batch_handler` to start the task after each batch, unless it is already running."""

        def wrapper(batch: Batch) -> None:
            batch_handler(batch)
            if self._idle.acquire(blocking=False):
                threading.Thread(target=self._run, name="upkeep").start()

        return wrapper

    def __enter__(self) -> "Upkeep":
        return self

    def __exit__(self, *_) -> None:
        with self._idle:
            pass

    def _run(self) -> None:
        try:
            self._chore()
        except Exception:
            logger.exception(
                "upkeep failed, and will be tried again after the next batch"
            )
        finally:
            self._idle.release()


def start(
    stream: DataFrame,
    batch_handler: Callable[[Batch], None],
    checkpoint: str,
    interval_s: float | None = TRIGGER_INTERVAL_S,
) -> StreamingQuery:
    """Start a query that passes new or updated rows to `batch_handler` every `interval_s` seconds.

    If `interval_s` is None, the query processes the available data and terminates. If the handler
    raises, the query stops and a restart replays that batch, so its writes must be idempotent.
    """
    run_id = _get_or_create_run_id(stream.sparkSession, checkpoint)
    writer = (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: batch_handler(Batch(df, run_id, batch_id))
        )
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
    )
    if interval_s is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{int(interval_s * 1000)} milliseconds")
    with _START_LOCK, _use_state_store_defaults(stream.sparkSession):
        return writer.start()


def drain(*queries: StreamingQuery) -> None:
    """Wait for queries started without an interval to terminate, raising the first failure."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def stop_between_batches(query: StreamingQuery) -> None:
    """Wait for the current batch to finish, stop the query, and raise its exception, if any."""
    last_trigger = _get_last_trigger_time(query)
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and _get_last_trigger_time(query) == last_trigger
    ):
        time.sleep(_POLL_INTERVAL_S)
    error = query.exception()
    query.stop()
    if error:
        raise error


def run_until_stopped(query: StreamingQuery, *callbacks: Callable[[], object]) -> None:
    """Block the main thread until the query terminates or SIGINT or SIGTERM is received.

    Whenever the query makes progress, `callbacks` run on this thread without blocking the query.
    """
    stop_requested = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        is_active, last_handled_trigger = True, None
        while is_active and not stop_requested.wait(5 * _POLL_INTERVAL_S):
            is_active, last_trigger = query.isActive, _get_last_trigger_time(query)
            if last_trigger != last_handled_trigger:
                last_handled_trigger = last_trigger
                for callback in callbacks:
                    callback()
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
        stop_between_batches(query)


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[[Callable], Future]]:
    """Yield a function that submits a Spark action to a thread pool.

    Running independent actions concurrently reduces batch duration. On exit, this waits for all
    actions and raises if any failed. Stopping the query cancels them along with its other jobs.
    """
    futures = []

    def submit(action: Callable) -> Future:
        futures.append(pool.submit(inheritable_thread_target(spark)(action)))
        return futures[-1]

    with ThreadPoolExecutor() as pool:
        yield submit
    for future in futures:
        future.result()


def _get_last_trigger_time(query: StreamingQuery) -> str | None:
    """Return the start time of the last completed trigger.

    Batch IDs can't be used to detect progress, because an idle trigger reports the next batch's ID.
    """
    progress = query.lastProgress
    return progress.timestamp if progress else None


def _get_or_create_run_id(spark: SparkSession, checkpoint: str) -> int:
    """Return the run ID stored in `checkpoint`: the time of its first use in epoch microseconds."""
    run_id_path = f"{checkpoint}/run_id"
    if not filesystem.exists(spark, run_id_path):
        filesystem.write_text(spark, run_id_path, str(time.time_ns() // 1000))
    return int(filesystem.read_text(spark, run_id_path))


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults for any unset config keys.

    A query copies the session config when it starts, so the config can be restored right away.
    """
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
