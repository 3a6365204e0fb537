"""Streaming views of feed metrics: data quality, traffic and per-batch row counts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventquay.functions.expressions import alias_expressions
from eventquay.functions.rules import REJECTION_REASONS
from eventquay.functions.utc import to_micros, utc_hour
from eventquay.operators.normalize import convert_fields
from eventquay.operators.ordered import SlicedWindow, running_aggregate
from eventquay.operators.screening import (
    IS_REJECTED,
    IS_VALID,
    has_reason,
    add_rejection_reasons,
    filter_valid_events,
)
from eventquay.operators.skew import salted_join
from eventquay.schema import ARRIVAL_COLUMNS, EVENT_KEY
from eventquay.sources.datasets import WIRE_EVENTS
from eventquay.sources.landing import FILES_PER_BATCH, TRIGGER_INTERVAL_S
from eventquay.storage.commits import CommitFolder
from eventquay.storage.workspace import cached, create_workspace
from eventquay.streaming import runner
from eventquay.streaming.views import IS_NEW, LiveView, with_batch_time


class RejectRates(LiveView):
    """Row and rejection counts per landing hour and reason, flagging rates above `alert_share`."""

    _COUNTS = {
        "input_rows": "count(*)",
        "rejected_rows": f"count_if({IS_REJECTED})",
        **{reason: f"count_if({has_reason(reason)})" for reason in REJECTION_REASONS},
    }

    def __init__(self, spark: SparkSession, folder: str, alert_share: float = 0.1):
        super().__init__(spark, folder)
        self.alert_share = alert_share
        count_fields = ", ".join(f"{name} long" for name in self._COUNTS)
        schema = f"landed_hour timestamp, {count_fields}, is_alert boolean"
        self._hours = self._table("quality", schema, ["landed_hour"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            add_rejection_reasons(stream)
            .groupBy(utc_hour("landed_at").alias("landed_hour"))
            .agg(*alias_expressions(**self._COUNTS))
            .selectExpr(
                "*", f"rejected_rows > {self.alert_share} * input_rows AS is_alert"
            )
        )

    def apply(self, batch: runner.Batch) -> None:
        # The rows are cumulative totals rather than increments, so the upsert is idempotent.
        self._hours.upsert(batch.rows)

    def read(self) -> DataFrame:
        return self._hours.read()


class SlidingTraffic(LiveView):
    """Distinct event counts per type in one-hour windows that slide every 15 minutes.

    A row is quarantined if its event time is too far from its landing time. Unlike a watermark,
    this check doesn't depend on the other rows in the batch.

    Deduplication state is kept indefinitely unless `max_disorder` bounds how far out of landing
    order the stream can be. In that case, state expires once a duplicate could no longer count.
    """

    MAX_LATE = timedelta(hours=24)
    MAX_EARLY = timedelta(hours=1)

    _EVENT = (EVENT_KEY, "event_type", "timestamp")
    _WINDOW = ("window_start", "window_end", "event_type")
    _IS_PLAUSIBLE = (
        "unix_micros(landed_at) - unix_micros(timestamp)"
        f" BETWEEN -{to_micros(MAX_EARLY)} AND {to_micros(MAX_LATE)}"
    )

    def __init__(
        self, spark: SparkSession, folder: str, max_disorder: timedelta | None = None
    ):
        super().__init__(spark, folder)
        self.max_disorder = max_disorder
        self._windows = self._table(
            "windows",
            "window_start timestamp, window_end timestamp, event_type string, event_count long",
            self._WINDOW,
            shelf="unix_seconds(window_start)",
        )
        self.set_aside = CommitFolder(
            spark,
            f"{folder}/set_aside",
            "event_id string, event_type string, timestamp timestamp,"
            " landed_at timestamp, file_name string, line_no int",
        )

    def start(
        self, stream: DataFrame, interval_s: float | None = TRIGGER_INTERVAL_S
    ) -> list[StreamingQuery]:
        quarantined = self._valid(stream).filter(f"NOT ({self._IS_PLAUSIBLE})")
        checkpoint = f"{self.folder}/set_aside_checkpoint"
        quarantine_query = runner.start(
            quarantined, self._put_aside, checkpoint, interval_s
        )
        return [*super().start(stream, interval_s), quarantine_query]

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = self._valid(stream).filter(self._IS_PLAUSIBLE)
        if self.max_disorder is not None:
            delay = (
                self.MAX_LATE
                + self.MAX_EARLY
                + self.max_disorder
                + timedelta(seconds=1)
            )
            events = events.withWatermark(
                "timestamp", f"{to_micros(delay)} microseconds"
            )
        # dropDuplicates would shuffle every copy of an event to one task; an aggregation combines
        # them map-side first.
        by_event = with_batch_time(events).groupBy(*self._EVENT)
        return by_event.agg(*alias_expressions(is_new=IS_NEW)).filter("is_new")

    def apply(self, batch: runner.Batch) -> None:
        if self._windows.has_applied(batch.label):
            batch.rows.count()
            return
        windowed = batch.rows.select(
            F.window("timestamp", "1 hour", "15 minutes"), "event_type"
        )
        batch_counts = windowed.groupBy(
            "window.start", "window.end", "event_type"
        ).count()
        with cached(batch_counts.toDF(*self._WINDOW, "event_count")) as increments:
            existing_counts = self._windows.lookup(increments.select(*self._WINDOW))
            by_window = increments.union(existing_counts).groupBy(*self._WINDOW)
            self._windows.upsert(
                by_window.agg(*alias_expressions(event_count="sum(event_count)")),
                batch.label,
            )

    def read(self) -> DataFrame:
        return self._windows.read()

    def _valid(self, stream: DataFrame) -> DataFrame:
        return filter_valid_events(convert_fields(stream)).select(
            *self._EVENT, *ARRIVAL_COLUMNS
        )

    def _put_aside(self, batch: runner.Batch) -> None:
        self.set_aside.write(batch.rows, batch.label)


class BatchCounts(LiveView):
    """Row counts for each batch of `files_per_batch` feed files, in landing order.

    These logical batches are independent of triggers: a trigger may cover part of a batch or
    several. Each trigger recomputes counts from the first batch it can affect, which for a feed in
    landing order is the last, incomplete one. Lines and files are clustered by landing time, so
    older data is skipped.
    """

    # Lookbacks from a trigger's oldest file, tried in order to find the start of its batch.
    _REACHES = (timedelta(minutes=5), timedelta(hours=6), timedelta(days=7), None)

    _COUNTS = {
        "file_count": "count(DISTINCT file_name)",
        "input_rows": "count(*)",
        "valid_rows": "count_if(is_valid)",
        "rejected_rows": "count_if(written_id IS NULL)",
        "written_rows": "count(DISTINCT written_id)",
    }

    def __init__(
        self, spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
    ):
        super().__init__(spark, folder)
        self.files_per_batch = files_per_batch
        self._lines = self._table(
            "lines",
            "file_name string, line_no int, line_landed timestamp, is_valid boolean,"
            " written_id string",
            ["file_name", "line_no", "line_landed"],
            shelf="unix_micros(line_landed)",
        )
        self._files = self._table(
            "files", "file_name string, landed_at timestamp", ["file_name"]
        )
        # Files in landing order. If a file's landing time moves earlier, its superseded row gets a
        # null `place`.
        self._queue = self._table(
            "queue",
            "file_name string, landed_at timestamp, place long",
            ["file_name", "landed_at"],
            shelf="unix_micros(landed_at)",
        )
        count_fields = ", ".join(f"{name} long" for name in self._COUNTS)
        self._log = self._table("log", f"batch_no long, {count_fields}", ["batch_no"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        validation_cols = alias_expressions(
            is_valid=IS_VALID, written_id=f"if({IS_REJECTED}, NULL, {EVENT_KEY})"
        )
        key_cols = ("file_name", "line_no", *alias_expressions(line_landed="landed_at"))
        return add_rejection_reasons(stream).select(*key_cols, *validation_cols)

    def apply(self, batch: runner.Batch) -> None:
        lines = self._lines.upsert(batch.rows.distinct(), batch.label).read()
        lines_by_file = lines.groupBy("file_name")
        with cached(
            lines_by_file.agg(*alias_expressions(landed_at="min(line_landed)"))
        ) as landing_times:
            existing_times = self._files.lookup(landing_times.select("file_name"))
            times_by_file = landing_times.union(existing_times).groupBy("file_name")
            incoming_files = self._files.upsert(
                times_by_file.agg(*alias_expressions(landed_at="min(landed_at)"))
            ).read()
        start_position, start_micros = self._first_affected(incoming_files)
        queued = self._queue.upsert(
            self._admit(incoming_files, start_position, start_micros), batch.label
        ).read()
        batch_no_expr = f"place DIV {self.files_per_batch} AS batch_no"
        files = queued.filter("place IS NOT NULL").selectExpr(
            "file_name", batch_no_expr
        )
        counts = (
            salted_join(
                self._lines.read(from_shelf=start_micros),
                files,
                ["file_name"],
                ["line_no"],
            )
            .groupBy("batch_no")
            .agg(*alias_expressions(**self._COUNTS))
        )
        self._log.upsert(counts, batch.label)

    def read(self) -> DataFrame:
        return self._log.read()

    def _first_affected(self, incoming_files: DataFrame) -> tuple[int, int | None]:
        """Return the start position and epoch micros of the last batch before `incoming_files`."""
        (oldest_micros,) = incoming_files.selectExpr(
            f"coalesce(unix_micros(min(landed_at)), {2**62})"
        ).first()
        is_batch_start = f"place % {self.files_per_batch} = 0 AND unix_micros(landed_at) < {oldest_micros}"
        for lookback in self._REACHES:
            recent_files = self._queue.read(
                from_shelf=lookback and oldest_micros - to_micros(lookback)
            )
            batch_starts = recent_files.filter(is_batch_start)
            start_position, start_micros = batch_starts.selectExpr(
                "max(place)", "unix_micros(max(landed_at))"
            ).first()
            if start_position is not None:
                return start_position, start_micros
        return 0, None

    def _admit(
        self, incoming_files: DataFrame, start_position: int, start_micros: int | None
    ) -> DataFrame:
        """Return the queue from `start_position` on, renumbered to include `incoming_files`."""
        queued = self._queue.read(from_shelf=start_micros).filter(
            f"place >= {start_position}"
        )
        entries = incoming_files.union(queued.drop("place"))
        flagged = entries.distinct().selectExpr(
            "*", "landed_at = min(landed_at) OVER (PARTITION BY file_name) AS holds"
        )
        landing_window = SlicedWindow(entries, [], ["landed_at", "file_name"])
        return landing_window.add(
            flagged, count=running_aggregate("sum", "int(holds)")
        ).selectExpr(
            *entries.columns, f"if(holds, {start_position} + count - 1, NULL) AS place"
        )


def stream_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return rejection counts per landing hour and reason, with alerts."""
    view = RejectRates(spark, create_workspace(spark, "reject-rates"))
    return view.catch_up(WIRE_EVENTS.stream(spark, data_dir))


def stream_sliding_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return distinct event counts per type in sliding one-hour windows."""
    view = SlidingTraffic(spark, create_workspace(spark, "sliding-traffic"))
    return view.catch_up(WIRE_EVENTS.stream(spark, data_dir))


def stream_batch_counts(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the feed and return input, valid, rejected and written row counts per file batch."""
    view = BatchCounts(spark, create_workspace(spark, "batch-counts"), files_per_batch)
    return view.catch_up(WIRE_EVENTS.stream(spark, data_dir))
