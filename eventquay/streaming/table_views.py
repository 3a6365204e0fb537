"""Streaming views of the event table, maintained from a feed of inserts, duplicates and updates."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from eventquay.functions.expressions import alias_expressions
from eventquay.functions.measures import MONEY_TYPE
from eventquay.functions.rules import has_event_id
from eventquay.functions.utc import utc_hour
from eventquay.operators.screening import get_accepted_events
from eventquay.operators.upsert import get_accepted_deliveries
from eventquay.plans.sales.categories import CATEGORY_MEASURES
from eventquay.schema import ARRIVAL, EVENT_COLUMN_TYPES, EVENT_KEY
from eventquay.sources.datasets import STORED_EVENTS, WIRE_EVENTS
from eventquay.sources.event_table import EventTable
from eventquay.sources.keyed_table import bucketed_sort_key_sql
from eventquay.storage.commits import CommitFolder
from eventquay.storage.workspace import cached, create_workspace, clear_sort_order
from eventquay.streaming.runner import Batch
from eventquay.streaming.views import IS_NEW, LiveView, with_batch_time


class _IncrementalAggregate(LiveView):
    """An aggregate to which each event contributes an `entry` that later deliveries may update.

    A stateful aggregation computes each event's entry, and a ledger table records the entry last
    applied. Totals are updated incrementally and never recomputed. Only previously seen events
    whose entry may have changed are looked up in the ledger; new events and duplicates need no
    read. The ledger is clustered by the day an event was first seen, so a few corrections read
    only the matching pages, and many read only the matching days.

    The Parquet snapshot at `starting_from` is added to the stream once, in the first batch.
    """

    _LEDGER_KEY = (EVENT_KEY, "first_day")
    _SEEN = {"is_new": IS_NEW, "first_day": "unix_seconds(min(seen_at)) DIV 86400"}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        starting_from: str | None,
        entry_type: str,
    ):
        super().__init__(spark, folder)
        self.starting_from = starting_from
        self._ledger = self._table(
            "ledger",
            f"event_id string, first_day long, counted {entry_type}",
            self._LEDGER_KEY,
            shelf=bucketed_sort_key_sql("first_day", EVENT_KEY),
        )

    def apply(self, batch: Batch) -> None:
        with cached(clear_sort_order(batch.rows)) as events:
            candidates = events.filter("NOT is_new AND may_differ")
            existing_entries = self._ledger.lookup(candidates.select(*self._LEDGER_KEY))
            changed = candidates.join(existing_entries, [*self._LEDGER_KEY]).filter(
                "NOT entry <=> counted"
            )
            with cached(changed) as corrections:
                upserts = events.filter("is_new").unionByName(
                    corrections.drop("counted")
                )
                additions = upserts.selectExpr("entry", "1 AS sign")
                self._publish(
                    additions.union(corrections.selectExpr("counted", "-1")),
                    batch.label,
                )
                ledger_rows = upserts.filter(has_event_id()).selectExpr(
                    *self._LEDGER_KEY, "entry counted"
                )
                self._ledger.upsert(ledger_rows, batch.label)

    @abstractmethod
    def _publish(self, deltas: DataFrame, label: str) -> None:
        """Update the totals, adding each `entry` with `sign` 1 and retracting each with -1."""

    def _with_starting_events(self, deliveries: DataFrame, *columns: str) -> DataFrame:
        incoming = with_batch_time(deliveries).selectExpr("*", "batch_time AS seen_at")
        if not self.starting_from:
            return incoming
        snapshot = with_batch_time(
            STORED_EVENTS.stream_path(self.spark, self.starting_from)
        )
        time_cols = ("batch_time", "least(ingestion_timestamp, batch_time) AS seen_at")
        return incoming.unionByName(
            snapshot.selectExpr(*columns, *time_cols), allowMissingColumns=True
        )


class RunningCount(_IncrementalAggregate):
    """Running row count by landing hour for a table initialized from `starting_from`.

    Each event is counted once, in the hour of its earliest accepted delivery. If an earlier
    delivery arrives out of order, the event moves to that hour. Snapshot events have a null hour.
    """

    def __init__(
        self, spark: SparkSession, folder: str, starting_from: str | None = None
    ):
        super().__init__(
            spark, folder, starting_from, "struct<hour: timestamp, events: int>"
        )
        self._counts = CommitFolder(
            spark,
            f"{folder}/counts",
            "landed_hour timestamp, new_events long, stored_count long",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        deliveries = get_accepted_events(stream).withColumn(
            "hour", utc_hour("landed_at")
        )
        # Add a placeholder key per hour so that hours with no new events still appear.
        keyed = deliveries.selectExpr(
            "landed_at",
            "hour",
            f"stack(2, {EVENT_KEY}, NULL, NULL, hour) ({EVENT_KEY}, own_hour)",
        )
        return (
            self._with_starting_events(keyed, EVENT_KEY)
            .groupBy(EVENT_KEY, "own_hour")
            .agg(
                *alias_expressions(
                    **self._SEEN,
                    is_stored="any(hour IS NULL)",
                    first_hour="min(hour)",
                    has_moved="min_by(batch_time, landed_at) = current_timestamp()",
                )
            )
            .selectExpr(
                EVENT_KEY,
                *self._SEEN,
                "has_moved AND NOT is_stored AS may_differ",
                "struct(if(is_stored, NULL, first_hour) hour, int(own_hour IS NULL) events) entry",
            )
        )

    def read(self) -> DataFrame:
        return self._counts.read_latest().filter("landed_hour IS NOT NULL")

    def _publish(self, deltas: DataFrame, label: str) -> None:
        existing_counts = self._counts.read_latest().drop("stored_count")
        hourly_counts = (
            existing_counts.union(
                deltas.selectExpr("entry.hour", "sign * entry.events")
            )
            .groupBy("landed_hour")
            .agg(*alias_expressions(new_events="sum(new_events)"))
        )
        # An unpartitioned window is safe here: it has one row per hour regardless of event volume.
        running_total = "sum(new_events) OVER (ORDER BY landed_hour NULLS FIRST)"
        self._counts.write(
            hourly_counts.select("*", *alias_expressions(stored_count=running_total)),
            label,
        )


class CategoryTotals(_IncrementalAggregate):
    """Category totals for a table initialized from `starting_from` and upserted from a feed.

    Each batch adds the contributions of its rows and retracts those of the rows they overwrite.
    """

    _COUNTED = (
        "product_category",
        "event_type",
        "price",
        "quantity",
        "discount_applied",
    )
    _SCHEMA = (
        f"product_category string, event_count long, units_bought long, revenue {MONEY_TYPE},"
        " discounted_events long"
    )

    def __init__(
        self, spark: SparkSession, folder: str, starting_from: str | None = None
    ):
        fields = (
            f"{name}: {EVENT_COLUMN_TYPES[name].simpleString()}"
            for name in self._COUNTED
        )
        super().__init__(spark, folder, starting_from, f"struct<{', '.join(fields)}>")
        self._totals = CommitFolder(spark, f"{folder}/totals", self._SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        columns = (EVENT_KEY, f"struct({', '.join(self._COUNTED)}) AS version")
        deliveries = get_accepted_deliveries(stream).selectExpr(*columns, ARRIVAL)
        return (
            self._with_starting_events(deliveries, *columns)
            .groupBy(EVENT_KEY)
            .agg(
                *alias_expressions(
                    **self._SEEN,
                    may_differ="NOT min(version) <=> max(version)",
                    entry=f"max_by(version, struct({ARRIVAL}))",
                )
            )
        )

    def read(self) -> DataFrame:
        return self._totals.read_latest()

    def _publish(self, deltas: DataFrame, label: str) -> None:
        by_sign = deltas.select("sign", "entry.*").groupBy("product_category", "sign")
        subtotals = by_sign.agg(*alias_expressions(**CATEGORY_MEASURES)).unionByName(
            self.read().selectExpr("*", "1 AS sign")
        )
        signed_sums = {
            name: f"sum(if(sign > 0, {name}, -{name}))" for name in CATEGORY_MEASURES
        }
        totals = subtotals.groupBy("product_category").agg(
            *alias_expressions(**signed_sums)
        )
        self._totals.write(totals.filter("event_count > 0"), label)


class LateOverwrites(LiveView):
    """Upserts a feed with no lateness limit and reports events whose timestamp moved backward."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = EventTable(spark, f"{folder}/events").create()
        self._tables.append(self.table)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_accepted_deliveries(stream)

    def apply(self, batch: Batch) -> None:
        self.table.upsert(batch.rows, batch.label)

    def read(self) -> DataFrame:
        late_overwrites = self.table.with_deliveries().filter("timestamp < newest_time")
        return late_overwrites.selectExpr(
            EVENT_KEY,
            "timestamp AS stored_time",
            "newest_time",
            "price",
            f"{ARRIVAL}.landed_at",
        )


def stream_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the event table's running row count by landing hour."""
    snapshot_path = STORED_EVENTS.path(data_dir)
    view = RunningCount(spark, create_workspace(spark, "running-count"), snapshot_path)
    return view.catch_up(WIRE_EVENTS.stream(spark, data_dir))


def stream_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed on top of the stored events and return the updated category totals."""
    snapshot_path = STORED_EVENTS.path(data_dir)
    view = CategoryTotals(
        spark, create_workspace(spark, "category-totals"), snapshot_path
    )
    return view.catch_up(WIRE_EVENTS.stream(spark, data_dir))


def stream_late_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return events overwritten by a later delivery with an older timestamp."""
    view = LateOverwrites(spark, create_workspace(spark, "late-overwrites"))
    return view.catch_up(WIRE_EVENTS.stream(spark, data_dir))
