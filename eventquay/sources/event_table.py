"""Merge-on-read Parquet event table that keeps the latest arrival for each event id.

    _table.json      the declared schema and the path of the seed data
    changes/         one commit per upsert, with each event's latest delivery in that batch
    snapshots/       the table as of a given upsert, partitioned by event date

Each row stores its arrival, so the result does not depend on how deliveries were batched or on
the order in which the batches were applied.
"""

import json
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventquay.functions.rules import Rules
from eventquay.functions.utc import timestamp_literal, utc_date
from eventquay.operators.key_filter import is_large, might_contain, might_be_duplicate
from eventquay.operators.ranking import newest
from eventquay.operators.upsert import latest_by_key
from eventquay.schema import (
    ARRIVAL,
    ARRIVAL_TYPE,
    EVENT_COLUMN_TYPES,
    EVENT_COLUMNS,
    EVENT_DATE,
    EVENT_KEY,
)
from eventquay.sources.datasets import STORED_EVENTS
from eventquay.sources.snapshot import PARQUET_WRITE_OPTIONS, Snapshot
from eventquay.storage import filesystem
from eventquay.storage.change_log import ChangeLog, TableState
from eventquay.storage.commits import Commit, WriteResult

# One hour of upserts at the default trigger interval.
COMPACT_AFTER_UPSERTS = 720

_ROW_COLUMNS = (*EVENT_COLUMNS, ARRIVAL, EVENT_DATE)
_SCHEMA = (
    f"{STORED_EVENTS.schema}, {ARRIVAL} {ARRIVAL_TYPE.simpleString()},"
    f" deliveries bigint, newest_time timestamp, {EVENT_DATE} date"
)


class EventTable:
    """The 15-column event table at `path`.

    Supports any number of readers, a single writer, and one `compact` concurrent with upserts.
    Streams compact whenever `compact_after` upserts are pending, or never if it is 0.
    """

    def __init__(
        self, spark: SparkSession, path: str, compact_after: int = COMPACT_AFTER_UPSERTS
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.compact_after = compact_after
        self._log = ChangeLog(spark, self.path, _SCHEMA, PARQUET_WRITE_OPTIONS)
        self._definition = f"{self.path}/_table.json"

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return filesystem.exists(self.spark, self._definition)

    def create(self, seed_path: str | None = None) -> "EventTable":
        """Create the table if it does not exist, and validate its schema.

        A new table is empty, or seeded with the events in the Parquet data at `seed_path`. The
        seed files are not copied, so they must stay in place until the first compaction.
        """
        if not self.exists():
            definition = {"columns": STORED_EVENTS.schema, "starting_from": seed_path}
            filesystem.write_text(self.spark, self._definition, json.dumps(definition))
        columns = self._read_definition()["columns"]
        if columns != STORED_EVENTS.schema:
            raise TypeError(f"the table at {self.path} has other columns: {columns}")
        return self

    def storage_rules(self) -> Rules:
        """Return no extra rules, as Parquet can store any event that passes the common ones."""
        return {}

    def read(self) -> DataFrame:
        """Read the current events."""
        return self.rows().select(*EVENT_COLUMNS)

    def rows(
        self, matching: DataFrame | None = None, before: WriteResult | None = None
    ) -> DataFrame:
        """Read the events with `arrival` and `event_date`, as of now or just `before` an upsert.

        If `matching` is given, only its event ids are returned. Events that were bulk-loaded
        rather than delivered have a null arrival, so any delivery replaces them.
        """
        return self._merge(self._log.state(before and before.commit), matching)

    def with_deliveries(self) -> DataFrame:
        """Return `rows` with each event's `deliveries` count and max event time, `newest_time`.

        Both are null for an event that was only bulk-loaded, and survive compaction and cleanup.
        """
        return self._folded(self._log.state())

    def count(self) -> int:
        """Return the number of events."""
        return self.read().count()

    def newest(self, k: int = 5) -> DataFrame:
        """Return the `k` latest events by event time, breaking ties by ascending id."""
        return newest(self.read(), k)

    def of_session(self, session_id: str | None) -> DataFrame:
        """Return the events of one session, skipping row groups that do not contain it."""
        return self.read().filter(F.col("session_id") == session_id)

    def of_category(self, category: str | None) -> DataFrame:
        """Return the events of one product category, skipping other categories' Parquet pages."""
        return self.read().filter(F.col("product_category") == category)

    def between(self, start: datetime, end: datetime) -> DataFrame:
        """Return the events from `start` (inclusive) to `end` (exclusive).

        Snapshot partitions outside those dates are pruned. Pending upserts are merged before they
        are filtered, because an update may have moved its event out of the range.
        """
        start_ts = timestamp_literal(start)
        end_ts = timestamp_literal(end)
        in_range = (F.col("timestamp") >= start_ts) & (F.col("timestamp") < end_ts)
        partition_filter = F.col(EVENT_DATE).between(
            utc_date(start_ts), utc_date(end_ts)
        )
        return self.rows().filter(partition_filter & in_range).select(*EVENT_COLUMNS)

    def upsert(
        self, events: DataFrame, label: str = "", repeats: Column | None = None
    ) -> WriteResult:
        """Upsert typed `events`. The write is atomic, and idempotent per `label`.

        `events` must have an `arrival` and may contain duplicate ids. One row per id is written.
        Extra columns are kept in the commit for auditing, but are not part of the table.

        For a large batch, pass the `might_be_duplicate` predicate for its ids as `repeats`. Rows
        that do not match it are then written without a shuffle.
        """
        repeats = F.lit(True) if repeats is None else repeats
        latest = latest_by_key(
            _validate_schema(events).filter(repeats),
            [EVENT_KEY],
            ARRIVAL,
            deliveries="count(*)",
            newest_time="max(timestamp)",
        )
        delivery_stats = {"deliveries": F.expr("1L"), "newest_time": F.col("timestamp")}
        rows = _with_table_columns(
            latest.unionByName(events.filter(~repeats).withColumns(delivery_stats))
        )
        return WriteResult(
            self.spark, self._log.changes.write(rows, label), rows.schema
        )

    def replace(self, events: DataFrame) -> WriteResult:
        """Atomically overwrite the table with `events`, which must have one row per id."""
        rows = _with_table_columns(_validate_schema(events))
        commit = self._log.reserve_snapshot(self._log.state())
        self._snapshot(commit).write(rows)
        return WriteResult(self.spark, commit, rows.schema)

    def pending_upserts(self) -> int:
        """Return the number of upserts that readers must merge until the next compaction."""
        return self._log.pending_count()

    def tidy(self) -> None:
        """Compact the table if pending upserts have reached a nonzero `compact_after` threshold."""
        if 0 < self.compact_after <= self.pending_upserts():
            self.compact()

    def compact(self) -> None:
        """Merge the pending upserts into a new snapshot, rewriting only the affected partitions.

        The old snapshot stays current until the new one is complete, so a failed run is safe to
        retry.
        """
        state = self._log.state()
        if state.pending or not state.snapshot:
            self._rewrite(state, F.lit(False))

    def delete(self, condition: Column) -> None:
        """Atomically delete the events that match `condition`, compacting the table as well."""
        self._rewrite(self._log.state(), F.coalesce(condition, F.lit(False)))

    def obsolete_folders(self) -> list[str]:
        """List the snapshot and upsert folders that current readers no longer need.

        The table never deletes them: its owner decides how long to retain them for older readers
        and audits.
        """
        latest = self._log.snapshots.latest()
        if not latest:
            return []
        referenced_snapshots = self._snapshot(latest).borrowed()
        return [
            commit.path
            for commit in self._log.superseded_by(latest)
            if commit.name not in referenced_snapshots
        ]

    def _read_definition(self) -> dict:
        if not self.exists():
            raise FileNotFoundError(f"there is no event table at {self.path}")
        return json.loads(filesystem.read_text(self.spark, self._definition))

    def _snapshot(self, commit: Commit) -> Snapshot:
        return Snapshot(self._log.snapshots, commit)

    def _settled(self, state: TableState) -> DataFrame:
        """Read the base rows from the snapshot or seed data, without the pending upserts."""
        if state.snapshot:
            return self._snapshot(state.snapshot).read()
        empty = self._log.snapshots.read([])
        if seed_path := self._read_definition()["starting_from"]:
            seed_rows = _with_table_columns(
                self.spark.read.schema(STORED_EVENTS.schema).parquet(seed_path)
            )
            return empty.unionByName(seed_rows, allowMissingColumns=True)
        return empty

    def _merge(self, state: TableState, matching: DataFrame | None) -> DataFrame:
        """Return the base rows with the pending upserts applied.

        The merge needs only anti-joins, so base rows are not shuffled for a small change set.
        For a large one, only the rows of events that may have multiple versions are shuffled.
        """

        def filter_matching(df: DataFrame) -> DataFrame:
            return df if matching is None else df.join(matching, EVENT_KEY, "left_semi")

        base = self._settled(state).select(*_ROW_COLUMNS)
        if not state.pending:
            return filter_matching(base)
        changes = self._log.changes.read(state.pending).select(*_ROW_COLUMNS)
        maybe_changed = F.lit(True)
        maybe_duplicate = F.lit(len(state.pending) > 1)
        if matching is None and is_large(changes):
            maybe_changed = might_contain(EVENT_KEY, changes)
            maybe_duplicate &= might_be_duplicate(EVENT_KEY, changes)
        if state.snapshot:
            changes = _drop_superseded(changes, base, self._snapshot(state.snapshot))
        changes = filter_matching(changes)
        latest = latest_by_key(changes.filter(maybe_duplicate), [EVENT_KEY], ARRIVAL)
        unchanged = (
            filter_matching(base)
            .filter(maybe_changed)
            .join(changes, EVENT_KEY, "left_anti")
        )
        single_version_rows = base.filter(~maybe_changed).unionByName(
            changes.filter(~maybe_duplicate)
        )
        return unchanged.unionByName(latest).unionByName(single_version_rows)

    def _folded(self, state: TableState) -> DataFrame:
        """Apply pending upserts like `_merge`, also accumulating each event's delivery statistics.

        Events with only one version pass through without a shuffle.
        """
        base = self._settled(state)
        changes = self._log.changes.read(state.pending)
        maybe_duplicate = (
            might_be_duplicate(EVENT_KEY, base, changes)
            if is_large(changes)
            else F.lit(True)
        )
        single_version_rows = base.unionByName(changes).filter(~maybe_duplicate)
        base = base.filter(maybe_duplicate)
        changes = changes.filter(maybe_duplicate)
        matched_base = base.join(changes, EVENT_KEY, "left_semi")
        versions = matched_base.selectExpr("*", "false AS is_change").unionByName(
            changes.selectExpr("*", "true AS is_change")
        )
        latest = latest_by_key(
            versions.withColumnsRenamed(
                {"deliveries": "counted", "newest_time": "time_seen"}
            ),
            [EVENT_KEY],
            f"struct({ARRIVAL}, is_change)",
            deliveries="sum(counted)",
            newest_time="max(time_seen)",
        )
        unchanged = base.join(changes, EVENT_KEY, "left_anti")
        return unchanged.union(latest.select(base.columns)).unionByName(
            single_version_rows
        )

    def _rewrite(self, state: TableState, delete_condition: Column) -> None:
        merged = self._folded(state)
        reused_partitions = state.snapshot and self._snapshot(state.snapshot).lendable(
            self._touched(state, delete_condition)
        )
        self._snapshot(self._log.reserve_snapshot(state)).write(
            merged.filter(~delete_condition), reused_partitions
        )

    def _touched(self, state: TableState, delete_condition: Column) -> set[str]:
        """Return the old and new partition dates of changed or deleted events.

        There is at most one value per calendar day, so the result is safe to collect.
        """
        base = self._settled(state)
        changes = self._log.changes.read(state.pending)
        affected_base = base.join(changes, EVENT_KEY, "left_semi").union(
            base.filter(delete_condition)
        )
        dates = (
            affected_base.select(EVENT_DATE)
            .union(changes.select(EVENT_DATE))
            .distinct()
        )
        return {date for (date,) in dates.selectExpr(f"string({EVENT_DATE})").collect()}


def _validate_schema(events: DataFrame) -> DataFrame:
    """Return `events`, raising TypeError if a table column is missing or has the wrong type."""
    actual_types = {field.name: field.dataType for field in events.schema}
    if invalid_columns := [
        name
        for name, data_type in EVENT_COLUMN_TYPES.items()
        if actual_types.get(name) != data_type
    ]:
        raise TypeError(
            f"columns missing or of the wrong type: {', '.join(invalid_columns)}"
        )
    return events


def _with_table_columns(events: DataFrame) -> DataFrame:
    """Add the `event_date` partition column, and a null `arrival` if that column is missing."""
    if ARRIVAL not in events.columns:
        events = events.withColumn(
            ARRIVAL, F.expr(f"CAST(NULL AS {ARRIVAL_TYPE.simpleString()})")
        )
    return events.withColumn(EVENT_DATE, utc_date("timestamp"))


def _drop_superseded(
    changes: DataFrame, base: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Drop the `changes` for which `snapshot` already holds a later delivery.

    Only `base` rows that landed at or after the oldest change can supersede one. There are usually
    none, which the snapshot's latest landing time shows without opening any of its data files.
    """
    min_landed_at = changes.selectExpr(f"min({ARRIVAL}.landed_at)").scalar()
    recent = base.filter(F.col(f"{ARRIVAL}.landed_at") >= min_landed_at)
    if (latest_landing_micros := snapshot.newest_landing()) is not None:
        recent = recent.filter(F.unix_micros(min_landed_at) <= latest_landing_micros)
    base_arrivals = recent.selectExpr(
        f"{EVENT_KEY} AS rival_key", f"{ARRIVAL} AS rival"
    )
    return changes.join(
        base_arrivals, F.expr(f"{EVENT_KEY} = rival_key AND rival > {ARRIVAL}"), "anti"
    )
