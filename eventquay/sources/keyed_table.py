"""A Parquet table whose upsert and lookup costs scale with batch size rather than table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from eventquay.functions.expressions import alias_expressions, null_safe_join_condition
from eventquay.operators.upsert import latest_by_key
from eventquay.storage.commits import Commit, CommitFolder, WriteResult
from eventquay.storage.workspace import cached, clear_sort_order

# Compaction threshold. Reads open every pending upsert, so they slow down as upserts accumulate.
MAX_PENDING_UPSERTS = 16

# A lookup filters on up to this many sort keys, or else buckets of 2 ** BUCKET_BITS adjacent ones.
MAX_LOOKUP_RANGES = 256
BUCKET_BITS = 20

_COMMIT, _SHELF = "_commit", "_shelf"

# Parquet skips pages using the sort key's min/max statistics, so small pages make lookups cheap.
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "false",
}


def bucketed_sort_key_sql(bucket: str, *columns: str) -> str:
    """Build SQL for a sort key within the numbered `bucket`, offset by a hash of `columns`."""
    return f"{bucket} * {2**BUCKET_BITS} + pmod(hash({', '.join(columns)}), {2**BUCKET_BITS})"


class KeyedTable:
    """A table with one row per key, where the latest upsert wins. Key matching is null-safe.

    `shelf` is the sort key of each commit: a SQL expression that derives a 64-bit integer from
    some of the key columns. It defaults to a hash of the key. For lookups that cluster in time,
    see `bucketed_sort_key_sql`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        shelf: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self.shelf = shelf or f"xxhash64({', '.join(keys)})"
        storage_schema = f"{schema}, {_COMMIT} bigint, {_SHELF} bigint"
        self._changes = CommitFolder(
            spark, f"{path}/changes", storage_schema, _SMALL_PAGE_OPTIONS
        )
        # A compacted commit is labelled with the first and last change numbers it covers.
        self._merged = CommitFolder(
            spark, f"{path}/merged", storage_schema, _SMALL_PAGE_OPTIONS
        )

    def upsert(self, rows: DataFrame, label: str = "") -> WriteResult:
        """Atomically upsert `rows`, which must be unique by key. Idempotent per `label`."""
        commit = self._changes.find(label)
        if not commit:
            commit = self._changes.reserve(label)
            versioned_df = rows.select(
                "*",
                *alias_expressions(
                    **{_COMMIT: f"{commit.number}L", _SHELF: self.shelf}
                ),
            )
            with cached(clear_sort_order(versioned_df)) as cached_df:
                self._changes.fill(commit, cached_df.orderBy(_SHELF))
        return WriteResult(self.spark, commit, self.schema)

    def has_applied(self, label: str) -> bool:
        """Return whether an upsert with `label` has been committed."""
        return self._changes.find(label) is not None

    def read(self, from_shelf: int | None = None) -> DataFrame:
        """Read the current rows, optionally only those with a sort key of at least `from_shelf`."""
        return self._current(
            "true" if from_shelf is None else f"{_SHELF} >= {from_shelf}L"
        )

    def lookup(self, matching: DataFrame) -> DataFrame:
        """Return the current rows that match a row of `matching`, which is evaluated repeatedly.

        `matching` must contain the key columns used in the sort key, and may contain others. Only
        pages with its sort keys are read, unless they span more than `MAX_LOOKUP_RANGES` buckets.
        """
        if not self._changes.latest():
            return self.read()
        for bits in (0, BUCKET_BITS):
            prefixes_df = matching.selectExpr(
                f"shiftright({self.shelf}, {bits})"
            ).distinct()
            prefixes = prefixes_df.limit(MAX_LOOKUP_RANGES + 1).collect()
            if len(prefixes) <= MAX_LOOKUP_RANGES:
                ranges = [
                    (prefix << bits, (prefix + 1 << bits) - 1) for (prefix,) in prefixes
                ]
                return self._current(_build_range_predicate(ranges), matching)
        return self._current("true", matching)

    def tidy(self) -> None:
        """Compact pending upserts at `MAX_PENDING_UPSERTS`. Safe to run concurrently with upserts.

        Earlier compacted commits are included only while they cover no more upserts than the new
        one. With this size-tiered policy, a row is rewritten once each time the number of upserts
        doubles.
        """
        compacted, pending = self._parts()
        if len(pending) < MAX_PENDING_UPSERTS:
            return
        first = pending[0].number
        last = pending[-1].number
        while (
            compacted
            and first - _parse_commit_range(compacted[-1])[0] <= last - first + 1
        ):
            first = _parse_commit_range(compacted[-1])[0]
            pending.append(compacted.pop())
        latest_df = self._latest(self._changes.read(pending)).orderBy(_SHELF)
        self._merged.write(latest_df, f"{first}-{last}")

    def _parts(self) -> tuple[list[Commit], list[Commit]]:
        """Return the active compacted commits and the pending upserts after them, oldest first."""
        compacted = []
        commit = self._merged.latest()
        while commit:
            compacted.insert(0, commit)
            range_start = _parse_commit_range(commit)[0]
            commit = range_start and self._merged.latest(
                lambda other: _parse_commit_range(other)[1] < range_start
            )
        return compacted, self._changes.commits(
            after=_parse_commit_range(compacted[-1])[1] if compacted else -1
        )

    def _current(
        self, sort_key_predicate: str, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, filtering before merging versions to minimize the shuffle."""

        def read_filtered(commits: list[Commit]) -> DataFrame:
            df = self._changes.read(commits).filter(sort_key_predicate)
            return (
                df
                if matching is None
                else df.join(matching, matching.columns, "left_semi")
            )

        compacted, pending = self._parts()
        active_commits = compacted + pending
        base_df = read_filtered(active_commits[:1]).alias("old")
        updates_df = read_filtered(active_commits[1:])
        if len(active_commits) > 2:
            updates_df = self._latest(updates_df)
        unchanged_df = base_df.join(
            updates_df.alias("new"),
            null_safe_join_condition("old", "new", self.keys),
            "left_anti",
        )
        return unchanged_df.unionByName(updates_df).drop(_COMMIT, _SHELF)

    def _latest(self, versions: DataFrame) -> DataFrame:
        return latest_by_key(versions, self.keys, _COMMIT).select(versions.columns)


def _parse_commit_range(compacted_commit: Commit) -> tuple[int, int]:
    first, last = compacted_commit.label.split("-")
    return int(first), int(last)


def _build_range_predicate(ranges: list[tuple[int, int]]) -> str:
    """Build a balanced OR tree of sort key ranges. Parquet reduces a long IN list to one range."""
    if len(ranges) > 1:
        return f"({_build_range_predicate(ranges[::2])} OR {_build_range_predicate(ranges[1::2])})"
    return (
        "({0} >= {1}L AND {0} <= {2}L)".format(_SHELF, *ranges[0])
        if ranges
        else "false"
    )
