"""A table stored as a snapshot plus the changes committed after it."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from eventquay.storage.commits import Commit, CommitFolder

# A snapshot's label records which changes it includes: `before-12` covers those numbered below 12.
_SNAPSHOT_LABEL_PREFIX = "before-"


@dataclass(frozen=True)
class TableState:
    """An optional snapshot and the pending changes not yet included in it."""

    snapshot: Commit | None
    pending: list[Commit]


class ChangeLog:
    """The `snapshots` and `changes` of the table at `path`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        snapshot_options: Mapping[str, str],
    ):
        self.snapshots = CommitFolder(
            spark, f"{path}/snapshots", schema, snapshot_options
        )
        self.changes = CommitFolder(spark, f"{path}/changes", schema)

    def state(self, before: Commit | None = None) -> TableState:
        """Return the current table state, or the state just `before` the given change."""
        snapshot = self.snapshots.latest(
            lambda commit: before is None
            or _first_pending_commit(commit) <= before.number
        )
        pending = self.changes.commits(after=_first_pending_commit(snapshot) - 1)
        return TableState(
            snapshot, [c for c in pending if not before or c.number < before.number]
        )

    def pending_count(self) -> int:
        """Count changes since the snapshot from commit numbers alone, including failed attempts."""
        latest = self.changes.latest()
        return (
            latest.number + 1 - _first_pending_commit(self.snapshots.latest())
            if latest
            else 0
        )

    def reserve_snapshot(self, state: TableState) -> Commit:
        """Reserve a commit for a snapshot that replaces `state`. Later changes stay pending."""
        boundary = (
            state.pending[-1].number + 1
            if state.pending
            else _first_pending_commit(state.snapshot)
        )
        return self.snapshots.reserve(f"{_SNAPSHOT_LABEL_PREFIX}{boundary}")

    def superseded_by(self, snapshot: Commit) -> list[Commit]:
        """Return the snapshots older than `snapshot` and the changes it includes.

        The latest change is always excluded: it determines the next commit number, and its batch
        may be replayed.
        """
        older_snapshots = [
            commit
            for commit in self.snapshots.commits()
            if commit.number < snapshot.number
        ]
        changes = self.changes.commits()[:-1]
        return older_snapshots + [
            commit
            for commit in changes
            if commit.number < _first_pending_commit(snapshot)
        ]


def _first_pending_commit(snapshot: Commit | None) -> int:
    return int(snapshot.label.removeprefix(_SNAPSHOT_LABEL_PREFIX)) if snapshot else 0
