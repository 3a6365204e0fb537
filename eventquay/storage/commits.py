"""Atomic Parquet writes.

Every write goes to a new numbered folder and becomes visible only once Spark has written its
`_SUCCESS` marker. No data is overwritten, renamed or deleted, so this also works on object stores,
failed writes need no cleanup, and readers of earlier commits are unaffected.

A small index file lists the most recent folders, so write cost is independent of the number of
earlier commits. The index is only an optimization: if it is missing, partially written or doesn't
go back far enough, a directory listing is used instead.
"""

import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from itertools import takewhile
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventquay.storage import filesystem

# Number of recent commits that can be found without a directory listing and looked up by label.
RECENT_COMMITS = 1024

_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_COMMIT_FOLDER_PATTERN = re.compile(r"(\d{10})_([A-Za-z0-9-]*)_[0-9a-f]{8}")


@dataclass(frozen=True)
class Commit:
    """A single write. Its `label` is an idempotency key that lets retries skip completed work."""

    number: int
    label: str
    path: str

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


@dataclass(frozen=True)
class WriteResult:
    """The result of a write, used to read back only the rows it committed."""

    spark: SparkSession
    commit: Commit
    schema: StructType | str

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.commit.path)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that Catalyst knows is empty and can optimize out of joins and unions."""
    row_type = (
        schema.simpleString() if isinstance(schema, StructType) else f"struct<{schema}>"
    )
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS {row_type}) AS row) WHERE false"
    )


class CommitFolder:
    """A folder of commits, read in full as a log or at its latest commit as a versioned table.

    Commit numbers reflect write order as long as there are no concurrent writers. `options` are
    passed to the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._options = {_SUCCESS_MARKER_OPTION: "true", **(options or {})}
        self._shortcut = f"{path}/_recent.json"

    def write(
        self, rows: DataFrame, label: str = "", partition_by: Sequence[str] = ()
    ) -> Commit:
        """Write `rows` as the next commit, unless a commit with the non-empty `label` exists."""
        return self.find(label) or self.fill(self.reserve(label), rows, partition_by)

    def reserve(self, label: str = "") -> Commit:
        """Reserve the next commit's folder, so the caller can add sidecar files to it."""
        attempts = self._recent()
        number = attempts[-1].number + 1 if attempts else 0
        name = f"{number:010d}_{label}_{uuid4().hex[:8]}"
        if not _COMMIT_FOLDER_PATTERN.fullmatch(name):
            raise ValueError(
                f"a label has only letters, digits and hyphens, not {label!r}"
            )
        names = [*(attempt.name for attempt in attempts), name][-RECENT_COMMITS:]
        filesystem.overwrite(self.spark, self._shortcut, json.dumps(names).encode())
        return Commit(number, label, f"{self.path}/{name}")

    def fill(
        self, commit: Commit, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> Commit:
        """Write `rows` to a reserved commit, completing it."""
        writer = rows.write.options(**self._options)
        writer.parquet(
            commit.path, mode="append", partitionBy=list(partition_by) or None
        )
        return commit

    def find(self, label: str) -> Commit | None:
        """Return the completed commit with the non-empty `label`, searching only recent commits."""
        matches = (
            (commit for commit in self._recent() if commit.label == label)
            if label
            else ()
        )
        return next(filter(self._is_complete, matches), None)

    def latest(
        self, predicate: Callable[[Commit], bool] | None = None
    ) -> Commit | None:
        """Return the latest completed commit that satisfies the optional `predicate`, or None."""
        return next(
            filter(self._is_complete, filter(predicate, self._newest_first())), None
        )

    def commits(self, after: int = -1) -> list[Commit]:
        """Return the completed commits numbered above `after`, oldest first."""
        later_commits = takewhile(
            lambda commit: commit.number > after, self._newest_first()
        )
        return list(filter(self._is_complete, later_commits))[::-1]

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the given `commits`, or all completed commits by default."""
        commits = self.commits() if commits is None else commits
        if not commits:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(commit.path for commit in commits)
        )

    def read_latest(self) -> DataFrame:
        """Read only the latest completed commit."""
        latest = self.latest()
        return self.read([latest] if latest else [])

    def _newest_first(self) -> Iterator[Commit]:
        """Yield all commit attempts, listing the folder only once the recent ones are exhausted."""
        recent = self._recent()
        yield from reversed(recent)
        if len(recent) >= RECENT_COMMITS:
            all_attempts = self._parsed(filesystem.list_names(self.spark, self.path))
            yield from (
                commit
                for commit in reversed(all_attempts)
                if commit.number < recent[0].number
            )

    def _recent(self) -> list[Commit]:
        with suppress(Py4JJavaError, ValueError):
            if filesystem.exists(self.spark, self._shortcut):
                return self._parsed(
                    json.loads(filesystem.read_text(self.spark, self._shortcut))
                )
        return self._parsed(filesystem.list_names(self.spark, self.path))[
            -RECENT_COMMITS:
        ]

    def _parsed(self, names: list[str]) -> list[Commit]:
        matches = map(_COMMIT_FOLDER_PATTERN.fullmatch, names)
        return [Commit(int(m[1]), m[2], f"{self.path}/{m[0]}") for m in matches if m]

    def _is_complete(self, commit: Commit) -> bool:
        return filesystem.exists(self.spark, f"{commit.path}/_SUCCESS")


def publish(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` as the latest version of the table at `path` and read them back."""
    versions = CommitFolder(rows.sparkSession, path, rows.schema)
    return versions.read([versions.write(rows, partition_by=partition_by)])


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest completed version of a table written by `publish`."""
    latest = CommitFolder(spark, path, StructType()).latest()
    if not latest:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return spark.read.parquet(latest.path)
