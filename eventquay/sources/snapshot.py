"""Snapshots of the event table, with a layout optimized for its three lookup patterns.

Time range lookups prune partitions by event date. Within a partition, rows are sorted by category
so Parquet page statistics can skip the others. Session ids have too high a cardinality for that,
so they use Bloom filters.
"""

import json
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from eventquay.schema import ARRIVAL, EVENT_DATE
from eventquay.storage import filesystem
from eventquay.storage.commits import Commit, CommitFolder

# Each earlier snapshot that partitions are inherited from adds a scan to every query plan.
MAX_LENDERS = 8

# Adaptive sizing shrinks each row group's Bloom filter from 1 MB to fit its distinct sessions.
PARQUET_WRITE_OPTIONS = {
    "parquet.bloom.filter.enabled#session_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#session_id": "9",
}

_INHERITED_PARTITIONS_FILE = "_borrowed.json"
_LATEST_LANDING_FILE = "_newest_landing.json"

# Maps a snapshot folder name to the ISO event dates whose partitions are stored there.
DatesByFolder = dict[str, list[str]]


class Snapshot:
    """A single commit in the `snapshots` folder.

    Unchanged date partitions can be inherited from earlier snapshots instead of being rewritten.
    """

    def __init__(self, snapshots: CommitFolder, commit: Commit):
        self.spark = snapshots.spark
        self.snapshots = snapshots
        self.commit = commit

    def write(self, rows: DataFrame, inherited: DatesByFolder | None = None) -> None:
        """Write `rows` to the reserved commit, excluding the `inherited` date partitions."""
        if inherited:
            self._write_note(_INHERITED_PARTITIONS_FILE, inherited)
            date_literals = ", ".join(
                f"DATE'{date}'" for dates in inherited.values() for date in dates
            )
            rows = rows.filter(f"{EVENT_DATE} NOT IN ({date_literals})")
        observation = Observation()
        max_landed_at = F.expr(
            f"coalesce(max(unix_micros({ARRIVAL}.landed_at)), 0) AS newest"
        )
        # Rebalancing keeps the file count per date low but splits skewed dates across tasks.
        sorted_df = (
            rows.hint("rebalance", EVENT_DATE)
            .observe(observation, max_landed_at)
            .sortWithinPartitions(EVENT_DATE, "product_category", "timestamp")
        )
        self.snapshots.fill(self.commit, sorted_df, [EVENT_DATE])
        self._write_note(_LATEST_LANDING_FILE, observation.get["newest"])

    def read(self) -> DataFrame:
        """Read all rows, including inherited partitions. Date filters prune partitions."""
        dfs = [self.snapshots.read([self.commit])]
        for name, dates in self.borrowed().items():
            base_path = f"{self.snapshots.path}/{name}"
            reader = self.spark.read.schema(self.snapshots.schema).option(
                "basePath", base_path
            )
            dfs.append(
                reader.parquet(*(f"{base_path}/{EVENT_DATE}={date}" for date in dates))
            )
        return reduce(DataFrame.unionByName, dfs)

    def borrowed(self) -> DatesByFolder:
        """Return the date partitions inherited from earlier snapshots."""
        return self._read_note(self.commit.name, _INHERITED_PARTITIONS_FILE) or {}

    def lendable(self, changed_dates: set[str]) -> DatesByFolder:
        """Return the partitions the next snapshot can inherit, from the folders with the most."""
        partitions = filesystem.list_names(self.spark, self.commit.path)
        own_dates = [name.removeprefix(f"{EVENT_DATE}=") for name in partitions]
        candidates = [
            (name, unchanged_dates)
            for name, dates in {**self.borrowed(), self.commit.name: own_dates}.items()
            if (unchanged_dates := sorted(set(dates) - changed_dates))
        ]
        return dict(
            sorted(candidates, key=lambda candidate: -len(candidate[1]))[:MAX_LENDERS]
        )

    def newest_landing(self) -> int | None:
        """Return an upper bound on `landed_at` in epoch microseconds, or None if unknown."""
        folders = [self.commit.name, *self.borrowed()]
        landing_times = [
            self._read_note(name, _LATEST_LANDING_FILE) for name in folders
        ]
        return None if None in landing_times else max(landing_times)

    def _write_note(self, file_name: str, content: object) -> None:
        filesystem.write_text(
            self.spark, f"{self.commit.path}/{file_name}", json.dumps(content)
        )

    def _read_note(self, folder: str, file_name: str):
        path = f"{self.snapshots.path}/{folder}/{file_name}"
        if not filesystem.exists(self.spark, path):
            return None
        return json.loads(filesystem.read_text(self.spark, path))
