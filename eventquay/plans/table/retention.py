"""Data retention: archive expired events and purge the data of dormant users."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventquay.functions.expressions import alias_expressions
from eventquay.functions.utc import timestamp_literal, utc_date
from eventquay.operators.skew import filter_by_keys
from eventquay.schema import EVENT_DATE, EVENT_KEY
from eventquay.sources.datasets import STORED_EVENTS, WIRE_EVENTS
from eventquay.sources.event_table import EventTable
from eventquay.storage.commits import CommitFolder
from eventquay.storage.workspace import materialize, create_workspace


def open_archive(spark: SparkSession, path: str) -> CommitFolder:
    """Open the event archive at `path`. Each archival run adds a commit partitioned by event date."""
    return CommitFolder(spark, path, f"{STORED_EVENTS.schema}, {EVENT_DATE} date")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all archived events with their `event_date`, which supports partition pruning."""
    archive = open_archive(spark, path)
    archived = archive.read([])
    for commit in archive.commits():
        archived = archived.unionByName(archive.read([commit]))
    return archived


def archive_expired(table: EventTable, archive_path: str, cutoff: datetime) -> None:
    """Move the events that were last written before `cutoff` from `table` to `archive_path`.

    Events are archived first and then deleted from the table, and each step is atomic. A run that
    fails between the steps is safe to retry, because rows already archived are skipped. An
    archived event that is redelivered returns to the table as a new version.
    """
    is_expired = F.col("ingestion_timestamp") < timestamp_literal(cutoff)
    expired = table.read().filter(is_expired)
    (min_ingestion_micros,) = expired.selectExpr(
        "unix_micros(min(ingestion_timestamp))"
    ).first()
    if min_ingestion_micros is None:
        return
    # Rows archived by earlier completed runs are older than this bound, so they are not read.
    archived = read_archive(table.spark, archive_path).filter(
        f"ingestion_timestamp >= timestamp_micros({min_ingestion_micros})"
    )
    unarchived = expired.join(archived, [EVENT_KEY, "ingestion_timestamp"], "left_anti")
    to_archive = unarchived.withColumn(EVENT_DATE, utc_date("timestamp")).hint(
        "rebalance", EVENT_DATE
    )
    open_archive(table.spark, archive_path).write(to_archive, partition_by=[EVENT_DATE])
    table.delete(is_expired)


def build_retention_report(live: DataFrame, archived: DataFrame) -> DataFrame:
    """Report live and archived row counts and the latest archived ingestion time per event date."""
    combined = live.selectExpr(EVENT_DATE, "NULL AS written").union(
        archived.select(EVENT_DATE, "ingestion_timestamp")
    )
    return combined.groupBy(EVENT_DATE).agg(
        *alias_expressions(
            live_rows="count_if(written IS NULL)",
            archived_rows="count(written)",
            archived_through="max(written)",
        )
    )


def dormant_users(events: DataFrame, feed: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the users with no rows written or landed at or after `cutoff`, with row counts."""
    stored_activity = events.selectExpr(
        "user_id", "ingestion_timestamp AS seen", "true AS is_stored"
    )
    return (
        stored_activity.union(feed.selectExpr("user_id", "landed_at", "false"))
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            *alias_expressions(
                last_seen="max(seen)",
                stored_deleted="count_if(is_stored)",
                feed_deleted="count_if(NOT is_stored)",
            )
        )
        .filter(F.col("last_seen") < timestamp_literal(cutoff))
    )


def purge_dormant_user_data(
    table: EventTable,
    feed: DataFrame,
    new_table_path: str,
    new_feed_path: str,
    cutoff: datetime,
) -> DataFrame:
    """Publish `table` and `feed` without their `dormant_users`, and return those users.

    A table retains its earlier versions, so both are written to new paths that have never held the
    purged rows. Each write is atomic, and a failed run is safe to retry. The inputs are not
    modified: their owner must switch over to the new paths and then delete the old ones.

    Raises if any file under a new path contains a purged user id, or if row counts don't reconcile.
    """
    spark = table.spark
    events = table.with_deliveries()
    purged_users = materialize(dormant_users(events, feed, cutoff), "dormant-users")
    purged_ids = purged_users.select("user_id")
    deleted_counts = purged_users.selectExpr(
        "sum(stored_deleted)", "sum(feed_deleted)"
    ).first()

    def exclude_purged_users(df: DataFrame) -> DataFrame:
        return filter_by_keys(
            df, purged_ids, [EVENT_KEY, "timestamp"], "left_anti"
        ).select(df.columns)

    def verify_purge(
        path: str, before: DataFrame, after: DataFrame, deleted_count: int | None
    ) -> None:
        written_ids = spark.read.schema("user_id string").parquet(
            path, recursiveFileLookup=True
        )
        if (
            not written_ids.distinct()
            .join(purged_ids, "user_id", "left_semi")
            .isEmpty()
        ):
            raise RuntimeError(
                f"{path} holds a version with erased users; choose a new folder"
            )
        if after.count() + (deleted_count or 0) != before.count():
            raise RuntimeError(f"the kept and the deleted rows don't add up in {path}")

    new_table = EventTable(spark, new_table_path).create()
    new_table.replace(exclude_purged_users(events))
    verify_purge(new_table.path, events, new_table.read(), deleted_counts[0])
    feed_commits = CommitFolder(spark, new_feed_path, feed.schema)
    verify_purge(
        new_feed_path,
        feed,
        feed_commits.read([feed_commits.write(exclude_purged_users(feed))]),
        deleted_counts[1],
    )
    return purged_users


def archive_old_events(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[datetime, ...] = (
        datetime(2025, 3, 17, tzinfo=UTC),
        datetime(2025, 3, 31, tzinfo=UTC),
    ),
) -> DataFrame:
    """Archive the stored events at each cutoff, then count live and archived rows per event date."""
    workspace = create_workspace(spark, "retention")
    table = EventTable(spark, f"{workspace}/events").create(
        STORED_EVENTS.path(data_dir)
    )
    for cutoff in cutoffs:
        archive_expired(table, f"{workspace}/archive", cutoff)
    return build_retention_report(
        table.rows(), read_archive(spark, f"{workspace}/archive")
    )


def erase_dormant_users(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 4, 28, tzinfo=UTC),
) -> DataFrame:
    """Purge users inactive since `cutoff` from copies of the table and feed, and return them."""
    workspace = create_workspace(spark, "erasure")
    table = EventTable(spark, f"{workspace}/before").create(
        STORED_EVENTS.path(data_dir)
    )
    feed = WIRE_EVENTS.read(spark, data_dir)
    return purge_dormant_user_data(
        table, feed, f"{workspace}/events", f"{workspace}/feed", cutoff
    )
