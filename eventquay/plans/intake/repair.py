"""Repair common errors in quarantined records and replay those that then pass validation."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventquay.functions.conversions import parse_epoch_time
from eventquay.functions.json_text import is_json
from eventquay.functions.utc import to_utc_ntz
from eventquay.operators.normalize import convert_fields
from eventquay.operators.screening import (
    add_rejection_reasons,
    write_accepted_and_rejected,
)
from eventquay.operators.upsert import with_arrival
from eventquay.schema import ARRIVAL, EVENT_KEY, WIRE_FIELDS
from eventquay.sources.datasets import WIRE_EVENTS
from eventquay.sources.event_table import EventTable
from eventquay.storage.workspace import create_workspace


def repair(records: DataFrame) -> DataFrame:
    """Trim and lowercase event types, convert epoch times to ISO and null out invalid metadata."""
    from_epoch = to_utc_ntz(parse_epoch_time("timestamp")).cast("string")
    return records.withColumns(
        {
            "event_type": F.translate(
                F.trim("event_type"), ascii_uppercase, ascii_lowercase
            ),
            "timestamp": F.coalesce(from_epoch, "timestamp"),
            "metadata": F.when(is_json("metadata"), F.col("metadata")),
        }
    )


def replay_rejects(rejects: DataFrame, table: EventTable, target: str) -> DataFrame:
    """Repair and revalidate `rejects`, write the results to `target` and upsert the valid records.

    A repaired record keeps its original `arrival`, so it never overwrites a later delivery.
    Returns each record's arrival, id, type, time and `outcome`: applied, superseded or rejected.
    """
    repaired = repair(rejects.select(*WIRE_FIELDS, ARRIVAL).distinct())
    accepted, still_rejected = write_accepted_and_rejected(
        add_rejection_reasons(repaired), target
    )
    written = table.upsert(accepted).read()
    current_versions = table.rows(matching=written.select(EVENT_KEY)).selectExpr(
        EVENT_KEY, ARRIVAL, "'applied' AS outcome"
    )
    report_columns = (ARRIVAL, EVENT_KEY, "event_type", "timestamp")
    replayed = accepted.join(current_versions, [EVENT_KEY, ARRIVAL], "left")
    return replayed.selectExpr(
        *report_columns, "coalesce(outcome, 'superseded') AS outcome"
    ).union(convert_fields(still_rejected).selectExpr(*report_columns, "'rejected'"))


def repair_and_replay_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into a new table, repair and replay its rejects, and report each outcome."""
    workspace = create_workspace(spark, "repair")
    raw_events = with_arrival(WIRE_EVENTS.read(spark, data_dir)).select(
        *WIRE_FIELDS, ARRIVAL
    )
    accepted, rejects = write_accepted_and_rejected(
        add_rejection_reasons(raw_events), f"{workspace}/screened"
    )
    table = EventTable(spark, f"{workspace}/events").create()
    table.upsert(accepted)
    return replay_rejects(rejects, table, f"{workspace}/repaired").selectExpr(
        f"{ARRIVAL}.file_name",
        f"int({ARRIVAL}.record_no) AS line_no",
        EVENT_KEY,
        "event_type",
        "timestamp",
        "outcome",
    )
