"""Checks for data quality issues that pass validation and only appear in the stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventquay.functions.expressions import alias_expressions
from eventquay.functions.json_text import parse_metadata
from eventquay.functions.measures import IS_CART_ACTION
from eventquay.functions.rules import has_allowed_type, within_length_limits
from eventquay.functions.utc import MICROS_PER_SECOND
from eventquay.schema import METADATA_FIELDS
from eventquay.sources.datasets import BATCH_LOG, STORED_EVENTS


def run_quality_checks(events: DataFrame) -> DataFrame:
    """Return one row per check with the failing events' count, write time range and an example ID.

    The first checks repeat the ingestion rules, so a failure means that rows bypassed ingestion.
    The rest find values that fit the schema but are logically invalid.
    """
    matches_metadata = " AND ".join(
        f"{name} <=> parsed.{name}" for name in METADATA_FIELDS
    )
    failure_conditions = {
        "unknown_type": ~has_allowed_type(),
        "too_long": ~within_length_limits(),
        "bad_metadata": F.expr("metadata IS NOT NULL AND parsed IS NULL"),
        "columns_contradict_metadata": F.expr(f"NOT ({matches_metadata})"),
        "blank_or_padded_id": F.expr("event_id = '' OR event_id <> trim(event_id)"),
        "stored_before_it_happened": F.expr("ingestion_timestamp < timestamp"),
        "price_not_positive": F.expr("price <= 0"),
        "quantity_not_positive": F.expr("quantity <= 0"),
        "cart_action_without_amount": F.expr(
            f"{IS_CART_ACTION} AND price * quantity IS NULL"
        ),
    }
    flagged_events = events.withColumn(
        "parsed", parse_metadata("metadata")
    ).withColumns(failure_conditions)
    results_sql = ", ".join(
        f"""struct('{name}' AS check_name, count(*) AS checked_rows,
                   count_if({name}) AS failed_rows,
                   min(if({name}, ingestion_timestamp, NULL)) AS first_written,
                   max(if({name}, ingestion_timestamp, NULL)) AS last_written,
                   min(if({name}, event_id, NULL)) AS example_id)"""
        for name in failure_conditions
    )
    return flagged_events.selectExpr(f"inline(array({results_sql}))")


def reconcile_log_with_table(batch_log: DataFrame, events: DataFrame) -> DataFrame:
    """Compare logged and stored row counts per ingestion timestamp.

    `status` is `intact` if the counts match and `overwritten` if later batches replaced some rows.
    The other two statuses need investigation: `surplus` means more rows are stored than logged,
    and `unlogged` means the batch never reported a write, for example after a crash.
    """
    logged_counts = (
        batch_log.filter("written_rows > 0")
        .select("run_id", "batch_id", "started_at", "written_rows")
        .distinct()
        .groupBy(*alias_expressions(ingestion_timestamp="started_at"))
        .agg(*alias_expressions(logged="sum(written_rows)"))
    )
    stored_counts = events.groupBy("ingestion_timestamp").agg(
        *alias_expressions(stored="count(*)")
    )
    return logged_counts.join(
        stored_counts, "ingestion_timestamp", "full_outer"
    ).selectExpr(
        "ingestion_timestamp",
        "coalesce(logged, 0) AS logged_rows",
        "coalesce(stored, 0) AS stored_rows",
        """CASE WHEN logged IS NULL THEN 'unlogged' WHEN stored > logged THEN 'surplus'
                WHEN stored = logged THEN 'intact' ELSE 'overwritten' END AS status""",
    )


def find_clock_skewed_sessions(events: DataFrame) -> DataFrame:
    """Find sessions with event times later than ingestion time, indicating a fast client clock.

    `ahead_s` is the smallest correction that leaves none of the session's events future-dated. A
    slow clock can't be detected this way, because it is indistinguishable from late delivery.
    """
    clock_skew_us = "unix_micros(timestamp) - unix_micros(ingestion_timestamp)"
    return (
        events.filter("session_id IS NOT NULL")
        .groupBy("session_id")
        .agg(
            *alias_expressions(
                event_count="count(*)",
                future_events=f"count_if({clock_skew_us} > 0)",
                ahead_s=f"max({clock_skew_us}) / {MICROS_PER_SECOND}",
            )
        )
        .filter("future_events > 0")
    )


def stored_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored events that violate table constraints or contain invalid values."""
    return run_quality_checks(STORED_EVENTS.read(spark, data_dir))


def batch_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the batch log's written row counts with stored rows by ingestion timestamp."""
    return reconcile_log_with_table(
        BATCH_LOG.read(spark, data_dir), STORED_EVENTS.read(spark, data_dir)
    )


def fast_clock_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with a fast client clock, whose events wrongly rank among the most recent."""
    return find_clock_skewed_sessions(STORED_EVENTS.read(spark, data_dir))
