"""Convert raw string fields to the event table's typed columns, in batch or streaming queries."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventquay.functions.conversions import parse_time, to_flag, to_price, to_quantity
from eventquay.functions.json_text import parse_metadata
from eventquay.functions.utc import timestamp_literal
from eventquay.schema import EVENT_COLUMNS

CONVERSIONS = {
    "timestamp": parse_time,
    "price": to_price,
    "quantity": to_quantity,
    "discount_applied": to_flag,
}


def convert_fields(records: DataFrame) -> DataFrame:
    """Convert the timestamp, price, quantity and discount flag from strings to typed values."""
    return records.withColumns(
        {name: convert(name) for name, convert in CONVERSIONS.items()}
    )


def extract_metadata_fields(records: DataFrame) -> DataFrame:
    """Extract `device`, `browser` and `location` from `metadata`, leaving that column unchanged."""
    parsed = records.withColumn("_lifted", parse_metadata("metadata"))
    return parsed.select("*", "_lifted.*").drop("_lifted")


def add_ingestion_timestamp(
    records: DataFrame, clock: datetime | None = None
) -> DataFrame:
    """Add `ingestion_timestamp` from `clock`, defaulting to the query or micro-batch time."""
    now = timestamp_literal(clock) if clock else F.current_timestamp()
    return records.withColumn("ingestion_timestamp", now)


def normalize(records: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Normalize records to the event table's 15 columns, preceded by any extra input columns."""
    extra_columns = [name for name in records.columns if name not in EVENT_COLUMNS]
    return add_ingestion_timestamp(
        extract_metadata_fields(convert_fields(records)), clock
    ).select(*extra_columns, *EVENT_COLUMNS)
