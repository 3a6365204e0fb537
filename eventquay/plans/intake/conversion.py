"""Cast raw feed fields to their target types, either all at once or one field at a time.

The single-field plans return each converted value alongside its raw string, which shows how a
producer's nonstandard formats are parsed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventquay.functions.json_text import parse_metadata
from eventquay.operators.normalize import (
    CONVERSIONS,
    extract_metadata_fields,
    normalize,
    add_ingestion_timestamp,
)
from eventquay.schema import EVENT_KEY
from eventquay.sources.datasets import WIRE_EVENTS

_DELIVERY_COLUMNS = ("file_name", "line_no", EVENT_KEY)


def preview_conversion(raw_events: DataFrame, field: str) -> DataFrame:
    """Return each record's `field` as both the raw string (`sent`) and the converted value."""
    converted = CONVERSIONS[field](field)
    return raw_events.select(
        *_DELIVERY_COLUMNS, F.col(field).alias("sent"), converted.alias(field)
    )


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the feed to the table's 15 typed columns, plus source file and line number."""
    return normalize(WIRE_EVENTS.read(spark, data_dir).drop("landed_at"))


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event time as a timestamp, keeping the raw value."""
    return preview_conversion(WIRE_EVENTS.read(spark, data_dir), "timestamp")


def cast_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each price to a decimal, keeping the raw value."""
    return preview_conversion(WIRE_EVENTS.read(spark, data_dir), "price")


def cast_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each quantity to an integer, keeping the raw value."""
    return preview_conversion(WIRE_EVENTS.read(spark, data_dir), "quantity")


def cast_discount_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each discount flag to a boolean, keeping the raw value."""
    return preview_conversion(WIRE_EVENTS.read(spark, data_dir), "discount_applied")


def parse_metadata_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the metadata JSON into a struct of its declared fields, keeping the raw string."""
    raw_events = WIRE_EVENTS.read(spark, data_dir)
    return raw_events.select(
        *_DELIVERY_COLUMNS, "metadata", parse_metadata("metadata").alias("parsed")
    )


def flatten_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the declared metadata fields into columns, keeping the raw string."""
    return extract_metadata_fields(
        WIRE_EVENTS.read(spark, data_dir).select(*_DELIVERY_COLUMNS, "metadata")
    )


def stamp_ingestion_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's landing time and an ingestion timestamp shared by the whole run."""
    return add_ingestion_timestamp(
        WIRE_EVENTS.read(spark, data_dir).select(*_DELIVERY_COLUMNS, "landed_at")
    )
