"""Batch and streaming readers, and a writer, for JSON Lines event files in landing folders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventquay.functions.json_text import STRICT_JSON_OPTIONS, is_json_object
from eventquay.operators.ordered import SlicedWindow, running_aggregate
from eventquay.schema import ARRIVAL, WIRE_FIELDS
from eventquay.sources.datasets import KEEP_ALL_FILES
from eventquay.storage import filesystem

# By default, ingestion reads up to ten new files every five seconds.
FILES_PER_BATCH = 10
TRIGGER_INTERVAL_S = 5.0

LINES_PER_FILE = 250_000
MALFORMED_LINE = "malformed_line"

# SQL expressions for a row's source file metadata. Spark reports file names percent-encoded.
FILE_METADATA_EXPRS = {
    "landed_at": "_metadata.file_modification_time",
    "file_name": "url_decode(replace(_metadata.file_name, '+', '%2B'))",
    "split_start": "_metadata.file_block_start",
}

_SCAN_SCHEMA = ", ".join(f"{name} string" for name in (*WIRE_FIELDS, MALFORMED_LINE))
_SCAN_OPTIONS = {
    **STRICT_JSON_OPTIONS,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": MALFORMED_LINE,
    "lineSep": "\n",
}
_WIRE_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read a landing folder into records with 11 string fields, `malformed_line` and `arrival`.

    A JSON object yields one record and an array one per object; blank lines are skipped. Any other
    line yields a row with its raw text in `malformed_line` and null fields. Unknown fields are
    ignored, and numbers, booleans and nested values keep their original text. A byte-order mark at
    the start of a line is skipped.
    """
    raw_df = spark.read.schema(_SCAN_SCHEMA).options(**_SCAN_OPTIONS).json(folder)
    return assign_arrival_order(_select_with_file_metadata(raw_df))


def read_event_stream(
    spark: SparkSession,
    folder: str,
    max_files: int = FILES_PER_BATCH,
    max_file_age: str = KEEP_ALL_FILES,
) -> DataFrame:
    """Stream from `folder`, creating it if needed, and read each file once, oldest first.

    Apply `assign_arrival_order` to each micro-batch to get the same records as `read_events`.
    Spark tracks each file for `max_file_age` and skips files that are already older on discovery.
    """
    filesystem.make_folder(spark, folder)
    options = {
        **_SCAN_OPTIONS,
        "maxFilesPerTrigger": max_files,
        "maxFileAge": max_file_age,
    }
    return _select_with_file_metadata(
        spark.readStream.schema(_SCAN_SCHEMA).options(**options).json(folder)
    )


def assign_arrival_order(records: DataFrame) -> DataFrame:
    """Add the `arrival` column to scanned records. They must not have been shuffled.

    One task reads each split sequentially, so monotonically increasing ids preserve file order.
    """
    arrival = f"struct({', '.join(FILE_METADATA_EXPRS)}, monotonically_increasing_id() AS record_no)"
    return records.withColumn(ARRIVAL, F.expr(arrival)).drop(*FILE_METADATA_EXPRS)


def assign_line_numbers(records: DataFrame) -> DataFrame:
    """Add a 1-based, per-file `line_no` to scanned records. They must not have been shuffled."""
    with_arrival_df = assign_arrival_order(records).select("*", f"{ARRIVAL}.*")
    file_window = SlicedWindow(
        with_arrival_df, ["file_name"], ["split_start", "record_no"]
    )
    numbered_df = file_window.add(with_arrival_df, place=running_aggregate("sum", "1"))
    return numbered_df.selectExpr(*records.columns, "int(place) AS line_no")


def write_events(
    events: DataFrame, folder: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Append typed `events` to a landing folder in the producers' wire format.

    Files are written under hidden names first, so readers never see a partial file.
    """
    lines = events.select(_to_json_line().alias("line"))
    lines.write.option("maxRecordsPerFile", lines_per_file).mode("append").text(folder)


def _select_with_file_metadata(raw_df: DataFrame) -> DataFrame:
    # Spark keeps the partially parsed fields of a malformed line; null them to avoid partial events.
    return raw_df.selectExpr(
        *(
            f"if({MALFORMED_LINE} IS NULL, {name}, NULL) AS {name}"
            for name in WIRE_FIELDS
        ),
        MALFORMED_LINE,
        *(f"{sql} AS {name}" for name, sql in FILE_METADATA_EXPRS.items()),
    )


def _to_json_line() -> Column:
    # Embed a metadata object as raw text to preserve numeric precision. Line breaks are safe to
    # replace because valid JSON only allows them as whitespace.
    without_metadata = F.to_json(
        F.struct(*(name for name in WIRE_FIELDS if name != "metadata")),
        _WIRE_TIMESTAMP_OPTIONS,
    )
    with_object_metadata = F.concat(
        F.lit('{"metadata":'),
        F.regexp_replace("metadata", r"[\r\n]", " "),
        F.lit(","),
        F.substr(without_metadata, F.lit(2)),
    )
    with_string_metadata = F.to_json(F.struct(*WIRE_FIELDS), _WIRE_TIMESTAMP_OPTIONS)
    return F.when(is_json_object("metadata"), with_object_metadata).otherwise(
        with_string_metadata
    )
