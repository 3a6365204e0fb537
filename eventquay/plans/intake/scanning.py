"""Parse landed JSON lines into records and detect malformed lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventquay.functions.json_text import STRICT_JSON_OPTIONS, strip_byte_order_mark
from eventquay.schema import WIRE_FIELDS
from eventquay.sources.archive import restore_lines
from eventquay.sources.datasets import LANDING_LINES
from eventquay.sources.landing import read_events
from eventquay.storage.commits import publish
from eventquay.storage.workspace import create_workspace


def is_well_formed(text: Column | str) -> Column:
    """Check whether a line is blank, a JSON object or an array containing only objects."""
    line = strip_byte_order_mark(text)
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "broken"}
    as_object = F.from_json(line, "event_id string, broken string", options)
    as_array = F.from_json(line, "array<struct<event_id: string>>", STRICT_JSON_OPTIONS)
    has_only_objects = F.array_size(F.array_compact(as_array)) == F.json_array_length(
        line
    )
    first_char = F.regexp_extract(line, r"[^ \t\r\n]", 0)
    return (
        F.when(first_char == "{", F.isnull(as_object["broken"]))
        .when(first_char == "[", F.coalesce(has_only_objects, F.lit(False)))
        .otherwise(first_char == "")
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the file name, line number and original text of each malformed archived line."""
    return lines.filter(~is_well_formed("line_text")).select(
        "file_name", "line_no", "line_text"
    )


def scan_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the landing files and read them into the 11 declared string fields."""
    landing_dir = f"{create_workspace(spark, 'scan')}/landing"
    restore_lines(LANDING_LINES.read(spark, data_dir), landing_dir)
    return read_events(spark, landing_dir).select(*WIRE_FIELDS)


def scan_malformed_json(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine malformed lines in the `target` directory for inspection and return them."""
    malformed = find_malformed_lines(LANDING_LINES.read(spark, data_dir))
    return publish(
        malformed.hint("rebalance"), target or create_workspace(spark, "quarantine")
    )
