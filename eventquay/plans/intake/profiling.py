"""Profile the values of declared fields and detect schema drift in the raw feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventquay.functions.expressions import alias_expressions
from eventquay.functions.json_text import json_type, strip_byte_order_mark
from eventquay.schema import METADATA_FIELDS, WIRE_FIELDS
from eventquay.sources.datasets import LANDING_LINES, WIRE_EVENTS

_IS_OBJECT = "startswith(schema_of_variant({}), 'OBJECT') IS TRUE"


def profile_fields(
    records: DataFrame, fields: Sequence[str] = WIRE_FIELDS
) -> DataFrame:
    """Compute null, empty and distinct counts, maximum length and mode for each string field."""
    values = records.unpivot([], list(fields), "field_name", "value")
    counts = values.groupBy("field_name", "value").agg(*alias_expressions(n="count(*)"))
    # Add a zero-count row per field so that every field is profiled even if the input is empty.
    placeholders = records.sparkSession.range(1).select(
        F.explode(F.lit(list(fields))), *alias_expressions(value="string(NULL)", n="0L")
    )
    mode_expr = "min(if(value IS NULL, NULL, struct(-n AS rarity, value)))"
    return (
        counts.union(placeholders)
        .groupBy("field_name")
        .agg(
            *alias_expressions(
                null_count="sum(if(value IS NULL, n, 0))",
                empty_count="sum(if(value = '', n, 0))",
                distinct_values="count(value)",
                max_chars="max(length(value))",
                top_value=f"{mode_expr}.value",
                top_count=f"coalesce(-{mode_expr}.rarity, 0)",
            )
        )
    )


def profile_field_usage(lines: DataFrame) -> DataFrame:
    """Return the record count and first and last seen times for each field and JSON type.

    Covers top-level fields, and metadata fields when the metadata is a nested object. Records
    are grouped by schema first, so only one example per schema needs to be exploded.
    """
    schema_counts = (
        _parse_records(lines)
        .groupBy(F.schema_of_variant("record"))
        .agg(
            *alias_expressions(
                example="first(record)",
                records="count(*)",
                first_seen="min(landed_at)",
                last_seen="max(landed_at)",
            )
        )
    )
    scopes = schema_counts.selectExpr(
        "records",
        "first_seen",
        "last_seen",
        """stack(2, 'event', example,
                    'metadata', try_variant_get(example, '$.metadata')) AS (scope, document)""",
    )
    fields = scopes.lateralJoin(
        lines.sparkSession.tvf.variant_explode(F.col("document").outer())
    )
    time_range_aggs = alias_expressions(
        first_seen="min(first_seen)", last_seen="max(last_seen)"
    )
    usage = (
        fields.filter("key IS NOT NULL")
        .groupBy(
            "scope",
            *alias_expressions(field_name="key"),
            json_type("value").alias("json_type"),
        )
        .agg(*alias_expressions(record_count="sum(records)"), *time_range_aggs)
    )
    field_name = F.col("field_name")
    is_declared = F.when(F.expr("scope = 'event'"), field_name.isin(*WIRE_FIELDS))
    return usage.withColumn(
        "is_declared", is_declared.otherwise(field_name.isin(*METADATA_FIELDS))
    )


def wire_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw field in the feed."""
    return profile_fields(WIRE_EVENTS.read(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report declared and undeclared fields in the landing data, with types and times seen."""
    return profile_field_usage(LANDING_LINES.read(spark, data_dir))


def _parse_records(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines into one variant `record` per row, with its `landed_at`."""
    elements = "try_cast(parsed AS array<variant>)"
    return (
        lines.withColumn("line_text", strip_byte_order_mark("line_text"))
        .selectExpr("*", "try_parse_json(line_text) AS parsed")
        .selectExpr(
            "landed_at",
            rf"""explode(CASE WHEN line_text RLIKE r'^\s*\{{' THEN array(parsed)
                              WHEN forall({elements}, item -> {_IS_OBJECT.format("item")})
                              THEN {elements} END) AS record""",
        )
        .filter("record IS NOT NULL")
    )
