"""Validate raw records as events. All checks are row-level, so they also work on streams."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventquay.functions.expressions import evaluate_once, concat_matching_labels
from eventquay.functions.rules import (
    VALIDITY_REASONS,
    Rules,
    acceptance_rules,
    has_allowed_type,
    has_event_id,
    has_valid_metadata,
    validity_rules,
)
from eventquay.operators.normalize import CONVERSIONS, normalize
from eventquay.schema import COLUMN_LIMITS, EVENT_COLUMNS, EVENT_TYPES, WIRE_FIELDS
from eventquay.storage.commits import publish

# Holds the original strings of the converted fields, for rejected rows only.
_RAW_RECORD_COLUMN = "as_sent"


def has_reason(*reasons: str) -> str:
    """Return a SQL predicate matching validated rows that were rejected for any of `reasons`."""
    return (
        "("
        + " OR ".join(f"find_in_set('{reason}', reasons) > 0" for reason in reasons)
        + ")"
    )


IS_ACCEPTED = "reasons = ''"
IS_REJECTED = "reasons <> ''"
IS_VALID = f"NOT {has_reason(*VALIDITY_REASONS)}"


def filter_valid_events(
    events: DataFrame, event_types: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Return the typed events that have a key, a timestamp and one of `event_types`."""
    events = events.withColumn("timestamp", evaluate_once("timestamp"))
    for condition in validity_rules(event_types).values():
        events = events.filter(condition)
    return events


def add_rejection_reasons(records: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Normalize the records and add `reasons`, a comma-separated list of failed rules.

    `rules` are predicates on the typed columns and default to the event table's rules. Pass the
    result to `select_accepted` and `select_rejected`.
    """
    normalized = normalize(
        records.withColumn(_RAW_RECORD_COLUMN, F.struct(*CONVERSIONS))
    )
    rules = acceptance_rules() if rules is None else rules
    failure_conditions = {
        reason: ~F.coalesce(rule, F.lit(False)) for reason, rule in rules.items()
    }
    validated = normalized.withColumn(
        "reasons", evaluate_once(concat_matching_labels(failure_conditions))
    )
    return validated.withColumn(
        _RAW_RECORD_COLUMN, F.expr(f"if({IS_REJECTED}, {_RAW_RECORD_COLUMN}, NULL)")
    )


def select_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed every rule, with typed columns."""
    return validated.filter(IS_ACCEPTED).drop(_RAW_RECORD_COLUMN, "reasons")


def select_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed a rule, with their raw field values and `reasons`."""
    extra_columns = [
        name
        for name in validated.columns
        if name not in (*EVENT_COLUMNS, _RAW_RECORD_COLUMN)
    ]
    raw_fields = [
        f"{_RAW_RECORD_COLUMN}.{name}" if name in CONVERSIONS else name
        for name in WIRE_FIELDS
    ]
    return validated.filter(IS_REJECTED).select(*raw_fields, *extra_columns)


def split_rejects(
    records: DataFrame, rules: Rules | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split records into accepted and rejected DataFrames. Each record appears in exactly one."""
    validated = add_rejection_reasons(records, rules)
    return select_accepted(validated), select_rejected(validated)


def write_accepted_and_rejected(
    validated: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Publish validated rows and return the accepted and rejected rows as written.

    Both are written in a single pass and commit, as the partitions `verdict=accepted` and
    `verdict=rejected`, so the input is neither cached nor parsed twice.
    """
    verdict = F.expr(f"if({IS_ACCEPTED}, 'accepted', 'rejected')")
    published = publish(
        validated.withColumn("verdict", verdict), path, partition_by=["verdict"]
    )
    return (
        select_accepted(published.filter("verdict = 'accepted'").drop("verdict")),
        select_rejected(published.filter("verdict = 'rejected'").drop("verdict")),
    )


def get_accepted_events(records: DataFrame) -> DataFrame:
    """Return the records that pass validation as typed events, discarding the rejects."""
    # These two rules need no parsing, so they can be pushed down to the scan.
    return select_accepted(
        add_rejection_reasons(records.filter(has_event_id() & has_allowed_type()))
    )


def find_violations(
    events: DataFrame, limits: Mapping[str, int] = COLUMN_LIMITS
) -> DataFrame:
    """Return one row per table constraint violation. Metadata fields must already be extracted.

    Adds `column_name`, `char_count` and `char_limit`, which is null for malformed metadata.
    """

    def build_violation_sql(name: str, limit: int | str) -> str:
        return f"struct('{name}' column_name, length({name}) char_count, {limit} char_limit)"

    violations = [
        F.expr(
            f"if(length({name}) > {limit}, {build_violation_sql(name, limit)}, NULL)"
        )
        for name, limit in limits.items()
    ]
    violations.append(
        F.when(
            ~has_valid_metadata(), F.expr(build_violation_sql("metadata", "int(NULL)"))
        )
    )
    return events.select("*", F.inline(F.array_compact(F.array(*violations))))
