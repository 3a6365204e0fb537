"""Small helpers for writing column logic as SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_expressions(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword: `agg(*alias_expressions(events="count(*)"))`."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def null_safe_join_condition(left: str, right: str, join_keys: Iterable[str]) -> Column:
    """Build a null-safe equality condition on `join_keys` for two aliased DataFrames."""
    return F.expr(
        " AND ".join(f"{left}.`{key}` <=> {right}.`{key}`" for key in join_keys)
    )


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of true conditions, comma-separated and in order; empty if none match."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )


def evaluate_once(column: Column | str) -> Column:
    """Wrap an expensive column so filters don't re-evaluate it. Use at most once per select.

    Catalyst inlines a regular column's whole expression into every filter on it, but does not
    inline the output of a generator.
    """
    return F.explode(F.array(column))
