"""Forecast each product's unit sales for the next week."""

import json
from datetime import UTC, datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventquay.functions.expressions import alias_expressions
from eventquay.functions.measures import IS_PURCHASE
from eventquay.functions.utc import to_epoch_micros, to_micros
from eventquay.sources.datasets import STORED_EVENTS
from eventquay.storage.workspace import materialize

_WEEK_US = to_micros(timedelta(weeks=1))

# `*_attention` counts events of any type. `usual_*` is a baseline over the product's full history.
_FEATURES = (
    "log1p(usual_attention)",
    "pow(log1p(usual_attention), 2)",
    "log1p(recent_attention)",
    "pow(log1p(recent_attention), 2)",
    "log1p(usual_units)",
    "log1p(previous_units)",
)


def build_weekly_features(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return units sold per product and `week`, with features as of the start of that week.

    Week 0 starts at `cutoff`, and earlier weeks with at least one event supply the training data.
    A product has a row for each of these weeks that starts after its first event.

    Incorrect clocks put a few events in years when the shop didn't exist. To limit their effect,
    the sample `weight` and the `usual_*` baselines use total traffic instead of elapsed time.
    """
    week_expr = (
        f"floor((unix_micros(timestamp) - {to_epoch_micros(cutoff)}) / {_WEEK_US})"
    )
    units_expr = f"sum(if({IS_PURCHASE} AND quantity > 0, quantity, 0))"
    weekly_totals = materialize(
        events.filter(f"product_id IS NOT NULL AND {week_expr} <= 0")
        .groupBy("product_id", *alias_expressions(week=week_expr))
        .agg(*alias_expressions(events="count(*)", units=units_expr)),
        "product-weeks",
    )
    # Safe to collect to the driver: there is at most one row per week.
    traffic_by_week = dict(
        weekly_totals.filter("week < 0").groupBy("week").sum("events").collect()
    ) | {0: 0}
    calendar = F.map_entries(
        F.from_json(F.lit(json.dumps(traffic_by_week)), "map<string, long>")
    )
    week_spine = (
        weekly_totals.groupBy("product_id")
        .agg(*alias_expressions(first_week="min(week)"))
        .select(
            "*", F.inline(calendar.cast("array<struct<week: long, traffic: long>>"))
        )
        .filter("week >= first_week")
    )

    def sum_preceding(measure: str, weeks: int | str) -> str:
        frame = f"ORDER BY week RANGE BETWEEN {weeks} PRECEDING AND 1 PRECEDING"
        return f"coalesce(sum({measure}) OVER (PARTITION BY product_id {frame}), 0)"

    traffic_ratio = f"try_divide({sum_preceding('traffic', 1)}, {sum_preceding('traffic', 'UNBOUNDED')})"
    return (
        week_spine.join(weekly_totals, ["product_id", "week"], "left")
        .select(
            "product_id",
            "week",
            "first_week",
            *alias_expressions(
                weight=f"least(traffic, {sum_preceding('traffic', 1)})",
                actual_units="coalesce(units, 0)",
                previous_units=sum_preceding("units", 1),
                usual_units=f"{sum_preceding('units', 'UNBOUNDED')} * {traffic_ratio}",
                recent_attention=sum_preceding("events", 1),
                usual_attention=f"{sum_preceding('events', 'UNBOUNDED')} * {traffic_ratio}",
            ),
        )
        .filter("week > first_week")
    )


def forecast_demand(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return forecast, actual and prior-week units per known product for the week from `cutoff`.

    Most products' sales are too sparse for a per-product time series model. Instead, one global
    ridge regression predicts log units, mainly from the far more frequent non-purchase events.
    Falls back to the previous week's units if the training set is empty or its label is constant.
    """
    samples = materialize(
        build_weekly_features(events, cutoff), "demand-cases"
    ).withColumns(
        {
            "features": array_to_vector(F.expr(f"array({', '.join(_FEATURES)})")),
            "label": F.log1p("actual_units"),
        }
    )
    train_df = samples.filter("weight > 0")
    scoring_df = samples.filter("week = 0")
    if train_df.selectExpr("min(label) < max(label)").first()[0]:
        ridge = GeneralizedLinearRegression(
            family="gaussian", regParam=0.001, weightCol="weight"
        )
        model = ridge.fit(train_df)
        scoring_df = model.transform(scoring_df)
        forecast_expr = "expm1(greatest(prediction, 0))"
    else:
        forecast_expr = "double(previous_units)"
    return scoring_df.selectExpr(
        "product_id",
        "previous_units",
        "actual_units",
        f"{forecast_expr} AS forecast_units",
    )


def product_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 4, 21, tzinfo=UTC),
) -> DataFrame:
    """Forecast each product's units for the week starting at `cutoff` from earlier events."""
    return forecast_demand(STORED_EVENTS.read(spark, data_dir), cutoff)
