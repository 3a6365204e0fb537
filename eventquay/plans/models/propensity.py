"""Predict whether a session will convert to a purchase, as of its first event."""

from datetime import UTC, datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventquay.functions.expressions import alias_expressions
from eventquay.functions.json_text import get_metadata_string
from eventquay.functions.measures import IS_PURCHASE
from eventquay.functions.utc import timestamp_literal
from eventquay.operators.ordered import SlicedWindow, running_aggregate
from eventquay.sources.datasets import STORED_EVENTS
from eventquay.storage.workspace import materialize

# Features available at session start. Smoothing gives new users a prior conversion rate of 1 in 4.
_FEATURES = {
    "habit": "ln((earlier_buys + 1) / (earlier_sessions - earlier_buys + 3))",
    "experience": "ln(1 + earlier_sessions)",
    "opened_by": "event_type",
    "on_device": "device",
    "by_campaign": "campaign",
    "is_discounted": "discount_applied",
    "is_anonymous": "user_id IS NULL",
}
_HASH_BUCKETS = 256
_MIN_PROBABILITY = 1e-6


def extract_session_starts(events: DataFrame) -> DataFrame:
    """Return each session's first-event attributes and its first purchase time, if any."""
    event_struct = "struct(timestamp, event_id, user_id, event_type, device, discount_applied, metadata)"
    return (
        events.filter("session_id IS NOT NULL")
        .groupBy("session_id")
        .agg(
            *alias_expressions(
                first=f"min({event_struct})",
                bought_at=f"min(if({IS_PURCHASE}, timestamp, NULL))",
            )
        )
        .select("session_id", "bought_at", "first.*")
        .withColumn("campaign", get_metadata_string("metadata", "campaign"))
        .withColumnRenamed("timestamp", "started_at")
        .drop("event_id", "metadata")
    )


def with_user_history(session_starts: DataFrame) -> DataFrame:
    """Add counts of the user's sessions started and converted strictly before each session."""
    # On timestamp ties, lookup rows (kind 0) sort before starts (1) and purchases (2),
    # so simultaneous activity does not leak into the counts.
    timeline = session_starts.selectExpr(
        "*", "stack(3, 0, started_at, 1, started_at, 2, bought_at) AS (kind, moment)"
    ).filter("kind = 0 OR moment IS NOT NULL AND user_id IS NOT NULL")
    history = SlicedWindow(timeline, ["user_id"], ["moment", "kind", "session_id"]).add(
        timeline,
        earlier_sessions=running_aggregate("sum", "int(kind = 1)"),
        earlier_buys=running_aggregate("sum", "int(kind = 2)"),
    )
    return history.filter("kind = 0").select(
        *session_starts.columns, "earlier_sessions", "earlier_buys"
    )


def score_sessions(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the purchase `probability` of each session that starts at or after `cutoff`.

    The model is a logistic regression trained only on data from before `cutoff`. Falls back to
    the user's smoothed conversion rate if the training set is empty or has only one class.
    """
    session_starts = materialize(extract_session_starts(events), "openings")
    started_before_cutoff = F.col("started_at") < timestamp_literal(cutoff)
    purchased_before_cutoff = F.coalesce(
        F.col("bought_at") < timestamp_literal(cutoff), F.lit(False)
    )
    sessions = materialize(
        with_user_history(session_starts).select(
            "session_id",
            "started_at",
            *alias_expressions(purchased="bought_at IS NOT NULL", **_FEATURES),
            purchased_before_cutoff.cast("double").alias("label"),
        ),
        "session-features",
    )
    hasher = FeatureHasher(
        numFeatures=_HASH_BUCKETS, inputCols=[*_FEATURES], outputCol="features"
    )
    scoring_df = sessions.filter(~started_before_cutoff)
    # Many sessions have identical features, so use count-weighted rows to scan less per iteration.
    train_df = materialize(
        sessions.filter(started_before_cutoff).groupBy("label", *_FEATURES).count(),
        "cases",
    )
    if train_df.selectExpr("min(label) < max(label)").first()[0]:
        estimator = GeneralizedLinearRegression(
            family="binomial", weightCol="count", regParam=0.01, tol=1e-3
        )
        scored = estimator.fit(hasher.transform(train_df)).transform(
            hasher.transform(scoring_df)
        )
    else:
        scored = scoring_df.selectExpr("*", "1 / (1 + exp(-habit)) AS prediction")
    clipped_expr = (
        f"least(greatest(prediction, {_MIN_PROBABILITY}), 1 - {_MIN_PROBABILITY})"
    )
    return scored.selectExpr(
        "session_id", "started_at", "purchased", f"{clipped_expr} AS probability"
    )


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 4, 14, tzinfo=UTC),
) -> DataFrame:
    """Return each recent session's purchase probability at its start and the actual outcome."""
    return score_sessions(STORED_EVENTS.read(spark, data_dir), cutoff)
