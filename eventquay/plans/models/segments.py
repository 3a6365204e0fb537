"""Cluster users into segments by their view, click, add-to-cart and purchase counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventquay.functions.expressions import alias_expressions
from eventquay.sources.datasets import STORED_EVENTS
from eventquay.storage.workspace import materialize

_EVENT_TYPE_BY_FEATURE = {
    "view_count": "view",
    "click_count": "click",
    "cart_count": "add_to_cart",
    "purchases": "purchase",
}


def segment_users(events: DataFrame, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Return each user's four event counts and a `segment` from k-means on the log counts.

    Many users have identical counts, so the model is fitted on the distinct feature vectors,
    each weighted by its number of users.
    """
    count_exprs = {
        name: f"count_if(event_type = '{event_type}')"
        for name, event_type in _EVENT_TYPE_BY_FEATURE.items()
    }
    users = (
        events.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(*alias_expressions(**count_exprs))
    )
    users = materialize(users, "user-activity")
    feature_vector = array_to_vector(F.array(*map(F.log1p, _EVENT_TYPE_BY_FEATURE)))
    train_df = (
        users.groupBy(*_EVENT_TYPE_BY_FEATURE)
        .count()
        .withColumn("features", feature_vector)
    )
    if train_df.count() < 2:
        return users.withColumn("segment", F.lit(0))

    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        weightCol="count",
        predictionCol="segment",
        maxIter=50,
        tol=0.005,
    )
    return (
        kmeans.fit(train_df)
        .transform(users.withColumn("features", feature_vector))
        .drop("features")
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of five behavioral segments."""
    return segment_users(STORED_EVENTS.read(spark, data_dir))
