"""Last-touch attribution of purchases to campaigns."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from eventquay.functions.expressions import evaluate_once, alias_expressions
from eventquay.functions.json_text import get_metadata_string
from eventquay.functions.measures import EVENT_REVENUE, IS_PURCHASE, to_money
from eventquay.operators.asof import asof_join
from eventquay.schema import EVENT_ORDER
from eventquay.sources.datasets import STORED_EVENTS


def attribute_last_touch(
    events: DataFrame, lookback_window: timedelta = timedelta(weeks=1)
) -> DataFrame:
    """Aggregate purchases, buyers and revenue by last-touch campaign.

    A touch is any event with a campaign in its metadata, including the purchase itself. Purchases
    with no user, or no touch within `lookback_window`, are grouped under a null campaign.
    """
    campaign = evaluate_once(get_metadata_string("metadata", "campaign")).alias(
        "campaign"
    )
    touches = events.select("user_id", *EVENT_ORDER, campaign).filter(
        "campaign IS NOT NULL"
    )
    purchases = events.filter(IS_PURCHASE).select(
        "user_id", *EVENT_ORDER, *alias_expressions(earned=EVENT_REVENUE)
    )
    attributed = asof_join(
        purchases,
        touches,
        ["user_id"],
        direction="backward",
        within=lookback_window,
        like=events,
    )
    return attributed.groupBy("match.campaign").agg(
        *alias_expressions(
            purchases="count(*)",
            buyers="count(DISTINCT user_id)",
            revenue=to_money("sum(earned)"),
        )
    )


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report last-touch campaign attribution with a one-week lookback window."""
    return attribute_last_touch(STORED_EVENTS.read(spark, data_dir))
