"""Streaming views of shopping activity. The input must be typed events with unique IDs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from eventquay.functions.expressions import alias_expressions
from eventquay.functions.measures import (
    IS_CART_ACTION,
    IS_PURCHASE,
    MONEY_TYPE,
    to_money,
)
from eventquay.functions.utc import to_micros, utc_date
from eventquay.operators.asof import asof_join
from eventquay.operators.ranking import top_k
from eventquay.schema import EVENT_KEY, EVENT_ORDER
from eventquay.sources.datasets import STORED_EVENTS
from eventquay.sources.keyed_table import bucketed_sort_key_sql
from eventquay.storage.commits import CommitFolder
from eventquay.storage.workspace import cached, create_workspace
from eventquay.streaming.runner import Batch
from eventquay.streaming.views import LiveView


class SessionStates(LiveView):
    """Event count, latest action and open cart for each session.

    A session is stored as one row per product added or purchased, plus one row with a null product
    for all other events. This keeps row size bounded and lets rows merge in any order. The rows
    live in the state store, and those updated by a batch are upserted into the sessions table.
    """

    _LINE = ("session_id", "product_id")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._sessions = self._table(
            "sessions",
            "session_id string, product_id string, events long, latest struct<"
            f"timestamp: timestamp, event_id: string, event_type: string, value: {MONEY_TYPE}>",
            self._LINE,
            shelf="xxhash64(session_id)",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        action_expr = f"struct(timestamp, event_id, event_type, CAST(price * quantity AS {MONEY_TYPE}) value)"
        return (
            stream.filter("session_id IS NOT NULL")
            .groupBy(
                "session_id",
                *alias_expressions(
                    product_id=f"if({IS_CART_ACTION}, product_id, NULL)"
                ),
            )
            .agg(*alias_expressions(events="count(*)", latest=f"max({action_expr})"))
        )

    def apply(self, batch: Batch) -> None:
        # The rows are cumulative totals rather than increments, so the upsert is idempotent.
        self._sessions.upsert(batch.rows)

    def read(self, session_ids: DataFrame | None = None) -> DataFrame:
        """Return one summary per session, reading only the rows for `session_ids` if given."""
        session_rows = (
            self._sessions.read()
            if session_ids is None
            else self._sessions.lookup(session_ids)
        )
        in_cart = "product_id IS NOT NULL AND latest.event_type = 'add_to_cart'"
        return session_rows.groupBy("session_id").agg(
            *alias_expressions(
                event_count="sum(events)",
                last_time="max(latest).timestamp",
                last_event_type="max(latest).event_type",
                cart_products=f"count_if({in_cart})",
                cart_value=to_money(f"sum(latest.value) FILTER (WHERE {in_cart})"),
            )
        )


class CartMatches(LiveView):
    """Matches each cart addition to the next purchase of that product in the same session.

    `within` is the maximum time between the two. A stream-stream join would need a watermark, drop
    late data, and pair every addition in a session with every purchase. Instead, both are stored
    in a table clustered by time bucket (`slot`), and each batch is matched only against its own
    and adjacent buckets.
    """

    _ITEM = ("session_id", "product_id")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        within: timedelta = timedelta(minutes=30),
    ):
        super().__init__(spark, folder)
        self.within = within
        self._actions = self._table(
            "actions",
            "session_id string, product_id string, slot long, timestamp timestamp, event_id string,"
            " is_purchase boolean, bought struct<timestamp: timestamp, event_id: string>",
            [*self._ITEM, "slot", EVENT_KEY],
            shelf=bucketed_sort_key_sql("slot", *self._ITEM),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        bucket_expr = f"unix_micros(timestamp) DIV {to_micros(self.within)}"
        return stream.filter(IS_CART_ACTION).select(
            *self._ITEM,
            *EVENT_ORDER,
            *alias_expressions(
                slot=bucket_expr, is_purchase=IS_PURCHASE, is_new="true"
            ),
        )

    def apply(self, batch: Batch) -> None:
        lookup_keys = batch.rows.selectExpr(
            *self._ITEM, "explode(sequence(slot - 1, slot + 1)) AS slot"
        )
        existing_actions = self._actions.lookup(lookup_keys.distinct())
        with cached(
            batch.rows.unionByName(existing_actions, allowMissingColumns=True)
        ) as actions:
            purchases = actions.filter("is_purchase")
            matched = asof_join(
                actions.filter("NOT is_purchase"),
                purchases.select(*self._ITEM, *EVENT_ORDER),
                self._ITEM,
                direction="forward",
                within=self.within,
            )
            # An existing addition's match may be in a bucket that wasn't loaded, so keep the
            # earlier of the stored and new matches.
            changed_additions = matched.filter(
                "is_new OR NOT least(bought, match) <=> bought"
            ).selectExpr("* EXCEPT (bought, match)", "least(bought, match) AS bought")
            updates = changed_additions.unionByName(purchases.filter("is_new")).drop(
                "is_new"
            )
            self._actions.upsert(updates, batch.label)

    def read(self) -> DataFrame:
        additions = self._actions.read().filter("NOT is_purchase")
        return additions.selectExpr(
            "event_id AS cart_event_id",
            *self._ITEM,
            "timestamp AS added_at",
            "bought.event_id AS purchase_event_id",
            "bought.timestamp AS purchased_at",
        )


class TrendingProducts(LiveView):
    """The `k` most viewed products per day.

    Spark's state store holds the counts. They only increase, so a product can enter the top `k`
    only in a batch that updates its count. The new leaderboard is therefore computed from the
    previous one and the batch's updates.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = 10):
        super().__init__(spark, folder)
        self.k = k
        schema = "event_date date, product_rank int, product_id string, view_count long"
        self._boards = CommitFolder(spark, f"{folder}/leaderboard", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter("event_type = 'view' AND product_id IS NOT NULL")
            .groupBy(utc_date("timestamp").alias("event_date"), "product_id")
            .agg(*alias_expressions(view_count="count(*)"))
        )

    def apply(self, batch: Batch) -> None:
        candidates = (
            batch.rows.unionByName(self.read().drop("product_rank"))
            .groupBy("event_date", "product_id")
            .agg(*alias_expressions(view_count="max(view_count)"))
        )
        order_by = "view_count DESC, product_id"
        self._boards.write(
            top_k(candidates, ["event_date"], order_by, self.k, "product_rank")
        )

    def read(self) -> DataFrame:
        return self._boards.read_latest()


def stream_session_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored events and return each session's latest action and open cart."""
    view = SessionStates(spark, create_workspace(spark, "session-states"))
    return view.catch_up(STORED_EVENTS.stream(spark, data_dir))


def stream_cart_purchase_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored events and match cart additions to purchases made within 30 minutes."""
    view = CartMatches(spark, create_workspace(spark, "cart-matches"))
    return view.catch_up(STORED_EVENTS.stream(spark, data_dir))


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored events and return the ten most viewed products per day."""
    view = TrendingProducts(spark, create_workspace(spark, "trending"))
    return view.catch_up(STORED_EVENTS.stream(spark, data_dir))
