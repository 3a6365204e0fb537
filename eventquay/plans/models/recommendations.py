"""Item-to-item recommendations based on product transitions within sessions.

A product's neighbors are the products visited immediately before or after it. A neighbor's
affinity (the `tie` column) is its smoothed share of those transitions. A candidate's score is its
highest affinity to any product the user has seen. Products with no affinity follow, by popularity.

No affinity threshold is applied, yet users are never joined to all neighbors or the full catalog:
a user's top k must be among the first k unseen entries of each neighbor list, so only those are
fetched. For most users the first page of each list is enough, and each is packed into one row.
"""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventquay.functions.expressions import alias_expressions
from eventquay.functions.utc import timestamp_literal
from eventquay.operators.ordered import (
    SlicedWindow,
    lead_struct,
    partition_aggregate,
    running_aggregate,
)
from eventquay.operators.ranking import top_k
from eventquay.operators.skew import HotKeys, filter_by_keys, find_hot_keys, salted_join
from eventquay.schema import EVENT_ORDER
from eventquay.sources.datasets import STORED_EVENTS
from eventquay.storage.workspace import materialize

# Added to a product's total transition count, so that one or two observations give a low affinity.
_SHRINKAGE = 5

# Maximum number of first pages collected into one row. Users with more fall back to joins.
MAX_GATHERED_PAGES = 1000


def count_product_transitions(events: DataFrame) -> DataFrame:
    """Count in-session transitions between each product and `companion`, in either direction."""
    session_events = events.filter("session_id IS NOT NULL").select(
        "session_id", "product_id", *EVENT_ORDER
    )
    return (
        SlicedWindow(session_events, ["session_id"], EVENT_ORDER)
        .add(session_events, after=lead_struct("product_id"))
        .filter("after.product_id <> product_id")
        .selectExpr(
            """stack(2, product_id, after.product_id, after.product_id, product_id)
               AS (product_id, companion)"""
        )
        .groupBy("product_id", "companion")
        .count()
    )


def rank_by_popularity(seen: DataFrame) -> DataFrame:
    """Rank products by user count as a 1-based `place`, given distinct user-product pairs."""
    user_counts = materialize(seen.groupBy("product_id").count(), "audiences")
    popularity_window = SlicedWindow(user_counts, [], ["-count", "product_id"])
    popularity = popularity_window.add(
        user_counts, place=running_aggregate("sum", "1")
    ).select("product_id", "place")
    return materialize(popularity, "charts")


def recommend(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` products that each user in `events` has not interacted with."""
    events = events.dropna(subset=["user_id", "product_id"])
    user_products = events.select("user_id", "product_id").distinct()
    popularity = rank_by_popularity(user_products)
    hot = find_hot_keys(events, ["product_id"])

    # From here on, candidate products are identified by their popularity rank (`place`).
    seen = materialize(
        salted_join(user_products, popularity, ["product_id"], ["user_id"], hot=hot),
        "seen",
    )
    neighbor_ranks = popularity.toDF("companion", "place")
    transitions = salted_join(
        count_product_transitions(events),
        neighbor_ranks,
        ["companion"],
        ["product_id"],
        hot=hot,
    )
    candidates = _generate_candidates(
        seen, _paginate_neighbors(materialize(transitions, "moves"), 2 * k), k, hot
    )
    scored = (
        candidates.union(
            _top_unseen_by_popularity(seen, k).selectExpr("user_id", "place", "0D")
        )
        .groupBy("user_id", "place")
        .agg(*alias_expressions(score="max(tie)"))
    )
    top_candidates = materialize(
        top_k(scored, ["user_id"], "score DESC, place", k, "product_rank"), "best"
    )
    # Popularity ranks beyond the catalog size sort last and match no product in this join.
    recommendations = salted_join(
        top_candidates, popularity, ["place"], spread_by=["user_id"]
    )
    return recommendations.select("user_id", "product_rank", "product_id", "score")


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 4, 14, tzinfo=UTC),
) -> DataFrame:
    """Recommend ten unseen products per user, based on all events before `cutoff`."""
    events = STORED_EVENTS.read(spark, data_dir)
    return recommend(events.filter(F.col("timestamp") < timestamp_literal(cutoff)))


def _paginate_neighbors(transitions: DataFrame, first_page_size: int) -> DataFrame:
    """Assign each product's neighbors (keyed by `place`) a `page` by descending affinity (`tie`).

    Page 0 holds `first_page_size` neighbors, and each later page is four times the previous size.
    """

    def build_page_expr(rank: str) -> str:
        return f"(length(bin(3 * ({rank} - 1) DIV {first_page_size} + 1)) - 1) DIV 2"

    ranked = SlicedWindow(transitions, ["product_id"], ["-count", "place"]).add(
        transitions,
        rank=running_aggregate("sum", "1"),
        ranks=partition_aggregate("sum", "1"),
        total=partition_aggregate("sum", "count"),
    )
    paged = ranked.select(
        "product_id",
        "place",
        *alias_expressions(
            tie=f"count / (total + {_SHRINKAGE})",
            page=build_page_expr("rank"),
            last=build_page_expr("ranks"),
        ),
    )
    return materialize(paged, "companions")


def _generate_candidates(
    seen: DataFrame, pages: DataFrame, k: int, hot: HotKeys
) -> DataFrame:
    """Return at least each user's top `k` unseen neighbors by affinity, or all if fewer exist."""
    heavy_users = (
        seen.groupBy("user_id").count().filter(F.col("count") > MAX_GATHERED_PAGES)
    )
    heavy_users = materialize(heavy_users.select("user_id"), "broad-users")
    light_user_seen = filter_by_keys(seen, heavy_users, ["place"], "left_anti")
    shortlists = materialize(
        _top_k_from_first_pages(light_user_seen, pages, k, hot), "shortlists"
    )

    fallback_users = heavy_users.union(
        shortlists.filter("NOT is_settled").select("user_id")
    )
    fallback_seen = materialize(
        filter_by_keys(seen, fallback_users, ["place"]), "unsettled"
    )
    first_page_candidates = shortlists.filter("is_settled").selectExpr(
        "user_id", "inline(best)"
    )
    return first_page_candidates.union(
        _top_unseen_neighbors(fallback_seen, pages, k, hot)
    )


def _top_k_from_first_pages(
    seen: DataFrame, pages: DataFrame, k: int, hot: HotKeys
) -> DataFrame:
    """Return each user's top `k` unseen first-page neighbors and their affinities as `best`.

    `is_settled` is true if later pages cannot change the result: every first page that has a next
    page ends with an entry ranked no higher than the user's `k`-th candidate.
    """
    first_pages = (
        pages.filter("page = 0")
        .groupBy("product_id", "last")
        .agg(
            *alias_expressions(
                entries="sort_array(collect_list(struct(-tie AS weakness, place)))"
            )
        )
        .selectExpr(
            "product_id",
            "entries.weakness AS weaknesses",
            "entries.place AS places",
            "if(last > 0, element_at(entries, -1), NULL) AS page_end",
        )
    )
    # Repartition first: a task holds few pages per user, so map-side aggregation only adds a sort.
    pages_by_user = (
        salted_join(seen, first_pages, ["product_id"], ["user_id"], "left", hot)
        .repartition("user_id")
        .groupBy("user_id")
        .agg(
            *alias_expressions(
                taken="collect_list(place)",
                weakness="flatten(collect_list(weaknesses))",
                place="flatten(collect_list(places))",
                frontier="min(page_end)",
            )
        )
    )
    ranked = pages_by_user.selectExpr(
        "*", "sort_array(arrays_zip(weakness, place)) AS offers"
    )
    top_candidates = ranked.selectExpr(
        "*",
        f"""transform(slice(array_except(offers.place, taken), 1, {k}),
                unseen -> offers[int(array_position(offers.place, unseen)) - 1]) AS chosen""",
    )
    return top_candidates.selectExpr(
        "user_id",
        "transform(chosen, entry -> struct(entry.place AS place, -entry.weakness AS tie)) AS best",
        f"frontier IS NULL OR coalesce(get(chosen, {k - 1}) <= frontier, false) AS is_settled",
    )


def _top_unseen_neighbors(
    seen: DataFrame, pages: DataFrame, k: int, hot: HotKeys
) -> DataFrame:
    """Return at least the top `k` unseen neighbors of each product that a user has seen.

    Every user-product pair joins the first page. Only pairs still short of `k` join the next one.
    """
    seen_flags = seen.selectExpr("user_id", "place", "true AS is_seen")
    pending_pairs = seen.selectExpr("user_id", "product_id", f"{k}L AS wanted")
    page_results = []
    while not page_results or not pending_pairs.isEmpty():
        page = pages.filter(F.col("page") == len(page_results))
        candidates = salted_join(
            pending_pairs, page, ["product_id"], ["user_id"], hot=hot
        )
        flagged = materialize(
            candidates.join(seen_flags, ["user_id", "place"], "left"), "offers"
        )
        page_results.append(
            flagged.filter("is_seen IS NULL").select("user_id", "place", "tie")
        )
        pending_pairs = (
            flagged.filter("page < last")
            .groupBy("user_id", "product_id")
            .agg(*alias_expressions(wanted="max(wanted) - count_if(is_seen IS NULL)"))
            .filter("wanted > 0")
        )
    return reduce(DataFrame.union, page_results)


def _top_unseen_by_popularity(seen: DataFrame, k: int) -> DataFrame:
    """Return the popularity ranks of each user's `k` most popular unseen products.

    No other zero-affinity product can outrank them. The ranks are generated from the gaps between
    those the user has seen, which avoids a cross join between users and the catalog.
    """
    seen_ranks = seen.select("user_id", "place").union(
        seen.selectExpr("user_id", "0L").distinct()
    )
    return (
        SlicedWindow(seen, ["user_id"], ["place"])
        .add(
            seen_ranks,
            next=lead_struct("place"),
            taken=running_aggregate("sum", "int(place > 0)"),
        )
        .selectExpr(
            "user_id", "place + 1 AS low", f"least(next.place - 1, taken + {k}) AS high"
        )
        .filter("low <= high")
        .selectExpr("user_id", "explode(sequence(low, high)) AS place")
    )
