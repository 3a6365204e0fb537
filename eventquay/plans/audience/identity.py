"""Identity resolution: group the user ids that belong to one person or household."""

from pyspark.sql import DataFrame, SparkSession

from eventquay.functions.expressions import alias_expressions
from eventquay.operators.components import connected_components
from eventquay.operators.ordered import SlicedWindow, partition_aggregate
from eventquay.operators.skew import filter_by_keys
from eventquay.sources.datasets import STORED_EVENTS
from eventquay.storage.workspace import materialize

MAX_NEIGHBOURS = 20


def build_identity_groups(
    events: DataFrame, max_neighbours: int = MAX_NEIGHBOURS
) -> DataFrame:
    """Group users who are connected by shared sessions, directly or transitively.

    A user who shares sessions with more than `max_neighbours` others is treated as a shared login,
    such as a guest id. It forms its own group and links no other users. Each group is identified
    by its smallest user id.
    """
    identified_events = events.filter("user_id <> ''")
    session_users = identified_events.filter("session_id <> ''").select(
        "session_id", "user_id"
    )
    shared_sessions = materialize(
        SlicedWindow(session_users, ["session_id"], ["user_id"])
        .add(session_users.distinct(), users=partition_aggregate("sum", "1"))
        .filter("users > 1")
        .selectExpr(
            "session_id", "user_id", f"users > {max_neighbours + 1} AS is_crowded"
        ),
        "shared-sessions",
    )
    small_sessions = shared_sessions.filter("NOT is_crowded")
    shared_logins = materialize(
        shared_sessions.filter("is_crowded")
        .select("user_id")
        .union(_find_high_degree_users(small_sessions, max_neighbours))
        .distinct(),
        "shared-logins",
    )

    # An edge from each user to the session's smallest user id is enough to connect them all.
    edges = filter_by_keys(
        small_sessions, shared_logins, spread_by=["session_id"], how="left_anti"
    ).selectExpr("min(user_id) OVER (PARTITION BY session_id) AS a", "user_id AS b")
    components = materialize(connected_components(edges.filter("a <> b")), "components")
    groups = SlicedWindow(components, ["component"], ["node"]).add(
        components,
        smallest=partition_aggregate("min", "node"),
        members=partition_aggregate("sum", "1"),
    )
    return (
        identified_events.select("user_id")
        .distinct()
        .join(groups.withColumnRenamed("node", "user_id"), "user_id", "left")
        .join(shared_logins.selectExpr("user_id", "true AS shared"), "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(smallest, user_id) AS group_id",
            "coalesce(members, 1) AS group_size",
            "shared IS NOT NULL AS is_shared",
        )
    )


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to an identity group based on shared sessions."""
    return build_identity_groups(STORED_EVENTS.read(spark, data_dir))


def _find_high_degree_users(session_users: DataFrame, max_neighbours: int) -> DataFrame:
    """Find users with too many neighbours across sessions of at most `max_neighbours` + 1 users.

    Larger sessions need no counting, since all their users already exceed the limit.
    """
    return (
        session_users.groupBy("session_id")
        .agg(*alias_expressions(users="collect_list(user_id)"))
        .selectExpr("users", "explode(users) AS user_id")
        .selectExpr("user_id", "explode(array_remove(users, user_id)) AS neighbour")
        .groupBy("user_id")
        .agg(*alias_expressions(neighbours="count(DISTINCT neighbour)"))
        .filter(f"neighbours > {max_neighbours}")
        .select("user_id")
    )
