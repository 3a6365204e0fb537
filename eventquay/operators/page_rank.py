"""Weighted PageRank with one join and one aggregation per iteration.

Teleport and dangling-node mass is spread evenly over all nodes, which usually requires a global sum
in every iteration. Instead, a virtual node, the teleport pool, is added with a transition to every
node. Each contribution to a node also credits the pool in advance with the fraction that the node
will not pass along its outgoing links.

The `place` column identifies a node or the pool: an array holding the node id, or null for the
pool. Unlike a bare null, it works as a join key. Outgoing transitions are salted into `lanes`
buckets so that neither a hub nor the pool ends up in a single task.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from eventquay.functions.expressions import alias_expressions
from eventquay.operators.skew import find_hot_keys, salted_join
from eventquay.storage.workspace import Store, cached, materialize, scratch_tables

LINKS_PER_SALT = 10_000

# Iterations between checkpoints to shared storage, which truncate lineage and bound recovery cost.
CHECKPOINT_INTERVAL = 5

_SOURCE_KEYS = ["place", "lane"]


@dataclass(frozen=True)
class _TeleportPool:
    """The teleport pool's null id as SQL, its target node count and its salt bucket count."""

    node: str
    receivers: int
    lanes: int


def page_rank(
    links: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_lane: int = LINKS_PER_SALT,
) -> DataFrame:
    """Return the `score` and `in_links` count of each `node` after the given `iterations`.

    `links` has one row per (`source`, `target`) with a positive `weight`. A row with a null
    target only declares its source as a node. Dangling nodes distribute their score over all
    nodes, so scores always sum to 1.
    """
    with scratch_tables(links.sparkSession, "page-rank") as store:
        scores = _run_iterations(
            store(links), iterations, damping, links_per_lane, store
        )
        return materialize(scores, "scores")


def _run_iterations(
    links: DataFrame, iterations: int, damping: float, links_per_lane: int, store: Store
) -> DataFrame:
    nodes = store(_build_nodes(links, damping, links_per_lane))
    num_nodes, initial_pool_score = nodes.selectExpr(
        "greatest(count(*), 1)", "coalesce(avg(pooled), 0)"
    ).first()
    pool = _TeleportPool(
        f"CAST(NULL AS {dict(nodes.dtypes)['node']})",
        num_nodes,
        1 + num_nodes // links_per_lane,
    )

    scores = nodes.selectExpr(
        "array(node) AS place", "lanes", f"1 / {num_nodes} AS score"
    ).union(
        links.sparkSession.sql(
            f"SELECT array({pool.node}), {pool.lanes}, {initial_pool_score!r}D"
        )
    )
    transitions = store(
        _build_transitions(links.filter("target IS NOT NULL"), nodes, pool, damping)
    )
    # Partition and cache the transitions once so that each join shuffles only the scores.
    with cached(
        transitions.repartition(*_SOURCE_KEYS).sortWithinPartitions(*_SOURCE_KEYS)
    ) as transitions:
        for iteration in range(1, iterations + 1):
            scores = (
                scores.selectExpr(
                    "place", "score", "explode(sequence(0, lanes - 1)) AS lane"
                )
                .join(transitions, _SOURCE_KEYS)
                .groupBy(*alias_expressions(place="target", lanes="target_lanes"))
                .agg(*alias_expressions(score="sum(score * share)"))
            )
            if iteration < iterations and iteration % CHECKPOINT_INTERVAL == 0:
                scores = store(scores)
    final_scores = scores.selectExpr("place[0] AS node", "score")
    return final_scores.join(nodes, "node").select("node", "score", "in_links")


def _build_nodes(links: DataFrame, damping: float, links_per_lane: int) -> DataFrame:
    """Compute each node's in-degree, out-weight, salt count and teleport fraction (`pooled`)."""
    outgoing = links.selectExpr(
        "source AS node", "nvl2(target, weight, NULL) AS sent", "0 AS got"
    )
    incoming = links.filter("target IS NOT NULL").selectExpr("target", "NULL", "1")
    return (
        outgoing.union(incoming)
        .groupBy("node")
        .agg(
            *alias_expressions(
                in_links="sum(got)",
                out_weight="sum(sent)",
                lanes=f"int(1 + count(sent) DIV {links_per_lane})",
                pooled=f"if(count(sent) = 0, 1, 1 - {damping}D)",
            )
        )
    )


def _build_transitions(
    links: DataFrame, nodes: DataFrame, pool: _TeleportPool, damping: float
) -> DataFrame:
    """Build the transition matrix: the `share` of score moved from each `place` to each `target`."""
    sources = nodes.selectExpr("node AS source", "lanes", "out_weight")
    targets = nodes.selectExpr("node AS target", "lanes AS target_lanes", "pooled")
    links_with_source = salted_join(links, sources, ["source"], spread_by=["target"])
    hot_targets = find_hot_keys(links, ["target"])
    link_transitions = salted_join(
        links_with_source, targets, ["target"], ["source"], hot=hot_targets
    ).selectExpr(
        *targets.columns,
        "source",
        "lanes",
        f"{damping}D * weight / out_weight AS share",
    )
    teleport_transitions = targets.selectExpr(
        "*", pool.node, str(pool.lanes), f"1 / {pool.receivers}"
    )
    return (
        link_transitions.union(teleport_transitions)
        .selectExpr(
            "array(source) AS place",
            "pmod(hash(target), lanes) AS lane",
            f"""stack(2, target, target_lanes, share, {pool.node}, {pool.lanes}, share * pooled)
                AS (receiver, target_lanes, share)""",
        )
        .groupBy(
            *_SOURCE_KEYS, *alias_expressions(target="array(receiver)"), "target_lanes"
        )
        .agg(*alias_expressions(share="sum(share)"))
    )
