"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each node is merged into the lowest-hash node among itself and its neighbours, until no edges
remain. The graph shrinks by a constant factor per iteration regardless of its topology, so even a
long chain takes O(log n) iterations. Each iteration is checkpointed to shared storage, so losing an
executor requires recomputing at most one.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from eventquay.functions.expressions import alias_expressions
from eventquay.operators.skew import HotKeys, find_hot_keys, salted_join
from eventquay.storage.workspace import materialize, scratch_tables


class FinalPass(NamedTuple):
    """Strategy for labelling the graph once it has at most `max_edges` edges."""

    max_edges: int
    label: Callable[[DataFrame], DataFrame]


_EMPTY_GRAPH_PASS = FinalPass(0, lambda edges: edges.toDF("node", "component").limit(0))


def connected_components(
    edges: DataFrame, final_pass: FinalPass = _EMPTY_GRAPH_PASS
) -> DataFrame:
    """Return each `node` in the undirected edges (`a`, `b`) with its `component` label."""
    with scratch_tables(edges.sparkSession, "contraction") as checkpoint:
        history = []
        edges = checkpoint(edges.select("a", "b"))
        while edges.count() > final_pass.max_edges:
            endpoints = edges.selectExpr(
                "explode(array(a, b)) AS node",
                f"""least(struct(xxhash64({len(history)}, a) AS luck, a AS id),
                          struct(xxhash64({len(history)}, b) AS luck, b AS id)) AS pick""",
            )
            representatives = checkpoint(
                endpoints.groupBy("node").agg(
                    *alias_expressions(component="min(pick).id")
                )
            )
            hot_keys = find_hot_keys(endpoints, ["node"])
            history.append((representatives, hot_keys))
            edges = checkpoint(_contract_edges(edges, representatives, hot_keys))

        labels = final_pass.label(edges)
        for representatives, hot_keys in reversed(history):
            final_labels = labels.toDF("component", "final")
            joined_df = salted_join(
                representatives, final_labels, ["component"], ["node"], "left", hot_keys
            )
            labels = joined_df.selectExpr(
                "node", "coalesce(final, component) AS component"
            )
        return materialize(labels, "components")


def _contract_edges(
    edges: DataFrame, representatives: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace each endpoint with its representative, then drop self-loops and duplicate edges."""
    a_mapped_df = salted_join(
        edges, representatives.toDF("a", "new_a"), ["a"], spread_by=["b"], hot=hot_keys
    )
    return (
        salted_join(
            a_mapped_df,
            representatives.toDF("b", "new_b"),
            ["b"],
            spread_by=["a"],
            hot=hot_keys,
        )
        .filter("new_a <> new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )
