"""Test connected components, PageRank and frequent paths against pure Python references."""

from collections import Counter, defaultdict
from itertools import groupby, pairwise, product
from unittest.mock import Mock

import pytest

from eventquay.operators import subsequences
from eventquay.operators.components import connected_components
from eventquay.operators.page_rank import page_rank
from eventquay.operators.subsequences import STEPS, find_frequent_paths
from eventquay.plans.audience.identity import build_identity_groups
from eventquay.plans.audience.navigation import (
    frequent_category_paths,
    product_navigation_rank,
)
from eventquay.sources.datasets import STORED_EVENTS
from tests.support.builders import make_df, make_stored_event
from tests.support.compare import assert_same_rows, read_dataset_rows, collect_tuples


def session_view_paths(data_dir: str, column: str) -> list[list[str]]:
    """Return each session's viewed `column` values in order, collapsing consecutive duplicates."""
    events = read_dataset_rows(data_dir, "stored_events")
    sequences = defaultdict(list)
    for event in sorted(
        events, key=lambda event: (event["timestamp"], event["event_id"])
    ):
        if event["event_type"] == "view" and event["session_id"] and event[column]:
            sequences[event["session_id"]].append(event[column])
    return [[item for item, _ in groupby(seq)] for seq in sequences.values()]


def reference_page_rank(nodes: set, edges: Counter, iterations: int) -> dict:
    out_weights = Counter()
    for (source, _), weight in edges.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        contribs = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in edges.items():
            contribs[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contrib
            for node, contrib in contribs.items()
        }
    return scores


def test_navigation_rank_matches_brute_force(spark, data_dir):
    sequences = session_view_paths(data_dir, "product_id")
    edges = Counter(edge for seq in sequences for edge in pairwise(seq))
    scores = reference_page_rank(
        {product for seq in sequences for product in seq}, edges, 20
    )
    in_links = Counter(target for _, target in edges)
    expected = [
        {"product_id": product, "score": score, "in_links": in_links[product]}
        for product, score in scores.items()
    ]
    assert_same_rows(product_navigation_rank(spark, data_dir), expected)


@pytest.mark.parametrize("iterations", [1, 7])
def test_page_rank_handles_hub_dangling_and_isolated_nodes(
    spark, tiny_slices, iterations
):
    edges = Counter(
        {(0, spoke): spoke for spoke in range(1, 30)} | {(1, 0): 1, (2, 1): 3}
    )
    rows = [(*edge, weight) for edge, weight in edges.items()] + [(99, None, 1)]
    graph = make_df(spark, rows, "source int, target int, weight long")
    scores = dict(
        collect_tuples(page_rank(graph, iterations, links_per_lane=4), "node", "score")
    )
    assert scores == pytest.approx(
        reference_page_rank({*range(30), 99}, edges, iterations)
    )


def test_category_paths_match_brute_force(spark, data_dir):
    sequences = session_view_paths(data_dir, "product_category")
    support = Counter()
    for seq in sequences:
        paths = {()}
        for category in seq:
            paths |= {(*path, category) for path in paths if len(path) < 4}
        support.update(path for path in paths if len(path) >= 2)
    expected = [
        dict(zip(STEPS, (*path, None, None)))
        | {"session_count": n, "support": n / len(sequences)}
        for path, n in support.items()
        if n >= 2 and 1000 * n >= len(sequences)
    ]
    assert_same_rows(frequent_category_paths(spark, data_dir), expected)


def test_infrequent_paths_are_pruned_before_extension(spark, monkeypatch):
    quadruples_spy = Mock(wraps=subsequences._quadruples)
    monkeypatch.setattr(subsequences, "_quadruples", quadruples_spy)
    # All pairs of the 30 items are frequent; the crawler sequence has all 810,000 length-4 paths.
    sequences = [[*range(30)] * 4, [0, 1, 2, 3], *product(range(30), repeat=2)]
    steps = [
        (n, pos, item)
        for n, seq in enumerate(sequences)
        for pos, item in enumerate(seq)
    ]
    paths = find_frequent_paths(
        make_df(spark, steps, "sequence int, position int, item int"), 0, 2
    )

    long_paths = paths.filter("step_3 IS NOT NULL").selectExpr(
        f"concat_ws('', {', '.join(STEPS)})"
    )
    assert collect_tuples(long_paths) == [
        ("012",),
        ("0123",),
        ("013",),
        ("023",),
        ("123",),
    ]
    assert quadruples_spy.call_args.args[0].count() == 2 * 4


def test_connected_components_of_chain_star_and_pair(spark, tiny_slices):
    edges = [
        *pairwise(range(200)),
        *((300, leaf) for leaf in range(301, 400)),
        (501, 500),
    ]
    members = defaultdict(list)
    for node, label in collect_tuples(
        connected_components(make_df(spark, edges, "a int, b int"))
    ):
        members[label].append(node)
    assert sorted(members.values()) == [
        list(range(200)),
        list(range(300, 400)),
        [500, 501],
    ]


def test_shared_login_does_not_merge_identity_groups(spark):
    sessions = ["ab", "bc", "Xa", "Xd", "Xe", "PQRS", "tuv"]
    events = [
        make_stored_event(session + user, session_id=session, user_id=user)
        for session in sessions
        for user in session
    ]
    groups = build_identity_groups(
        make_df(spark, events, STORED_EVENTS), max_neighbours=2
    )
    assert collect_tuples(groups) == [
        *((user, user, 1, True) for user in "PQRSX"),
        *((user, "a", 3, False) for user in "abc"),
        *((user, user, 1, False) for user in "de"),
        *((user, "t", 3, False) for user in "tuv"),
    ]
