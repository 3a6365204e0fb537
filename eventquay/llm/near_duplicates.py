"""Near-duplicate detection using MinHash LSH candidates verified by exact Jaccard similarity.

A bucket may hold a third of the corpus, so its pairs are never enumerated:

1. Documents with identical shingle sets are deduplicated.
2. Each bucket's hub is the member with the largest total bucket size across all bands. Buckets
   that share a hub form a candidate group, and each member is compared only with the hub.
3. Most groups are then a single connected component and need no more work. In the rest, members
   that share too few shingles with other components to match any of them are pruned.
4. The remaining members of each group are compared exactly, in tiles of bounded size. Pairs within
   the largest component are skipped, and a tile returns only edges that merge components.

The resulting components match those of an all-pairs comparison within every group. Clusters of
duplicates or of documents with shared boilerplate take time linear in their size.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventquay.functions.expressions import alias_expressions
from eventquay.llm.minhash import CirculantMinHash, build_shingle_sets
from eventquay.llm.support.arrays import from_arrow_lists, to_arrow_lists
from eventquay.llm.support.joins import filter_by_ids, with_group_aggregates
from eventquay.llm.support.tasks import Columns, scan_texts
from eventquay.operators.components import FinalPass, connected_components
from eventquay.operators.skew import HotKeys, find_hot_keys, salted_join
from eventquay.storage.workspace import Store, materialize, scratch_tables

# A tile compares two blocks of about this many shingles. Each document adds a fixed weight on top
# of its shingle count, which also limits a block to about 128 documents.
BLOCK_SHINGLES = 1 << 17
_DOCUMENT_WEIGHT = 1024

# The similarity graph is contracted across the cluster until it has at most this many edges (4 MB).
FINAL_EDGES = 250_000


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    Two documents share an edge if the Jaccard similarity of their word shingles is at least
    `similarity`; see `build_shingle_sets`. Every edge is verified on the full sets, and banding
    misses an edge with probability at most `miss_rate`. `component_id` is the smallest id in the
    connected component, and the document with that id is marked `kept`.

    Null texts and texts without words have no shingles and no edges. Texts may have any length.
    Rows sharing a `doc_id` are duplicates of one document and get the same result. Rows with a null
    id are not compared: they are kept and have no component. Empty input produces empty output.
    """
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "similarity must be above 0 and at most 1, and a shingle needs a word"
        )
    threshold = Fraction(similarity).limit_denominator(10_000)
    scheme = CirculantMinHash.for_similarity(similarity, miss_rate)
    with scratch_tables(docs.sparkSession, "near-duplicates") as store:
        sketches = store(_compute_sketches(docs, shingle_words, scheme))
        unique_sketches = store(
            sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
            .groupBy("digest")
            .agg(*alias_expressions(doc_id="min(doc_id)", buckets="any_value(buckets)"))
        )
        candidates = store(_build_candidate_groups(unique_sketches, store))
        candidate_ids = store(
            candidates.selectExpr("explode(array(hub, doc_id)) AS doc_id").distinct()
        )
        shingle_sets = _compute_shingles(docs, candidate_ids, shingle_words, store)

        hot_hubs = find_hot_keys(candidates, ["hub"])
        edges = store(_find_hub_edges(candidates, shingle_sets, threshold, hot_hubs))
        unresolved = _find_unresolved_members(
            candidates,
            shingle_sets,
            _label_components(edges),
            threshold,
            hot_hubs,
            store,
        )
        edges = edges.unionByName(
            _find_edges_by_tile(unresolved, shingle_sets, threshold, hot_hubs)
        )
        return materialize(
            _build_dedup_results(sketches, unique_sketches, _label_components(edges)),
            "duplicate-groups",
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one document from each group found by `find_near_duplicate_groups`."""
    duplicates = find_near_duplicate_groups(docs, **options).filter("NOT kept")
    return filter_by_ids(docs, duplicates, "left_anti")


def _compute_sketches(
    docs: DataFrame, shingle_words: int, scheme: CirculantMinHash
) -> DataFrame:
    def sketch_batch(ids: pa.Array, texts: pa.Array) -> Columns:
        hashes, bounds = build_shingle_sets(texts, shingle_words)
        buckets = scheme.buckets(scheme.signatures(hashes, bounds))
        return {
            "doc_id": ids,
            "n_shingles": np.diff(bounds),
            "digest": [
                xxhash.xxh3_128_digest(hashes[a:b])
                for a, b in pairwise(bounds.tolist())
            ],
            "buckets": to_arrow_lists(
                buckets.ravel(), np.arange(len(ids) + 1) * scheme.bands
            ),
        }

    return scan_texts(
        docs,
        sketch_batch,
        "doc_id long, n_shingles long, digest binary, buckets array<long>",
    )


def _compute_shingles(
    docs: DataFrame, wanted: DataFrame, shingle_words: int, store: Store
) -> DataFrame:
    """Return one `shingles` row per `wanted` id, shuffling them only if there are duplicates."""

    def shingle_batch(ids: pa.Array, texts: pa.Array) -> Columns:
        hashes, bounds = build_shingle_sets(texts, shingle_words)
        return {
            "doc_id": ids,
            "shingles": to_arrow_lists(hashes.view(np.int64), bounds),
        }

    selected_docs = filter_by_ids(docs.select("doc_id", "text"), wanted)
    shingle_sets = store(
        scan_texts(selected_docs, shingle_batch, "doc_id long, shingles array<long>")
    )
    return (
        store(shingle_sets.distinct())
        if shingle_sets.count() > wanted.count()
        else shingle_sets
    )


def _build_candidate_groups(sketches: DataFrame, store: Store) -> DataFrame:
    """Select a `hub` for each bucket and pair it with every other `doc_id` in that bucket."""
    doc_buckets = sketches.selectExpr("doc_id", "explode(buckets) AS bucket")
    hot_buckets = find_hot_keys(doc_buckets, ["bucket"])
    # Salt hot buckets and estimate their size as the count per salt times the number of salts.
    n_salts = hot_buckets.lanes(["bucket"])
    count_per_salt = (
        f"count(*) OVER (PARTITION BY bucket, pmod(hash(doc_id), {n_salts}))"
    )
    members = store(
        doc_buckets.selectExpr("*", f"{n_salts} * {count_per_salt} AS members").filter(
            "members > 1"
        )
    )
    # A document is in one bucket per band, so this window is small.
    scored = members.selectExpr(
        "*", "sum(members) OVER (PARTITION BY doc_id) AS company"
    )
    with_hubs = with_group_aggregates(
        scored,
        "bucket",
        ["doc_id"],
        hot=hot_buckets,
        hub="max(struct(company, doc_id)).doc_id",
    )
    return with_hubs.filter("doc_id <> hub").select("hub", "doc_id").distinct()


def _meets_jaccard_threshold(overlap, size_sum, threshold: Fraction):
    """Check whether the Jaccard similarity of two sets is at least `threshold`.

    `overlap` is the size of their intersection, and `size_sum` is the sum of their sizes. The
    arithmetic is exact and works on both Spark columns and NumPy arrays.
    """
    return (
        overlap * (threshold.denominator + threshold.numerator)
        >= size_sum * threshold.numerator
    )


def _find_hub_edges(
    candidates: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    hot_hubs: HotKeys,
) -> DataFrame:
    members = candidates.hint("shuffle_hash").join(
        filter_by_ids(shingle_sets, candidates), "doc_id"
    )
    hub_shingles = filter_by_ids(
        shingle_sets, candidates.selectExpr("hub AS doc_id").distinct()
    )
    pairs = salted_join(
        members,
        hub_shingles.toDF("hub", "hub_shingles"),
        ["hub"],
        ["doc_id"],
        hot=hot_hubs,
    )
    overlap = F.size(F.array_intersect("shingles", "hub_shingles")).cast("long")
    size_sum = F.size("shingles").cast("long") + F.size("hub_shingles")
    return pairs.filter(
        _meets_jaccard_threshold(overlap, size_sum, threshold)
    ).selectExpr("hub AS a", "doc_id AS b")


def _find_unresolved_members(
    candidates: DataFrame,
    shingle_sets: DataFrame,
    components: DataFrame,
    threshold: Fraction,
    hot_hubs: HotKeys,
    store: Store,
) -> DataFrame:
    """Return candidate group members that could still match a member of another component."""
    spans_components = "min(component) < max(component)"
    labelled = candidates.join(components, "doc_id", "left").selectExpr(
        "hub", "doc_id", "coalesce(component, doc_id) AS component"
    )
    members = store(
        with_group_aggregates(
            labelled, "hub", ["doc_id"], "mixed", hot_hubs, mixed=spans_components
        )
    )
    member_shingles = store(
        filter_by_ids(shingle_sets, members).join(
            members.select("doc_id", "component").distinct().hint("shuffle_hash"),
            "doc_id",
        )
    ).selectExpr(
        "doc_id", "component", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shared_counts = (
        with_group_aggregates(
            member_shingles, "shingle", ["doc_id"], "mixed", mixed=spans_components
        )
        .groupBy("doc_id")
        .agg(*alias_expressions(size="bigint(max(size))", shared="count(*)"))
    )
    # Upper bound: the best possible match has exactly the shingles shared with other components.
    eligible_docs = shared_counts.filter(
        _meets_jaccard_threshold(
            F.col("shared"), F.col("size") + F.col("shared"), threshold
        )
    )
    eligible_members = store(members.drop("mixed").join(eligible_docs, "doc_id"))
    return store(
        with_group_aggregates(
            eligible_members, "hub", ["doc_id"], hot=hot_hubs, smallest="min(size)"
        )
        .filter(
            _meets_jaccard_threshold(
                F.col("shared"), F.col("size") + F.col("smallest"), threshold
            )
        )
        .select("hub", "doc_id", "component", "size")
    )


def _find_edges_by_tile(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction, hot_hubs: HotKeys
) -> DataFrame:
    """Return edges that merge all components with similar members in the same candidate group."""
    layouts = (
        members.groupBy("hub", "component")
        .agg(*alias_expressions(weight=f"sum(size + {_DOCUMENT_WEIGHT})"))
        .groupBy("hub")
        .agg(
            *alias_expressions(
                core="max(struct(weight, component)).component",
                core_blocks=f"ceil(max(weight) / {BLOCK_SHINGLES})",
                rim_blocks=f"ceil((sum(weight) - max(weight)) / {BLOCK_SHINGLES})",
            )
        )
        .filter("rim_blocks > 0")
    )
    # `core` is the largest component, and `rim_blocks` counts the blocks for all the others. Those
    # are numbered first and compared with every block. Core blocks are compared only with them.
    block_assignments = salted_join(
        members, layouts, ["hub"], ["doc_id"], hot=hot_hubs
    ).selectExpr(
        "hub",
        "doc_id",
        "component",
        """if(component = core, rim_blocks + pmod(xxhash64(doc_id), core_blocks),
              pmod(xxhash64(doc_id), rim_blocks)) AS block""",
        "if(component = core, rim_blocks, rim_blocks + core_blocks) AS partners",
        "rim_blocks",
    )
    tiles = (
        block_assignments.hint("shuffle_hash")
        .join(filter_by_ids(shingle_sets, members), "doc_id")
        .selectExpr("*", "explode(sequence(0L, partners - 1)) AS partner")
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
    )
    # Assign a group's tiles to consecutive partitions. Hashing would put several in the same one.
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        tiles.selectExpr(
            "*",
            f"int(pmod(hash(hub) + high * rim_blocks + low, {n_partitions})) AS task",
        )
        .repartitionById(n_partitions, "task")
        .groupBy("task", "hub", "low", "high")
        .applyInArrow(
            lambda tile: _compare_tile_blocks(tile, threshold), "a long, b long"
        )
    )


def _compare_tile_blocks(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare a tile's `low` and `high` blocks and return the edges that merge components."""
    tile = tile.sort_by("block")
    ids = tile["doc_id"].to_numpy()
    blocks = tile["block"].to_numpy()
    components = tile["component"].to_numpy().copy()
    hashes, bounds = from_arrow_lists(tile["shingles"])
    vocabulary, shingles = np.unique(hashes, return_inverse=True)
    sizes = np.diff(bounds)
    high_rows = np.flatnonzero((blocks == tile["high"][0].as_py()) & (sizes > 0))

    edges = []
    for row in (
        np.flatnonzero(blocks == tile["low"][0].as_py()) if len(high_rows) else ()
    ):
        has_shingle = np.zeros(len(vocabulary), dtype=bool)
        has_shingle[shingles[bounds[row] : bounds[row + 1]]] = True
        start = bounds[high_rows[0]]
        overlap = np.add.reduceat(
            has_shingle[shingles[start:]], bounds[high_rows] - start, dtype=np.int64
        )
        matches = high_rows[
            _meets_jaccard_threshold(overlap, sizes[row] + sizes[high_rows], threshold)
        ]
        while len(matches := matches[components[matches] != components[row]]):
            edges.append((ids[row], ids[matches[0]]))
            components[components == components[matches[0]]] = components[row]
    a, b = np.array(edges, dtype=np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _label_components(edges: DataFrame) -> DataFrame:
    """Label each `doc_id` in the graph with its `component`, identified by one member's id."""

    def run_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def find_root(node: int) -> int:
            while (parent_node := parent.setdefault(node, node)) != node:
                parent[node] = parent[parent_node]
                node = parent_node
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parent[find_root(b)] = find_root(a)
        if nodes := list(parent):
            yield pa.record_batch(
                {"node": nodes, "component": [find_root(node) for node in nodes]}
            )

    def run_final_pass(contracted_edges: DataFrame) -> DataFrame:
        return contracted_edges.coalesce(1).mapInArrow(
            run_union_find, "node long, component long"
        )

    return connected_components(edges, FinalPass(FINAL_EDGES, run_final_pass)).toDF(
        "doc_id", "component"
    )


def _build_dedup_results(
    sketches: DataFrame, unique_sketches: DataFrame, components: DataFrame
) -> DataFrame:
    canonical_ids = with_group_aggregates(
        components, "component", ["doc_id"], first="min(doc_id)"
    )
    canonical_by_digest = unique_sketches.join(
        canonical_ids, "doc_id", "left"
    ).selectExpr("digest", "coalesce(first, doc_id) AS first")
    return (
        salted_join(
            sketches.drop("buckets"),
            canonical_by_digest,
            ["digest"],
            ["doc_id"],
            "left",
        )
        .selectExpr(
            "doc_id",
            "n_shingles",
            "nvl2(doc_id, coalesce(first, doc_id), NULL) AS component_id",
        )
        .selectExpr("*", "doc_id <=> component_id AS kept")
    )
