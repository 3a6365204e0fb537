"""Tests that shards are balanced, gapless and ordered, and need no Python on the executors."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventquay.llm.jobs import balanced_shards
from eventquay.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, read_table_rows
from tests.support.compare import collect_tuples


def assert_balanced_and_gapless(sharded, n_shards):
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    rows = collect_tuples(sharded, "shard", "slot", "size")
    for shard, slot, size in rows:
        slots_by_shard[shard].append(slot)
        shard_sizes[shard] += size
    mean_size = shard_sizes.total() / n_shards
    tolerance = max(0.001 * mean_size, *(size for *_, size in rows)) + 1
    assert set(slots_by_shard) <= set(range(n_shards))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(
        abs(shard_sizes[shard] - mean_size) <= tolerance for shard in range(n_shards)
    )


def test_sample_corpus_is_evenly_sharded_with_one_shuffle(spark, sample_dir, capsys):
    sharded = balanced_shards(spark, sample_dir)
    sharded.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == 1 and "Python" not in plan

    assert_balanced_and_gapless(sharded, 8)
    assert collect_tuples(
        sharded, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in sorted(
            read_table_rows(sample_dir, "documents", "doc_id", "text")
        )
    ]


def test_only_large_duplicate_groups_are_split_across_shards(spark):
    texts = (
        [random_text(i // 2, 8) for i in range(2000)]
        + ["copy " * 12] * 1000
        + ["x" * 500]
    )
    sharded = assign_shards(documents(spark, enumerate(texts)), 7)
    assert_balanced_and_gapless(sharded, 7)
    shard_counts = Counter(
        text for text, _ in set(collect_tuples(sharded, "text", "shard"))
    )
    assert {text for text, n_shards in shard_counts.items() if n_shards > 1} == {
        "copy " * 12
    }


def test_shard_files_are_sorted_by_custom_key(spark, tmp_path):
    ids = [-(2**63), *range(-100, 100), 2**63 - 1]
    docs = documents(spark, [(doc_id, "text") for doc_id in ids])
    write_shards(docs, f"{tmp_path}/shards", 2, key=F.col("doc_id"))
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert len(files) == 8
    assert [
        x for file in files for x in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ] == ids


def test_assigns_slots_to_edge_case_rows_and_preserves_other_columns(spark):
    sharded = assign_shards(documents(spark, EDGE_CASE_ROWS), 3)
    assert_balanced_and_gapless(sharded, 3)
    expected = [
        (doc_id, len(text or "") + 1, "mine") for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(collect_tuples(sharded, "doc_id", "size", "key")) == Counter(
        expected
    )


def test_identical_rows_share_a_shard_despite_skew(spark):
    assignments = collect_tuples(
        assign_shards(documents(spark, [(1, "same")] * 9), 3), "shard", "slot"
    )
    assert assignments == [(assignments[0][0], slot) for slot in range(9)]


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 8).isEmpty()
