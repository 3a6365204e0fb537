"""Tests comparing contamination detection with a reference edit distance implementation."""

from random import Random

import pytest

from eventquay.llm.decontamination import (
    FuzzyMatcher,
    drop_contaminated_documents,
    find_contamination,
    add_line_variants,
)
from eventquay.llm.jobs import benchmark_leaks
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, read_table_rows
from tests.support.builders import make_df
from tests.support.compare import collect_tuples

# A synthetic benchmark question. Its 50 characters allow an edit distance of up to five.
QUESTION = "Which Straße leads from the mill to the old tower?"


def benchmark(spark, rows):
    return make_df(spark, rows, "item_id long, text string")


def min_edit_distance(item, text):
    costs = [0] * (len(text) + 1)
    for row, item_char in enumerate(item, start=1):
        prev, costs = costs, [row]
        for j, text_char in enumerate(text):
            costs.append(
                min(prev[j] + (item_char != text_char), prev[j + 1] + 1, costs[j] + 1)
            )
    return min(costs)


@pytest.mark.parametrize("error_rate", [0, 0.02, 0.1, 0.3])
def test_matcher_finds_exactly_the_items_within_max_edit_distance(error_rate):
    rng = Random(0)
    items = [
        "".join(rng.choices("ab😀", k=size)) for size in (1, 7, 20, 33, 64, 65, 150)
    ]
    texts = []
    for item in items * 6:
        for _ in range(rng.randint(0, int(1.6 * error_rate * len(item)) + 1)):
            pos = rng.randint(0, len(item))
            item = (
                item[:pos]
                + rng.choice(["", "a", "c"])
                + item[pos + rng.randint(0, 1) :]
            )
        prefix, suffix = (
            "".join(rng.choices("ab", k=rng.choice([0, 9]))) for _ in range(2)
        )
        texts.append(prefix + item + suffix)

    expected = [
        (text_index, item_index, distance)
        for text_index, text in enumerate(texts)
        for item_index, item in enumerate(items)
        if (distance := min_edit_distance(item, text)) <= error_rate * len(item) + 1e-9
    ]
    assert sorted(FuzzyMatcher(items, error_rate).occurrences(texts)) == expected


def test_detects_sample_corpus_contamination_without_false_positives(spark, sample_dir):
    items = read_table_rows(sample_dir, "benchmark", "item_id", "text")
    expected = []
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        casefolded = text.casefold()
        matches = sorted(
            item_id for item_id, item in items if item.casefold() in casefolded
        )
        item_ids_csv = ",".join(map(str, matches))
        expected.append(
            (doc_id, bool(matches), len(matches), item_ids_csv, 0 if matches else None)
        )
    assert sum(row[1] for row in expected) > 10
    assert collect_tuples(benchmark_leaks(spark, sample_dir)) == sorted(expected)


def test_matching_handles_edits_case_whitespace_and_multiple_blocks(spark):
    texts = [
        "WHICH STRASSE  leads\nfrom the mill to the old tower?",
        "Well. Wich Straße leeds from the mil to the olde tower!",
        "Well. Wich Straße leeds frum the mil to the olde tower!",
        "Which Straße leads from",
        "the mill to the old tower?",
    ]
    items = benchmark(
        spark, [(7, QUESTION), *((n, random_text(n, 10)) for n in range(3))]
    )
    matches = find_contamination(
        documents(spark, enumerate(texts)).coalesce(1), items, block_chars=100
    )
    assert collect_tuples(matches) == [(0, 7, 0), (1, 7, 5)]


def test_line_variants_match_a_single_long_line(spark):
    items = benchmark(
        spark, [(1, f"Answer briefly.\n{QUESTION}\n{random_text(0, 30)}")]
    )
    docs = documents(spark, enumerate(["Answer briefly.", QUESTION]))
    assert find_contamination(docs, items).isEmpty()
    assert collect_tuples(
        drop_contaminated_documents(docs, add_line_variants(items)), "doc_id", "item_id"
    ) == [(0, "mine")]


def test_handles_edge_case_rows_and_items(spark):
    tail = EDGE_CASE_ROWS[3][1][-200:]
    items = [
        (1, None),
        (2, " "),
        (3, tail),
        (3, tail),
        (3, tail + "!"),
        (None, random_text(8, 30)),
    ]
    matches = find_contamination(
        documents(spark, EDGE_CASE_ROWS),
        benchmark(spark, [*items, (4, random_text(6, 30))]),
    )
    assert collect_tuples(matches) == [
        (None, 4, 0),
        (4, 3, 0),
        (6, 4, 0),
        (7, 4, 0),
        *[(8, None, 0)] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, QUESTION)])
    ).isEmpty()
    assert find_contamination(
        documents(spark, EDGE_CASE_ROWS), benchmark(spark, [])
    ).isEmpty()
