"""End-to-end pipeline tests on a synthetic corpus with one targeted case per stage."""

from collections import Counter

import pytest

import corpus_pipeline
from eventquay.llm.jobs import BENCHMARK, DOCUMENTS
from eventquay.storage.workspace import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, random_text, with_clashing_columns
from tests.support.builders import add_file, make_df
from tests.support.compare import collect_tuples

FOOTER = random_text(100, 12)
ITEM = random_text(101, 40)
ARTICLE = random_text(102, 200)
TEXTS = {
    **{doc_id: random_text(doc_id, 60) for doc_id in range(3)},
    10: None,
    11: "1234 5678",
    20: FOOTER,
    **{doc_id: f"{random_text(doc_id, 60)}\n{FOOTER}" for doc_id in range(21, 25)},
    30: ARTICLE,
    31: ARTICLE,
    32: f"{ARTICLE} and more",
    40: f"{random_text(40, 60)} {ITEM[:50]}{ITEM[55:]}",
}


def as_documents(rows):
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en" if doc_id else None,
            "n_chars": len(text or ""),
        }
        for doc_id, text in rows
    ]


@pytest.fixture
def folder(tmp_path):
    add_file(tmp_path, DOCUMENTS, as_documents(TEXTS.items()))
    add_file(tmp_path, BENCHMARK, [{"item_id": 0, "text": ITEM}])
    return str(tmp_path)


def test_each_stage_drops_only_the_expected_documents(spark, folder, monkeypatch):
    results = {}

    def materialize_spy(df, name):
        return results.setdefault(name, materialize(df, name))

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    packed = corpus_pipeline.run(spark, folder)

    remaining_ids = set(TEXTS)
    for name, dropped_ids in zip(
        results, [{10, 11}, {20}, {31, 32}, {40}, set()], strict=True
    ):
        remaining_ids -= dropped_ids
        assert collect_tuples(results[name], "doc_id") == [
            (doc_id,) for doc_id in sorted(remaining_ids)
        ]
        assert (
            name == "packing"
            or results[name].schema == DOCUMENTS.read(spark, folder).schema
        )

    deduplicated = collect_tuples(
        results["line_dedup"].filter("doc_id IN (23, 24)"), "text", "n_chars"
    )
    assert deduplicated == sorted(
        (text, len(text)) for text in (random_text(23, 60), TEXTS[24])
    )
    assert all(
        (len(ids), ids[-1]) == (n, 0)
        for ids, n in collect_tuples(packed, "ids", "length")
    )


@pytest.mark.parametrize(
    ("name", "gone"),
    [
        ("language_id", [1, 2, 3]),
        ("line_dedup", []),
        ("near_dedup", [7]),
        ("decontamination", []),
        ("packing", []),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_input(spark, folder, name, gone):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = with_clashing_columns(
        make_df(spark, as_documents(EDGE_CASE_ROWS), DOCUMENTS)
    )
    result = stage(spark, docs, folder)
    if name == "packing":
        result = result.filter("piece = 0")
    expected = Counter((doc_id,) for doc_id, _ in EDGE_CASE_ROWS if doc_id not in gone)
    assert Counter(collect_tuples(result, "doc_id")) == expected
    assert stage(spark, docs.limit(0), folder).isEmpty()


def test_language_stage_leaves_unlabelled_corpus_unchanged(spark, folder):
    docs = make_df(spark, [{"doc_id": 1, "text": ARTICLE}], DOCUMENTS)
    assert collect_tuples(
        corpus_pipeline.filter_languages(spark, docs, folder)
    ) == collect_tuples(docs)
