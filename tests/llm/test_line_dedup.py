"""Tests comparing line deduplication with a brute-force reference implementation."""

from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

from eventquay.definitions import get_sql_definition
from eventquay.llm.jobs import repeated_lines
from eventquay.llm.line_dedup import drop_repeated_lines, keep_bitmaps
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, read_table_rows
from tests.support.compare import assert_same_rows, run_sql, collect_tuples

FOOTER = "All rights reserved by a made-up company."
RESULT_COLUMNS = ("doc_id", "n_lines", "n_dropped", "text")


def brute_force(rows, min_length=40, min_documents=5):
    def normalize(line):
        return line.encode().strip().lower().decode()

    ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= min_length:
                ids_by_line[normalize(line)].add(doc_id)
    max_ids = {
        line: max(ids) for line, ids in ids_by_line.items() if len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained = [
            line
            for line in lines
            if doc_id in (None, max_ids.get(normalize(line), doc_id))
        ]
        yield doc_id, len(lines), len(lines) - len(retained), text and "\n".join(
            retained
        )


def test_sample_corpus_matches_brute_force_and_reference_sql(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (*fields, sha256(text.encode()).hexdigest())
        for *fields, text in brute_force(rows)
    ]
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    result = repeated_lines(spark, sample_dir)
    assert collect_tuples(result) == sorted(expected)
    assert_same_rows(
        result, run_sql(get_sql_definition(repeated_lines), sample_dir).to_pylist()
    )


def test_applies_thresholds_and_normalizes_case_and_whitespace(spark):
    rare = "f" * 40
    short = "😀" * 39
    accented = "é" * 40
    rows = [
        (1, f"\t {FOOTER.upper()}\v\r\n{rare}\n{rare}\n{short}\n{accented}\n"),
        (2, f"{rare}\n{FOOTER}\n{short}\n{accented}\n{FOOTER}"),
        (3, f"{FOOTER}\n{rare}\n{short}\n{accented}"),
        (4, f"{FOOTER}\n{rare}\n{short}\n{accented}"),
        (5, f"{FOOTER}\n{short}\n{accented.upper()}\n{FOOTER}"),
        (6, f"\xa0{FOOTER}"),
    ]
    retained = f"{rare}\n{short}\n{accented}"
    assert collect_tuples(
        drop_repeated_lines(documents(spark, rows)), *RESULT_COLUMNS
    ) == [
        (1, 6, 1, f"{rare}\n{retained}\n"),
        (2, 5, 2, retained),
        (3, 4, 1, retained),
        (4, 4, 1, retained),
        (5, 4, 0, rows[4][1]),
        (6, 1, 0, rows[5][1]),
    ]


def test_omits_bitmap_words_with_no_dropped_lines(spark):
    rows = [(0, "\n" * 127 + FOOTER + "\n" * 200), (1, FOOTER)]
    bitmaps = keep_bitmaps(documents(spark, rows), min_documents=2)
    assert collect_tuples(bitmaps) == [(0, [(1, 2**63 - 1)])]


def test_hot_key_splitting_does_not_change_result(spark, tiny_slices):
    rng = Random(0)
    lines = [FOOTER] * 20 + [random_text(seed, 9) for seed in range(30)]
    rows = [(doc_id, "\n".join(rng.choices(lines, k=5))) for doc_id in range(300)]
    # This line is also a hot key, but it appears in only four documents.
    rows += [(-i, "\n".join([random_text(99, 9)] * 150)) for i in range(1, 5)]
    result = drop_repeated_lines(documents(spark, rows))
    assert collect_tuples(result, *RESULT_COLUMNS) == sorted(brute_force(rows))


def test_handles_edge_case_rows(spark):
    result = drop_repeated_lines(documents(spark, EDGE_CASE_ROWS), min_documents=2)
    assert Counter(collect_tuples(result, *RESULT_COLUMNS)) == Counter(
        brute_force(EDGE_CASE_ROWS, min_documents=2)
    )
    modified_docs = result.filter("n_dropped > 0")
    assert collect_tuples(modified_docs, "doc_id", "keep", "line") == [
        (6, "mine", "mine")
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).isEmpty()
