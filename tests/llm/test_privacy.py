"""Tests for PII detection: base rules against reference regexes, and the learned span classifier.

All names, addresses, numbers and keys here are synthetic test data.
"""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventquay.llm.jobs import personal_data
from eventquay.llm.privacy.candidates import find_candidates
from eventquay.llm.privacy.model import estimate_accuracies
from eventquay.llm.privacy.spans import find_personal_data, fit_span_classifier, redact
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_table_rows
from tests.support.compare import collect_tuples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [*"a@.+-_ ()01é😀٣\n", "a@b.c", "255", "256", "1.2.", "0000", "+4912"]
FRAGMENTS += ["4111111111111111"]


def reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn = sum(
                sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def base_spans(text):
    _, candidates = find_candidates(pa.array([text])).get(0, (text, []))
    return [span[:3] for span in candidates if span.is_base]


@settings(deadline=None, derandomize=True, max_examples=600)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_base_rules_match_reference_patterns(text):
    assert base_spans(text) == list(reference_spans(text))


@pytest.mark.parametrize(
    "run", ["a", "1", "1 ", "1.", "+1", "a@", "Aa ", "a1", "0:", "a-"]
)
def test_search_does_not_hang_on_long_repetitive_input(run):
    text = f"{run * 100_000}, 1.2.3.4 (at) x@y.z"
    assert ("email", len(text) - 5, len(text)) in base_spans(text)


def test_sample_corpus_reports_base_spans_without_flagging_clean_texts(
    spark, sample_dir
):
    texts = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    rows = collect_tuples(personal_data(spark, sample_dir))
    assert [row[0] for row in rows] == sorted(texts)
    for doc_id, *counts, checksum, spans in rows:
        expected = list(reference_spans(texts[doc_id]))
        serialized = [":".join(map(str, span)) for span in expected]
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in REFERENCE_PATTERNS
        ]
        assert checksum == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        assert set(serialized) <= set(spans.split(","))
        assert bool(spans) == bool(
            expected or re.search(r'token = "|\d{16}', texts[doc_id])
        )


def test_estimates_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = true_labels * np.where(rng.random((20_000, 4)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.7
    distinct, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_accuracies(distinct, counts, np.full(4, 0.8)) == pytest.approx(
        accuracies, abs=0.02
    )


def test_classifier_redacts_pii_missed_by_base_rules_without_false_positives(spark):
    cases = {
        "😀 write to jo@example.org or jo [at] example [dot] org": "😀 write to <EMAIL> or <EMAIL>",
        "call (415) 555-0134 or +1 415 555 0134.": "call <PHONE> or <PHONE>.",
        "her card 4111 1111 1111 1112 has a typo": "her card <CARD> has a typo",
        "paid in 2024 4111111111111111": "paid in 2024 <CARD>",
        "ask Dr. Quenby, or else Maria Garcia": "ask Dr. <NAME>, or else <NAME>",
        "she lives at 12 Tumbledown Lane": "she lives at <ADDRESS>",
        "ssn 123-45-6789, password: q8w7e6r5t4y3u2i1o0p9z": "ssn <SSN>, password: <SECRET>",
        "seen from 2001:db8::8a2e:370": "seen from <IP>",
    }
    clean_texts = [
        "order 1234567890123456 has shipped",
        "version 10.0.19041.1288 of the General Public License",
        "commit 0b96a8c8d79c4a5085c919698889f59b72ab7bb6",
        "pi is 3.14159265358979323, as 20 Clever Foxes know",
    ]
    docs = documents(spark, enumerate([*cases, *clean_texts]))
    redacted = collect_tuples(redact(docs, fit_span_classifier(docs)), "doc_id", "text")
    assert [text for _, text in redacted] == [*cases.values(), *clean_texts]


def test_handles_edge_case_rows_and_empty_input(spark):
    empty_df = documents(spark, [])
    untrained_model = fit_span_classifier(empty_df)
    assert find_personal_data(empty_df, untrained_model).isEmpty()

    docs = documents(spark, [*EDGE_CASE_ROWS, *[(None, "at 10.0.0.1")] * 2])
    result = find_personal_data(docs, fit_span_classifier(docs)).select(
        "spans.end", "start"
    )
    assert collect_tuples(result) == [([11], "mine")] * 2 + [([], "mine")] * len(
        EDGE_CASE_ROWS
    )
