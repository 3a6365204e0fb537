"""Tests comparing the array kernels with plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from eventquay.llm.support import arrays
from eventquay.llm.support.fitting import collect_stratified_sample, minimize
from tests.llm.corpus import documents
from tests.support.builders import make_df

TEXT_FRAGMENTS = st.sampled_from([*"aAbZé😀\0 \t\n\v\f\r\x1c\xa0", "a" * 7, "b" * 45])
TEXTS = st.lists(st.lists(TEXT_FRAGMENTS).map("".join), min_size=1)


@settings(deadline=None, derandomize=True)
@given(TEXTS)
def test_words_and_hashes_match_byte_level_split(texts):
    expected = [text.encode().split() for text in texts]
    flattened = [word for text in expected for word in text]
    words = arrays.Words.of(pa.array(texts))
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    assert words.strings(np.arange(len(flattened))) == [
        word.decode() for word in flattened
    ]
    for ignore_case, tokens in (
        (False, flattened),
        (True, [word.lower() for word in flattened]),
    ):
        hashes = words.hashes(ignore_case).tolist()
        assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_slices_cover_all_texts_within_size_limits(monkeypatch):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 10)
    monkeypatch.setattr(arrays, "SLICE_ROWS", 3)
    texts = pa.array(["x" * size for size in (4, 6, 1, 25, 0, 0, 0, 0)])
    bounds = [(batch.start, batch.stop) for batch in arrays.slices(texts)]
    assert bounds == [(0, 2), (2, 3), (3, 4), (4, 7), (7, 8)]


def test_minimize_converges_on_rosenbrock():
    def rosenbrock(point):
        x, y = point
        gradient = np.array([2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)])
        return (x - 1) ** 2 + 100 * (y - x * x) ** 2, gradient

    assert np.allclose(minimize(rosenbrock, np.zeros(2), 200), 1, atol=1e-3)


def test_stratified_sample_respects_limits_and_keeps_rare_label(spark):
    docs = documents(spark, [(doc_id, f"{doc_id:010}") for doc_id in range(1000)])
    label_rows = [
        (doc_id, "common" if doc_id >= 5 else "rare") for doc_id in range(1000)
    ]
    labels = make_df(
        spark, [*label_rows, (None, "rare"), (7, None)], "doc_id long, label string"
    )

    sample = collect_stratified_sample(docs, labels, max_rows=40, max_bytes=10_000)
    assert (sample.labels, sample.totals.tolist()) == (["common", "rare"], [995, 5])
    assert 25 <= len(sample.texts) <= 40
    assert np.count_nonzero(sample.classes) == 5
    truncated = collect_stratified_sample(
        docs.repartition(5), labels, max_rows=40, max_bytes=105
    )
    assert truncated.texts == sample.texts[:10]
