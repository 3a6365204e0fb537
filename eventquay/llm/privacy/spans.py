"""Detect PII in a corpus in two passes: one to train on labeler votes and one to annotate spans."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventquay.llm.privacy.candidates import find_candidates
from eventquay.llm.privacy.labelers import profile
from eventquay.llm.privacy.model import PROFILE_LENGTH, SpanClassifier
from eventquay.llm.support.tasks import Columns, annotate_documents, scan_texts

_SPAN_SCHEMA = "struct<kind: string, start: long, end: long, is_base: boolean, probability: double>"


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit on all candidate spans in `docs`, collecting only per-profile counts to the driver."""

    def count_profiles(_: pa.Array, texts: pa.Array) -> Columns:
        candidates = find_candidates(texts).values()
        counter = Counter(
            profile(text, span) for text, spans in candidates for span in spans
        )
        return {"profile": list(counter), "seen": list(counter.values())}

    partial_counts = scan_texts(
        docs, count_profiles, "profile array<tinyint>, seen long"
    )
    totals = sorted(partial_counts.groupBy("profile").sum("seen").collect())
    counts = np.array([count for _, count in totals])
    return SpanClassifier.fit(
        _to_profile_matrix([row.profile for row in totals]), counts
    )


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier, min_probability: float = 0.6
) -> DataFrame:
    """Add a `spans` column of detected PII, sorted by kind (in `KINDS` order) and then position.

    A span has a `kind`, a `start` and an exclusive `end` in code points, and the classifier's
    `probability`. Validated base matches have `is_base` set and are always reported. Other
    candidates are reported if they score at least `min_probability`. Spans may overlap.

    Null and empty texts have no spans. Texts may have any length. Rows are processed independently,
    regardless of id. Empty input produces no rows.
    """
    return annotate_documents(
        docs,
        lambda texts: {"spans": _detect_spans(texts, classifier, min_probability)},
        f"spans array<{_SPAN_SCHEMA}>",
    )


def redact(
    docs: DataFrame, classifier: SpanClassifier, min_probability: float = 0.6
) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with a tag such as `<EMAIL>`.

    Overlapping spans are merged and use the first span's tag. A null text becomes empty.
    """

    def redact_batch(texts: pa.Array) -> Columns:
        spans_by_row = _detect_spans(texts, classifier, min_probability)
        return {
            "text": [
                _redact_text(text, spans)
                for text, spans in zip(texts.to_pylist(), spans_by_row)
            ]
        }

    return annotate_documents(docs, redact_batch, "text string")


def _detect_spans(
    texts: pa.Array, classifier: SpanClassifier, min_probability: float
) -> list[list[dict]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for row, (text, spans) in find_candidates(texts).items():
        probs = classifier.probabilities(
            _to_profile_matrix([profile(text, span) for span in spans])
        )
        spans_by_row[row] = [
            span._asdict() | {"probability": prob}
            for span, prob in zip(spans, probs.tolist())
            if span.is_base or prob >= min_probability
        ]
    return spans_by_row


def _redact_text(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]


def _to_profile_matrix(profiles: list) -> np.ndarray:
    return np.array(profiles, dtype=np.int64).reshape(-1, PROFILE_LENGTH)
