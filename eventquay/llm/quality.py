"""Grade document quality by ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed text features scores each document, and increasing thresholds
divide the scores into grades: the probability of at least a given grade is the sigmoid of the score
minus that grade's threshold. Unlike with one classifier per grade, these cumulative probabilities
are always monotonic, and rare grades benefit from all ratings.
"""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventquay.llm.support.arrays import Words, mix64, slices
from eventquay.llm.support.fitting import (
    LabelledSample,
    SparseRows,
    dot,
    collect_stratified_sample,
    minimize,
    sigmoid,
)
from eventquay.llm.support.tasks import Columns, annotate_documents

FEATURE_BITS = 20

_STEM_BYTES = 6
_L2_PENALTY = 1e-6
_MAX_FIT_ITERATIONS = 100
# A feature whose strongest association with a grade has this z-score gets a prior scale of 0.5.
_SIGNIFICANCE_THRESHOLD = 5.0

# Maps bytes to word-shape classes: lowercase (including non-ASCII), uppercase or digit.
# Punctuation and symbols stay distinct.
_BYTE_SHAPE_TABLE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
        + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
).astype(np.uint64)


@dataclass(frozen=True)
class GradeModel:
    """Ordinal regression model where `thresholds[k]` separates `grades[k]` from the next grade."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade for each text."""
        scores = extract_text_features(texts).times(self.weights)
        cutpoints = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        return -np.diff(sigmoid(scores[:, None] - cutpoints))


def fit_grade_model(
    docs: DataFrame, ratings: DataFrame, max_rows: int = 9000, max_bytes: int = 32 << 20
) -> GradeModel | None:
    """Fit a model on `ratings`, which has `doc_id` and a numeric `grade` (higher is better).

    The training sample is capped at `max_rows` texts and `max_bytes`; see
    `collect_stratified_sample`. Null grades are ignored, and a document with several grades uses
    the lowest. Returns None if no document is rated.
    """
    labels = ratings.selectExpr("doc_id", "double(grade) AS label")
    sample = collect_stratified_sample(docs, labels, max_rows, max_bytes)
    return fit_sample(sample) if sample.labels else None


def grade_documents(
    docs: DataFrame, model: GradeModel | None, at_least: float
) -> DataFrame:
    """Add `expected_grade` and `tail_probability`, the probability of a grade >= `at_least`.

    Both columns are null for null, empty and blank texts, and for all rows if `model` is None.
    Texts may have any length. Rows are graded independently, regardless of id. Empty input
    produces no rows.
    """
    if model is None:
        null_double = F.lit(None).cast("double")
        return docs.withColumns(
            {"expected_grade": null_double, "tail_probability": null_double}
        )

    def grade_batch(texts: pa.Array) -> Columns:
        probs = model.chances(texts)
        is_blank = np.array(
            [not text or text.isspace() for text in texts.cast("binary").to_pylist()]
        )
        tail_probs = np.clip(probs[:, model.grades >= at_least].sum(axis=1), 0, 1)
        return {
            "expected_grade": pa.array(
                (probs * model.grades).sum(axis=1), mask=is_blank
            ),
            "tail_probability": pa.array(tail_probs, mask=is_blank),
        }

    return annotate_documents(
        docs, grade_batch, "expected_grade double, tail_probability double"
    )


def extract_text_features(texts: pa.Array) -> SparseRows:
    """Return the square root of each hashed feature's relative frequency in each text.

    Each word contributes four features: the word itself, its stem, its shape, and the log count
    within the text of the bigram it forms with the previous word.
    """
    words = Words.of(texts)
    word_counts = np.diff(words.bounds)
    rows = np.repeat(np.arange(len(texts), dtype=np.uint64), word_counts)
    word_hashes = words.hashes(ignore_ascii_case=True)
    stems = replace(words, lengths=np.minimum(words.lengths, _STEM_BYTES))
    feature_hashes = np.stack(
        [
            word_hashes,
            ~stems.hashes(ignore_ascii_case=True),
            mix64(_encode_word_shapes(words)),
            ~mix64(_log_bigram_counts(word_hashes, rows)),
        ]
    )
    columns = feature_hashes >> (64 - FEATURE_BITS)
    cells, cell_counts = np.unique(rows << FEATURE_BITS | columns, return_counts=True)
    cell_rows, indices = np.divmod(cells.view(np.int64), 1 << FEATURE_BITS)
    bounds = np.searchsorted(cell_rows, np.arange(len(texts) + 1))
    frequencies = (cell_counts / word_counts[cell_rows]).astype(np.float32)
    return SparseRows(
        indices.astype(np.int32), np.sqrt(frequencies), bounds, 1 << FEATURE_BITS
    )


def fit_sample(sample: LabelledSample) -> GradeModel:
    """Fit by penalised maximum likelihood, weighting each grade by its population frequency."""
    features = SparseRows.stack(
        extract_text_features(sample.texts[batch]) for batch in slices(sample.texts)
    )
    classes = sample.classes
    row_weights = (sample.totals / sample.totals.sum() / np.bincount(classes))[classes]
    features, active_cols = features.without_empty_columns()
    scales = _prior_scales(features, classes)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, spacing = np.split(params, [len(active_cols)])
        cutpoints = np.concatenate(
            [[-np.inf], _to_ordered_thresholds(spacing), [np.inf]]
        )
        scores = features.times(weights * scales)
        lower_margin = scores - cutpoints[classes]
        upper_margin = cutpoints[classes + 1] - scores
        gap_factor = -np.expm1(-np.diff(cutpoints))[classes]
        losses = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(gap_factor)
        )

        lower_grad = row_weights * (sigmoid(-lower_margin) + 1 / gap_factor - 1)
        upper_grad = row_weights * (sigmoid(-upper_margin) + 1 / gap_factor - 1)
        weight_grad = (
            features.weighted_sum(upper_grad - lower_grad) * scales
            + _L2_PENALTY * weights
        )
        threshold_grad = (
            np.bincount(classes, lower_grad)[1:] - np.bincount(classes, upper_grad)[:-1]
        )
        spacing_grad = np.cumsum(threshold_grad[::-1])[::-1]
        spacing_grad[1:] *= sigmoid(spacing[1:])
        loss = row_weights @ losses + _L2_PENALTY / 2 * dot(weights, weights)
        return loss, np.concatenate([weight_grad, spacing_grad])

    solution = minimize(
        objective,
        np.zeros(len(active_cols) + len(sample.labels) - 1),
        _MAX_FIT_ITERATIONS,
    )
    weights = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
    weights[active_cols] = solution[: len(active_cols)] * scales
    return GradeModel(
        np.array(sample.labels),
        weights,
        _to_ordered_thresholds(solution[len(active_cols) :]),
    )


def _encode_word_shapes(words: Words) -> np.ndarray:
    """Encode each word's length bucket and the shape classes of its first and last two bytes."""
    last = words.starts + words.lengths - 1
    shapes = np.minimum(words.lengths, 12).astype(np.uint64) // 3
    for position in (words.starts, np.maximum(last - 1, words.starts), last):
        shapes = shapes << 8 | _BYTE_SHAPE_TABLE[words.data[position]]
    return shapes


def _log_bigram_counts(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the floored log2 count, within its text, of the bigram ending at each word."""
    previous_hashes = np.roll(hashes, 1) * (np.diff(rows, prepend=rows[:1] + 1) == 0)
    bigrams = mix64(previous_hashes + rows) ^ hashes
    _, inverse, counts = np.unique(bigrams, return_inverse=True, return_counts=True)
    return np.log2(counts).astype(np.uint64)[inverse]


def _to_ordered_thresholds(spacing: np.ndarray) -> np.ndarray:
    """Map unconstrained parameters to thresholds: the first as is, the rest as softplus gaps."""
    return np.cumsum(np.concatenate([spacing[:1], np.logaddexp(0, spacing[1:]) + 1e-9]))


def _prior_scales(features: SparseRows, classes: np.ndarray) -> np.ndarray:
    """Return each weight's prior scale, based on its feature's strongest association with a grade.

    Most words are rare and uninformative. With a uniform penalty, the model would overfit to them
    instead of learning the few words that predict the grade.
    """
    variances = np.bincount(features.indices, features.values**2, features.width)
    max_z_squared = np.zeros(features.width)
    for has_grade in classes == np.unique(classes)[:, None]:
        deviations = (has_grade - has_grade.mean()) / (has_grade.std() or 1)
        max_z_squared = np.maximum(
            max_z_squared, features.weighted_sum(deviations) ** 2 / variances
        )
    return max_z_squared / (max_z_squared + _SIGNIFICANCE_THRESHOLD**2)
