"""Utilities for fitting linear models on a labelled sample of bounded size."""

from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventquay.llm.support.arrays import lengths_to_bounds, concat_ranges, segment_sums
from eventquay.llm.support.columns import sanitized_text
from eventquay.storage.workspace import cached

MAX_LABELS = 500

_LBFGS_HISTORY_SIZE = 8

# Maps a parameter vector to its loss and gradient.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class LabelledSample:
    """Untruncated sample texts, their class indices, and each label's count in the full dataset."""

    texts: pa.Array
    classes: np.ndarray
    labels: list
    totals: np.ndarray


def collect_stratified_sample(
    docs: DataFrame, labels_df: DataFrame, max_rows: int, max_bytes: int
) -> LabelledSample:
    """Collect a stratified sample of at most `max_rows` texts and `max_bytes` in total.

    `labels_df` has `doc_id` and `label` columns. Each label gets an equal quota, or all its
    documents if it has fewer. Sampling uses a hash of the id, so it is independent of partitioning.
    Null ids and labels are skipped, as are texts larger than a quarter of `max_bytes`. A document
    sampled under several labels gets the smallest one.
    """
    labels_df = labels_df.select("doc_id", "label").dropna()
    label_counts = dict(
        labels_df.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")
    if not label_counts:
        return LabelledSample(
            pa.array([], pa.string()), np.zeros(0, int), [], np.zeros(0)
        )

    # The `turn` column is a document's expected rank in a random ordering within its label.
    label_count = F.create_map(
        *(F.lit(value) for item in label_counts.items() for value in item)
    )[F.col("label")]
    expected_rank = F.pmod(F.xxhash64("doc_id"), 2**40) / 2**40 * label_count
    sampled_labels = labels_df.withColumn("turn", expected_rank).filter(
        F.col("turn") <= max_rows
    )
    sampled_labels = sampled_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.min("turn").alias("turn")
    )
    candidates = (
        docs.select("doc_id", "text")
        .join(
            F.broadcast(sampled_labels.orderBy("turn", "doc_id").limit(max_rows)),
            "doc_id",
        )
        .select("turn", "doc_id", "label", sanitized_text())
        .filter(4 * F.octet_length("text").cast("long") <= max_bytes)
        .distinct()
    )
    with cached(candidates) as cached_df:
        sizes = sorted(cached_df.select("turn", F.octet_length("text")).collect())
        cutoff = np.searchsorted(
            np.cumsum([size for _, size in sizes]), max_bytes, "right"
        )
        sample_df = (
            cached_df.filter(F.col("turn") < sizes[cutoff].turn)
            if sizes[cutoff:]
            else cached_df
        )
        sample_table = sample_df.toArrow().sort_by(
            [("turn", "ascending"), ("doc_id", "ascending")]
        )
    unique_labels, classes = np.unique(
        sample_table["label"].to_numpy(), return_inverse=True
    )
    unique_labels = unique_labels.tolist()
    return LabelledSample(
        sample_table["text"].combine_chunks(),
        classes,
        unique_labels,
        np.array([label_counts[label] for label in unique_labels]),
    )


@dataclass(frozen=True)
class SparseRows:
    """A compressed sparse row (CSR) matrix with `width` columns and row offsets in `bounds`."""

    indices: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    width: int

    @classmethod
    def stack(cls, matrices: Iterable["SparseRows"]) -> "SparseRows":
        matrices = list(matrices)
        return cls(
            np.concatenate([matrix.indices for matrix in matrices]),
            np.concatenate([matrix.values for matrix in matrices]),
            lengths_to_bounds(
                np.concatenate([np.diff(matrix.bounds) for matrix in matrices])
            ),
            matrices[0].width,
        )

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = np.diff(self.bounds)[row_indices]
        entries = concat_ranges(self.bounds[row_indices], lengths)
        bounds = lengths_to_bounds(lengths)
        return SparseRows(
            self.indices[entries], self.values[entries], bounds, self.width
        )

    def without_empty_columns(self) -> tuple["SparseRows", np.ndarray]:
        """Return a matrix of only the non-empty columns, and their original indices."""
        is_used = np.zeros(self.width, dtype=bool)
        is_used[self.indices] = True
        index_map = np.cumsum(is_used, dtype=self.indices.dtype) - 1
        used_cols = np.flatnonzero(is_used)
        return (
            SparseRows(
                index_map[self.indices], self.values, self.bounds, len(used_cols)
            ),
            used_cols,
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `weights`."""
        products = weights[self.indices]
        products *= self.values
        return segment_sums(products, self.bounds)

    def weighted_sum(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the sum of the rows, weighted by `row_weights`."""
        products = np.repeat(row_weights, np.diff(self.bounds))
        products *= self.values
        return np.bincount(self.indices, products, self.width)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product without BLAS, to avoid thread contention on a busy Spark host."""
    return np.einsum("i,i", a, b)


def minimize(
    objective: Objective, initial_params: np.ndarray, max_steps: int
) -> np.ndarray:
    """Minimise a smooth function using L-BFGS with a backtracking line search."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = _lbfgs_direction(gradient, history)
        new_loss, new_gradient = objective(params + step)
        while not new_loss <= loss + 1e-4 * dot(gradient, step):
            step = step / 2
            if not np.abs(step).max() > 1e-12:
                return params
            new_loss, new_gradient = objective(params + step)
        gradient_delta = new_gradient - gradient
        if dot(step, gradient_delta) > 0:
            history.append((step, gradient_delta, dot(step, gradient_delta)))
        has_converged = loss - new_loss <= 1e-5 * abs(loss)
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if has_converged:
            break
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the search direction using the L-BFGS two-loop recursion."""
    if not history:
        return -gradient / max(dot(gradient, gradient) ** 0.5, 1e-12)
    direction, alphas = -gradient, []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(dot(step, direction) / curvature)
        direction -= alphas[-1] * gradient_delta
    _, gradient_delta, curvature = history[-1]
    direction *= curvature / dot(gradient_delta, gradient_delta)
    for (step, gradient_delta, curvature), alpha in zip(history, reversed(alphas)):
        direction += (alpha - dot(gradient_delta, direction) / curvature) * step
    return direction
