"""Plan sequence packing from the length histogram alone (based on Krell et al., 2021).

A pattern is a combination of up to three lengths that fill a sequence exactly. Non-negative least
squares finds the repeat count of each pattern that best matches the histogram. The counts are
rounded to integers, and the remaining pieces are packed with best-fit decreasing. Running time and
plan size depend on the sequence length, not on the number of documents.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from dataclasses import dataclass

import numpy as np

from eventquay.llm.support.arrays import lengths_to_bounds, concat_ranges

# Maximum number of distinct lengths used in patterns, which yields about 350,000 patterns.
MAX_CLASSES = 2048
MAX_FIT_ITERATIONS = 200

# The piece lengths in a sequence, and the number of sequences with that pattern.
PatternCount = tuple[tuple[int, ...], int]


def plan_packing(histogram: np.ndarray) -> list[PatternCount]:
    """Return pattern counts that use exactly `histogram[n]` pieces of each length n.

    The last histogram index is the sequence capacity. Rarely repeated patterns can consume short
    pieces that are needed to fill gaps around the remaining ones, so several rounding strategies
    are tried and the plan with the fewest sequences is returned.
    """
    patterns = find_exact_patterns(histogram)
    repeats = fit_repeat_counts(patterns, histogram)
    plans = []
    for rounded in (
        _round_with_carry(repeats),
        _round_with_carry(repeats / 2),
        np.rint(repeats).astype(np.int64),
    ):
        pattern_counts, remaining = _apply_patterns(patterns, rounded, histogram)
        plans.append(pattern_counts + best_fit_decreasing(remaining))
    return min(plans, key=lambda plan: sum(count for _, count in plan))


def find_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return the descending triples of observed lengths that sum to the capacity, one per column.

    Length 0 marks an empty slot. Only the `MAX_CLASSES` most frequent lengths are considered.
    """
    capacity = len(histogram) - 1
    present = np.zeros(capacity + 1, dtype=bool)
    present[np.argsort(-histogram, kind="stable")[:MAX_CLASSES]] = True
    present &= histogram > 0
    present[0] = True
    lengths = np.flatnonzero(present)
    first_lengths = lengths[3 * lengths >= capacity][::-1]
    low = np.searchsorted(lengths, (capacity - first_lengths + 1) // 2)
    high = np.searchsorted(
        lengths, np.minimum(first_lengths, capacity - first_lengths), "right"
    )
    first = np.repeat(first_lengths, high - low)
    second = lengths[concat_ranges(low, high - low)]
    triples = np.stack([first, second, capacity - first - second])
    return np.ascontiguousarray(triples[:, present[triples[2]]])


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to `histogram` by non-negative least squares.

    Each length's squared error is divided by the number of pattern slots with that length. This
    favours long pieces, which are the hardest to place, and bounds the curvature by 3, so that
    projected gradient descent with Nesterov momentum needs no line search.
    """
    slot_counts = np.bincount(patterns.ravel(), minlength=len(histogram))
    step = 1 / (3 * np.maximum(slot_counts, 1))
    step[0] = 0
    repeats = lookahead = np.zeros(patterns.shape[1])
    for iteration in range(MAX_FIT_ITERATIONS):
        used = sum(
            np.bincount(lengths, lookahead, len(histogram)) for lengths in patterns
        )
        scaled_residual = step * (histogram - used)
        updated = np.maximum(
            lookahead + sum(scaled_residual[lengths] for lengths in patterns), 0
        )
        repeats, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - repeats
        )
    return repeats


def best_fit_decreasing(histogram: list[int]) -> list[PatternCount]:
    """Run best-fit decreasing bin packing, processing sequences with the same pattern in bulk."""
    capacity = len(histogram) - 1
    bins_by_free_space: dict[int, list[PatternCount]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_bins(lengths: tuple[int, ...], count: int) -> None:
        if count and lengths:
            free_space = capacity - sum(lengths)
            bins_by_free_space[free_space].append((lengths, count))
            insort(free_spaces, free_space)

    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            index = bisect_left(free_spaces, length)
            free_space = (
                free_spaces.pop(index) if index < len(free_spaces) else capacity
            )
            lengths, count = (
                bins_by_free_space[free_space].pop()
                if free_space < capacity
                else ((), remaining)
            )
            pieces_per_bin = min(free_space // length, remaining)
            bins_used = min(count, remaining // pieces_per_bin)
            add_bins(lengths, count - bins_used)
            add_bins(lengths + (length,) * pieces_per_bin, bins_used)
            remaining -= pieces_per_bin * bins_used
    return [
        pattern_count for bins in bins_by_free_space.values() for pattern_count in bins
    ]


@dataclass(frozen=True)
class Seating:
    """Mapping from a piece's 0-based index in length order to its sequence and offset.

    The mapping is run-length encoded: the pieces of a run occupy the same slot in consecutive
    sequences of one pattern.
    """

    first_pieces: np.ndarray
    first_sequences: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, plan: list[PatternCount]) -> "Seating":
        depths = np.array([len(lengths) for lengths, _ in plan], dtype=np.int64)
        counts = np.array([count for _, count in plan], dtype=np.int64)
        lengths = np.array([n for lengths, _ in plan for n in lengths], dtype=np.int64)
        bounds = lengths_to_bounds(lengths)
        offsets = bounds[:-1] - np.repeat(
            bounds[lengths_to_bounds(depths)[:-1]], depths
        )
        order = np.argsort(lengths, kind="stable")
        return cls(
            lengths_to_bounds(np.repeat(counts, depths)[order])[:-1],
            np.repeat(lengths_to_bounds(counts)[:-1], depths)[order],
            offsets[order],
        )

    def seats(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence ids and offsets for the given piece indices."""
        runs = np.searchsorted(self.first_pieces, indices, "right") - 1
        return (
            self.first_sequences[runs] + indices - self.first_pieces[runs],
            self.offsets[runs],
        )


def _round_with_carry(repeats: np.ndarray) -> np.ndarray:
    """Round repeat counts, carrying each rounding error to the next, most similar pattern."""
    return np.diff(np.floor(np.cumsum(repeats) + 0.5), prepend=0).astype(np.int64)


def _apply_patterns(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[PatternCount], list[int]]:
    """Return the pattern counts, capped by the available pieces, and the remaining histogram."""
    pattern_counts, remaining = [], histogram.tolist()
    for triple, target in zip(
        patterns.T[repeats > 0].tolist(), repeats[repeats > 0].tolist()
    ):
        lengths = tuple(filter(None, triple))
        if count := min(
            target, *(remaining[length] // lengths.count(length) for length in lengths)
        ):
            pattern_counts.append((lengths, count))
            for length in lengths:
                remaining[length] -= count
    return pattern_counts, remaining
