"""Word shingles and their circulant MinHash signatures (Li and Li, 2022).

Classic MinHash uses one permutation per coordinate, while the circulant form uses two in total. The
first permutes a set's elements over the universe, and coordinate k is the set's minimum under the
second, circularly shifted by k. A shingle's values for all coordinates are therefore contiguous in
memory, and a signature is the elementwise minimum of these windows.
"""

import math
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from eventquay.llm.support.arrays import Words, lengths_to_bounds, mix64, concat_ranges

UNIVERSE_BITS = 20

_WINDOW_BATCH_SIZE = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes and the bounds that delimit them.

    A shingle is `width` consecutive words, split on ASCII whitespace with A to Z lowercased. A text
    with fewer words has one shingle, and a text without words has none.
    """
    words = Words.of(texts)
    word_counts = np.diff(words.bounds)
    # Zero-pad each text to complete short shingles and stop shingles from spanning two texts.
    padded_bounds = lengths_to_bounds(word_counts + width)
    padded = np.zeros(padded_bounds[-1] + width, dtype=np.uint64)
    padded[concat_ranges(padded_bounds[:-1], word_counts)] = words.hashes(
        ignore_ascii_case=True
    )
    rolling_hashes = padded[:-width].copy()
    for shift in range(1, width):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[shift : shift - width]

    sizes = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    hashes = mix64(rolling_hashes[concat_ranges(padded_bounds[:-1], sizes)])
    bounds = lengths_to_bounds(sizes)
    for start, stop in pairwise(bounds.tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = np.ones(len(hashes) + 1, dtype=bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[bounds] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return hashes[unique_indices], np.searchsorted(unique_indices, bounds)


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash LSH scheme whose signatures have `bands` bands of `rows` coordinates each."""

    bands: int
    rows: int
    seed: int = 0

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> "CirculantMinHash":
        """Choose a banding with a false-negative rate of at most `miss_rate` at this `similarity`.

        Uses the longest band, up to 8 coordinates, with a collision probability of at least 0.25.
        """
        rows = max(
            (count for count in range(1, 9) if similarity**count >= 0.25), default=1
        )
        band_miss_prob = 1 - similarity**rows
        return cls(
            math.ceil(math.log(miss_rate, band_miss_prob)) if band_miss_prob else 1,
            rows,
        )

    def signatures(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute a signature for each set. Empty sets get sentinel values outside the universe."""
        initial_permutation, windows = _tables(self)
        positions = initial_permutation[hashes >> (64 - UNIVERSE_BITS)]
        shape = (len(bounds) - 1, self.bands * self.rows)
        signatures = np.full(shape, 1 << UNIVERSE_BITS, dtype=np.uint32)
        for signature, (start, stop) in zip(signatures, pairwise(bounds.tolist())):
            for offset in range(start, stop, _WINDOW_BATCH_SIZE):
                batch = positions[offset : min(offset + _WINDOW_BATCH_SIZE, stop)]
                np.minimum(signature, windows[batch].min(axis=0), out=signature)
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band's number and coordinates into a 64-bit bucket key, for each signature."""
        banded = signatures.reshape(len(signatures), self.bands, self.rows)
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows):
            keys = mix64(keys ^ banded[:, :, row])
        return keys.view(np.int64)

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial permutation and the permutation used for circular shifts."""
        universe = np.arange(1 << UNIVERSE_BITS, dtype=np.uint64)
        initial, circulant = (
            np.argsort(mix64(universe + np.uint64(seed << UNIVERSE_BITS))).astype(
                np.uint32
            )
            for seed in (2 * self.seed + 1, 2 * self.seed + 2)
        )
        return initial, circulant


@lru_cache(maxsize=2)
def _tables(scheme: CirculantMinHash) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial permutation and each position's values under every shift of the second."""
    initial, circulant = scheme.permutations()
    length = scheme.bands * scheme.rows
    return initial, sliding_window_view(
        np.concatenate([circulant, circulant[:length]]), length
    )
