"""Vectorised NumPy kernels for batches of texts.

Variable-length lists are stored flat, with offsets `bounds`: list i is `bounds[i]:bounds[i + 1]`.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# These slice limits keep the kernels' temporary arrays small enough to fit in the CPU cache.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 256

# Words up to this many bytes use vectorised hashing, eight bytes at a time.
SHORT_WORD_BYTES = 48

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], dtype=np.uint64
)


def slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of `texts` within the byte and row limits. An oversized text gets its own."""
    bounds = lengths_to_bounds(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(bounds, bounds[start] + SLICE_BYTES, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to cumulative offsets starting at 0."""
    bounds = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    totals = np.zeros(len(bounds) - 1, dtype=values.dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    totals[non_empty] = np.add.reduceat(values, bounds[non_empty])
    return totals


def to_arrow_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_arrow_lists(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list column, which must not contain nulls."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_bounds(
        pc.list_value_length(lists).to_numpy()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def encode_utf8_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return `texts` as one buffer of newline-terminated UTF-8 strings, with their offsets."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b"\n".join([*encoded, b""]), dtype=np.uint8)
    return data, lengths_to_bounds(pc.binary_length(texts).to_numpy() + 1)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in a UTF-8 byte array."""
    return data + (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)


@dataclass(frozen=True)
class Words:
    """Byte spans delimited by ASCII whitespace. `bounds` groups them by text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_bounds = encode_utf8_lines(texts)
        is_word_byte = (data != ord(" ")) & (
            data - np.uint8(ord("\t")) > ord("\r") - ord("\t")
        )
        edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = edges[::2].copy()
        return cls(
            data, starts, edges[1::2] - starts, np.searchsorted(starts, text_bounds)
        )

    def strings(self, indices: np.ndarray) -> list[str]:
        """Decode the words at `indices` to strings."""
        lengths = self.lengths[indices] + 1
        word_bytes = self.data[concat_ranges(self.starts[indices], lengths)]
        word_bytes[lengths_to_bounds(lengths)[1:] - 1] = ord(" ")
        return word_bytes.tobytes().decode().split(" ")[:-1]

    def hashes(self, ignore_ascii_case: bool = False) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        data = lower_ascii(self.data) if ignore_ascii_case else self.data
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))

        def read_chunk(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]

        seeds = self.lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        hashes = mix64(seeds ^ read_chunk(self.starts, self.lengths))
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, SHORT_WORD_BYTES, 8):
            remaining = self.lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending] ^ read_chunk(self.starts[pending] + offset, remaining)
            )
            pending = pending[remaining > 8]
        for index, start, length in zip(
            pending, self.starts[pending], self.lengths[pending]
        ):
            hashes[index] = xxhash.xxh3_64_intdigest(data[start : start + length])
        return hashes
