"""Corpus tokenization with a pre-token cache, so each worker encodes a given pre-token once.

A pre-token is a byte span delimited by ASCII whitespace. A tokenizer that discards whitespace never
merges across it, so a text's token ids are exactly the concatenated ids of its pre-tokens. If it is
also case-insensitive and splits on punctuation, "Word", "word," and "word" share one cache entry.
"""

import os
import string
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from eventquay.llm.support.arrays import (
    Words,
    lengths_to_bounds,
    lower_ascii,
    concat_ranges,
)

# A worker clears its cache when it exceeds this many pre-tokens or token ids (55 MB combined).
CACHE_WORDS = 1 << 20
MAX_CACHED_IDS = 1 << 22

_ENCODE_BATCH_SIZE = 256
_PROBE_TEXT = "It's  a probe:\n12 small\twords,\r\nmore or less. "

_TRAILING_PUNCTUATION = ",.;:!?"
_IS_TRAILING_PUNCTUATION = np.isin(np.arange(256), list(_TRAILING_PUNCTUATION.encode()))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class HashTable:
    """An array-backed, linear-probing map of 64-bit hashes to integers (load factor <= 0.5)."""

    def __init__(self, capacity: int, dtype: type):
        self._bits = (2 * max(capacity, 1) - 1).bit_length()
        self._keys = np.zeros(1 << self._bits, dtype=np.uint64)
        self._values = np.zeros(1 << self._bits, dtype=dtype)
        self.size = 0

    def get(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the value for each hash, and the indices of the hashes that were not found."""
        slots, slot_keys = self._probe(hashes | np.uint64(1))
        return self._values[slots], np.flatnonzero(slot_keys == 0)

    def add(self, hashes: np.ndarray, values: np.ndarray) -> None:
        """Insert entries. The hashes must not already be in the table."""
        # Force keys to be odd so that 0 can mark an empty slot.
        keys = hashes | np.uint64(1)
        self.size += len(keys)
        while len(keys):
            slots, _ = self._probe(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]

    def _probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching or empty slot for each key, and the key stored in that slot."""
        slots = (keys >> (64 - self._bits)).view(np.int64)
        slot_keys = self._keys[slots]
        collisions = np.flatnonzero((slot_keys != keys) & (slot_keys != 0))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) & (len(self._keys) - 1)
            slot_keys[collisions] = probed_keys = self._keys[slots[collisions]]
            collisions = collisions[
                (probed_keys != keys[collisions]) & (probed_keys != 0)
            ]
        return slots, slot_keys


class CachedEncoder:
    """A tokenizer with a bounded cache of encoded pre-tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._takes_plain_forms = self._encodes_plain_forms_alike()
        self._forget()

    def pre_tokens(self, texts: pa.Array) -> Words:
        """Split `texts` into pre-tokens whose concatenated token ids match those of the texts."""
        words = Words.of(texts)
        return _normalize_words(words) if self._takes_plain_forms else words

    def encode_strings(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids of `strings` and the count per string, bypassing the cache."""
        ids = [np.zeros(0, np.int32)]
        lengths = [np.zeros(0, np.int64)]
        for start in range(0, len(strings), _ENCODE_BATCH_SIZE):
            batch = strings[start : start + _ENCODE_BATCH_SIZE]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return np.concatenate(ids), np.concatenate(lengths)

    def lengths(
        self, words: Words, hashes: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Return the token count of each word at `indices`."""
        return np.concatenate(
            [self._locate(words, hashes, batch)[1] for batch in _parts(indices)]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids of `texts` and the offsets of each text."""
        words = self.pre_tokens(texts)
        hashes = words.hashes()
        ids, counts = [], []
        for batch in _parts(np.arange(len(hashes))):
            starts, lengths = self._locate(words, hashes, batch)
            ids.append(self._ids[concat_ranges(starts, lengths)])
            counts.append(lengths)
        return (
            np.concatenate(ids),
            lengths_to_bounds(np.concatenate(counts))[words.bounds],
        )

    def _encodes_plain_forms_alike(self) -> bool:
        """Check that `_normalize_words` leaves token ids unchanged.

        Tests every uppercase letter, every letter and trailing punctuation pair, and every added
        token.
        """
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = [
            2 * letter + punct
            for letter in string.ascii_letters
            for punct in _TRAILING_PUNCTUATION
        ]
        probes += [
            *added_tokens,
            *(token[:1].upper() + token[1:] for token in added_tokens),
        ]
        normalized_words = _normalize_words(Words.of(pa.array(probes)))
        normalized_probes = normalized_words.strings(
            np.arange(len(normalized_words.starts))
        )
        return np.array_equal(
            self.encode_strings(probes)[0], self.encode_strings(normalized_probes)[0]
        )

    def _locate(
        self, words: Words, hashes: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache offset and token count of each word at `indices`, caching any misses."""
        if (
            self._places.size + len(indices) > CACHE_WORDS
            or self._used > MAX_CACHED_IDS
        ):
            self._forget()
        packed_spans, misses = self._places.get(hashes[indices])
        if len(misses):
            uncached_indices = indices[misses]
            new_hashes, first_indices, inverse = np.unique(
                hashes[uncached_indices], return_index=True, return_inverse=True
            )
            packed_spans[misses] = self._remember(
                new_hashes, words.strings(uncached_indices[first_indices])
            )[inverse]
        return packed_spans >> 32, packed_spans & 0xFFFFFFFF

    def _remember(self, hashes: np.ndarray, strings: list[str]) -> np.ndarray:
        ids, lengths = self.encode_strings(strings)
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used * 3 // 2)
        self._ids[start : self._used] = ids
        packed_spans = (start + lengths_to_bounds(lengths)[:-1]) << 32 | lengths
        self._places.add(hashes, packed_spans)
        return packed_spans

    def _forget(self) -> None:
        self._places = HashTable(CACHE_WORDS, np.int64)
        self._ids = np.zeros(1, dtype=np.int32)
        self._used = 0


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer that is broadcast to executors, so they don't need access to its file."""

    definition: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SharedTokenizer":
        """Load and broadcast a `tokenizers` JSON file. The tokenizer must discard whitespace."""
        definition = Path(path).read_text(encoding="utf-8")
        encode = _get_encoder(definition).encode_strings
        if not np.array_equal(encode([_PROBE_TEXT])[0], encode(_PROBE_TEXT.split())[0]):
            raise ValueError(
                f"{path} encodes white space, so its words can't be encoded apart"
            )
        return cls(spark.sparkContext.broadcast(definition))

    def encoder(self) -> CachedEncoder:
        """Return the per-process encoder, whose cache persists across tasks."""
        return _get_encoder(self.definition.value)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachedEncoder:
    return CachedEncoder(definition)


def _normalize_words(words: Words) -> Words:
    """Lowercase each word's first letter and split a trailing punctuation mark into its own word.

    Both changes apply only next to an ASCII letter, where Unicode normalisation has no effect.
    """
    data = words.data.copy()
    last_offsets = words.starts + words.lengths - 1
    first_offsets = words.starts[_IS_LETTER[data[words.starts + 1]]]
    data[first_offsets] = lower_ascii(data[first_offsets])
    has_trailing_punct = (
        _IS_TRAILING_PUNCTUATION[data[last_offsets]]
        & _IS_LETTER[data[last_offsets - 1]]
    )
    split_indices = np.flatnonzero(has_trailing_punct)
    return Words(
        data,
        np.insert(words.starts, split_indices + 1, last_offsets[split_indices]),
        np.insert(words.lengths - has_trailing_punct, split_indices + 1, 1),
        words.bounds + np.searchsorted(split_indices, words.bounds),
    )


def _parts(indices: np.ndarray) -> list[np.ndarray]:
    """Split `indices` into one or more batches, each well below the cache capacity."""
    return np.array_split(indices, 4 * len(indices) // CACHE_WORDS + 1)
