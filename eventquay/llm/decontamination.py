"""Detect benchmark contamination in documents using approximate string matching.

An item that allows k edits is split into k + 1 pieces. By the pigeonhole principle, every match
contains at least one unedited piece, and an Aho-Corasick automaton finds all pieces in one pass.
Myers's bit-parallel edit distance (1999) then verifies the windows around the hits.

Pieces are short, so most hits are false positives. The same principle applies to groups of pieces
(Navarro and Baeza-Yates, 1999): some group of g pieces has fewer than g edits. A group fits in a
machine word, so hits are first checked against their groups in a vectorized prefilter, which has
no false negatives.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventquay.llm.support.arrays import lengths_to_bounds, concat_ranges
from eventquay.llm.support.joins import filter_by_ids
from eventquay.llm.support.tasks import Columns, sanitized_text, scan_texts
from eventquay.storage.workspace import materialize

_PIECES_PER_GROUP = 3
_HIT_BATCH_SIZE = 1 << 14
# The group prefilter compares code points modulo this value. Collisions only add false positives.
_ALPHABET_SIZE = 61

_PIECE_DTYPE = np.dtype([(name, np.int64) for name in ("item", "end", "group")])
_GROUP_DTYPE = np.dtype([(name, np.int64) for name in ("start", "length", "budget")])


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Return `doc_id`, `item_id` and minimum edit `distance` for each item found in a document.

    An item in `benchmark` (`item_id`, `text`) matches if its Levenshtein distance to a substring
    of the document is at most `error_rate` times the item's length. Both are first normalized with
    `normalize_text`. Items are broadcast in blocks of about `block_chars` characters, using roughly
    70 bytes of task memory per character, and the documents are scanned once per block.

    Null, empty and blank items or documents never match. There is no limit on text length.
    Texts sharing an `item_id` are variants of one item. Each row of `docs` is searched separately,
    even if its id is null or duplicated. If either input is empty, the result is empty.
    """
    if not 0 <= error_rate < 1:
        raise ValueError(
            f"the error rate must be at least 0 and below 1, not {error_rate}"
        )
    items = benchmark.select(F.col("item_id").cast("long"), sanitized_text()).distinct()
    num_blocks = (
        items.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    ) // block_chars + 1
    blocks = (
        items.filter(F.pmod(F.xxhash64("item_id"), num_blocks) == i)
        for i in range(num_blocks)
    )
    return reduce(
        DataFrame.unionByName,
        (_search_documents(docs, block, error_rate) for block in blocks),
    )


def drop_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop documents whose id is flagged by `find_contamination`. Rows with a null id are kept."""
    contaminated_ids = (
        find_contamination(docs, benchmark, **options).select("doc_id").distinct()
    )
    return filter_by_ids(docs, materialize(contaminated_ids, "leaks"), "left_anti")


def add_line_variants(benchmark: DataFrame, min_length: int = 50) -> DataFrame:
    """Add each line of at least `min_length` characters to `benchmark` as a variant of its item.

    This detects an item even when some of its lines have been removed from the document.
    """
    lines = benchmark.selectExpr("item_id", r"explode(split(text, '\n')) AS text")
    is_long = F.length(F.trim(F.regexp_replace("text", r"(?U)\s+", " "))) >= min_length
    return benchmark.select("item_id", "text").unionByName(lines.filter(is_long))


def normalize_text(text: str) -> str:
    """Apply NFKC normalization and case folding, then trim and collapse whitespace."""
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


def edit_distances(match_masks: Iterable, pattern_length) -> Iterator:
    """Yield a pattern's minimum edit distance to a substring ending at each text position.

    `match_masks` has one bitmask per text character, marking the pattern positions it matches.
    Masks and `pattern_length` are Python integers, or uint64 arrays for vectorized searches.
    """
    high_bit = pattern_length - 1
    all_ones = (1 << high_bit) - 1 | 1 << high_bit
    v_pos = all_ones
    v_neg = 0
    distance = pattern_length
    for eq_mask in match_masks:
        vertical = eq_mask | v_neg
        horizontal = ((eq_mask & v_pos) + v_pos ^ v_pos) | eq_mask
        h_pos = v_neg | ~(horizontal | v_pos)
        h_neg = v_pos & horizontal
        distance = distance + (h_pos >> high_bit & 1) - (h_neg >> high_bit & 1)
        h_pos = h_pos << 1
        v_pos = (h_neg << 1 | ~(vertical | h_pos)) & all_ones
        v_neg = h_pos & vertical
        yield distance


class FuzzyMatcher:
    """Multi-pattern approximate string matcher for normalized, non-empty `items`."""

    def __init__(self, items: list[str], error_rate: float):
        self._items = items
        self._budgets = [int(error_rate * len(item) + 1e-9) for item in items]
        pieces_by_text = defaultdict(list)
        groups = []
        masks = []
        for item_idx, (item, max_edits) in enumerate(zip(items, self._budgets)):
            splits = _even_split_points(len(item), max_edits + 1)
            for first, last in pairwise(
                _even_split_points(
                    max_edits + 1, -(-(max_edits + 1) // _PIECES_PER_GROUP)
                )
            ):
                for start, end in pairwise(splits[first : last + 1]):
                    pieces_by_text[item[start:end]].append((item_idx, end, len(groups)))
                # If a group matches within its edit budget, so does its 64-character prefix.
                symbols = [
                    ord(char) % _ALPHABET_SIZE
                    for char in item[splits[first] : splits[last]][:64]
                ]
                groups.append((splits[first], len(symbols), last - first - 1))
                pattern_masks = _build_pattern_masks(symbols)
                masks.append(
                    np.array(
                        [pattern_masks[symbol] for symbol in range(_ALPHABET_SIZE)],
                        np.uint64,
                    )
                )

        self._groups = np.array(groups, _GROUP_DTYPE)
        self._masks = np.array(masks, np.uint64).ravel()
        self._pieces = np.array(
            list(chain.from_iterable(pieces_by_text.values())), _PIECE_DTYPE
        )
        self._piece_bounds = lengths_to_bounds(
            [len(pieces) for pieces in pieces_by_text.values()]
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, piece in enumerate(pieces_by_text):
            self._automaton.add_word(piece, pattern_id)
        self._automaton.make_automaton()

    def occurrences(self, texts: list[str]) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, minimum edit distance) for each match."""
        if not self._items:
            return
        joined = "\n".join(texts)
        bounds = lengths_to_bounds([len(text) + 1 for text in texts])
        candidates = defaultdict(set)
        for ends, pieces in self._promising_hits(joined):
            rows = np.searchsorted(bounds, ends) - 1
            starts = ends - pieces["end"] - bounds[rows]
            for row, item_idx, start in zip(
                rows.tolist(), pieces["item"].tolist(), starts.tolist()
            ):
                candidates[row, item_idx].add(start)
        for (row, item_idx), starts in candidates.items():
            distance = self._least_distance(texts[row], item_idx, sorted(starts))
            if distance <= self._budgets[item_idx]:
                yield row, item_idx, distance

    def _promising_hits(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (end offsets, pieces) for hits that pass the group prefilter."""
        symbols = (
            np.frombuffer(text.encode("utf-32-le"), np.uint32) % _ALPHABET_SIZE
        ).astype(np.uint8)
        piece_counts = np.diff(self._piece_bounds)
        batch_size = max(
            min(_HIT_BATCH_SIZE, 64 * _HIT_BATCH_SIZE // piece_counts.max()), 1
        )
        hits = self._automaton.iter(text)
        while len(
            batch := np.fromiter(
                chain.from_iterable(islice(hits, batch_size)), np.int64
            )
        ):
            last_positions, pattern_ids = batch.reshape(-1, 2).T
            pieces = self._pieces[
                concat_ranges(
                    self._piece_bounds[pattern_ids], piece_counts[pattern_ids]
                )
            ]
            ends, groups = (
                np.repeat(last_positions + 1, piece_counts[pattern_ids]),
                self._groups[pieces["group"]],
            )
            starts = ends - pieces["end"] + groups["start"] - groups["budget"]
            mask_offsets = pieces["group"] * _ALPHABET_SIZE
            match_masks = (
                self._masks[mask_offsets + symbols.take(starts + step, mode="clip")]
                for step in range((groups["length"] + 2 * groups["budget"]).max())
            )
            min_distances = reduce(
                np.minimum,
                edit_distances(match_masks, groups["length"].astype(np.uint64)),
            )
            is_candidate = min_distances <= groups["budget"]
            yield ends[is_candidate], pieces[is_candidate]

    def _least_distance(self, text: str, item_idx: int, starts: list[int]) -> int:
        """Return an item's minimum edit distance to `text` near `starts` (sorted ascending)."""
        item = self._items[item_idx]
        max_edits = self._budgets[item_idx]
        windows = []
        for start in starts:
            if not windows or start - max_edits > windows[-1][1]:
                windows.append([max(start - max_edits, 0), 0])
            windows[-1][1] = start + len(item) + max_edits
        pattern_masks = _build_pattern_masks(item)
        return min(
            min(
                edit_distances(
                    (pattern_masks[char] for char in text[start:end]), len(item)
                )
            )
            for start, end in windows
        )


def _search_documents(
    docs: DataFrame, items: DataFrame, error_rate: float
) -> DataFrame:
    variants = [(item_id, normalize_text(text)) for item_id, text in items.collect()]
    block = docs.sparkSession.sparkContext.broadcast(
        [item for item in variants if item[1]]
    )

    def search_batch(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        min_distances = {}
        normalized_texts = [normalize_text(text) for text in texts.to_pylist()]
        for row, item_idx, distance in _build_matcher(block, error_rate).occurrences(
            normalized_texts
        ):
            key = row, block.value[item_idx][0]
            min_distances[key] = min(distance, min_distances.get(key, distance))
        return {
            "doc_id": doc_ids.take(
                pa.array([row for row, _ in min_distances], pa.int64())
            ),
            "item_id": [item_id for _, item_id in min_distances],
            "distance": list(min_distances.values()),
        }

    return scan_texts(docs, search_batch, "doc_id long, item_id long, distance int")


@lru_cache(maxsize=1)
def _build_matcher(block: Broadcast, error_rate: float) -> FuzzyMatcher:
    return FuzzyMatcher([text for _, text in block.value], error_rate)


def _even_split_points(length: int, num_parts: int) -> list[int]:
    return [length * i // num_parts for i in range(num_parts + 1)]


def _build_pattern_masks(pattern: Iterable) -> defaultdict:
    """Map each symbol to a bitmask of its positions in `pattern`."""
    masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        masks[symbol] |= 1 << position
    return masks
