"""Detect test set contamination in training documents using approximate word-level matching.

An item with a budget of ``k`` edits is split into ``k + 1`` pieces, at least one of which must appear unchanged. An
exact search for the pieces therefore has no false negatives. Only the words around each hit are verified, using the
bit-parallel edit distance from Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching" (1999).
"""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.arrays import combine_hashes, group_indices, positions_in_group
from lakemart.llm.batches import map_chunks
from lakemart.llm.stages import Checkpoint
from lakemart.llm.tables import or_empty, total_text_bytes
from lakemart.llm.words import WHITE_SPACE_AND_PUNCTUATION, Words, window_hashes

# Approximate amount of test item text held by the driver and each task at a time. Its index is a few times larger.
BLOCK_BYTES = 16 << 20

# The edit budget is capped so that at least this many words of an item stay unchanged.
_INTACT_WORDS = 8

_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pN\pM]"
_UNSPACED_LETTER = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), ("distance", pa.int32())])
)
_MATCHES_SQL_TYPE = "array<struct<item_id bigint, distance int>>"


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for matching a document to a test item, ignoring case, punctuation and whitespace.

    A document matches if the word-level edit distance between one of its passages and the item is at most
    ``error_rate`` times the item's word count, or if it contains ``excerpt_words`` consecutive words of the item.
    Items with fewer than ``min_words`` words are too short to indicate contamination and never match.
    """

    error_rate: float = 0.25
    excerpt_words: int = 13
    min_words: int = 5

    def __post_init__(self) -> None:
        if not (0 <= self.error_rate < 1 and 1 <= self.min_words <= self.excerpt_words):
            raise ValueError(
                "the error rate must be from 0 to below 1, and min_words from 1 to excerpt_words"
            )

    def budgets(self, n_words: np.ndarray) -> np.ndarray:
        """Return the maximum number of edits allowed for items with the given word counts."""
        return np.clip(
            n_words - _INTACT_WORDS,
            0,
            np.floor(n_words * self.error_rate).astype(np.int64),
        )

    def piece_counts(self, n_words: np.ndarray) -> np.ndarray:
        """Return pieces per item: edit budget + 1, or more at low error rates so every excerpt spans a full piece."""
        counts = np.maximum(
            self.budgets(n_words) + 1, -(-n_words // ((self.excerpt_words + 1) // 2))
        )
        return np.where(n_words >= self.min_words, counts, 0)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``matches`` array of ``item_id`` and minimum edit ``distance``, and a ``contaminated`` flag.

    Null or empty documents and items never match. Items are deduplicated, and those without an ID are reported with
    a null ID. Documents are never shuffled. They are matched against one block of items per pass and checkpointed
    between passes, so memory usage does not grow with the number of items.
    """
    items = items.select(
        F.col("item_id").cast("bigint"), or_empty("text").alias("text")
    ).distinct()
    block_count = max(1, math.ceil(total_text_bytes(items) / block_bytes))
    item_block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(block_count))
    matched = docs.withColumn("matches", F.array().cast(_MATCHES_SQL_TYPE))
    prev_checkpoint = None
    for block_id in range(block_count):
        if block_id:
            # Checkpoint to truncate the lineage, which still references the previous block's index.
            checkpoint = Checkpoint(matched)
            if prev_checkpoint:
                prev_checkpoint.discard()
            matched = checkpoint.rows
            prev_checkpoint = checkpoint
        matched = _add_matches(matched, items.filter(item_block_id == block_id), rules)
    return matched.withColumn("contaminated", F.size("matches") > 0)


def _add_matches(
    docs: DataFrame, block_items: DataFrame, rules: ContaminationRules
) -> DataFrame:
    index = PieceIndex(block_items.filter("text != ''").toArrow(), rules)
    new_matches = map_chunks(index.matches, or_empty("text"), _MATCHES_SQL_TYPE)
    return docs.withColumn("matches", F.array_sort(F.concat("matches", new_matches)))


class PieceIndex:
    """An index of the pieces (word n-grams) of one block of test items, sorted by hash."""

    def __init__(self, items: pa.Table, rules: ContaminationRules) -> None:
        words = _normalized_words(items["text"])
        self._ids = items["item_id"].to_pylist()
        self._words = words.hashes()
        self._sizes = words.counts
        self._firsts = np.cumsum(self._sizes) - self._sizes
        self._budgets = rules.budgets(self._sizes)
        self._excerpt_words = rules.excerpt_words

        piece_counts = rules.piece_counts(self._sizes)
        item_idx = group_indices(piece_counts)
        piece_idx = positions_in_group(piece_counts)
        offsets = piece_idx * self._sizes[item_idx] // piece_counts[item_idx]
        lengths = (piece_idx + 1) * self._sizes[item_idx] // piece_counts[
            item_idx
        ] - offsets
        self._lengths = set(lengths.tolist())
        hashes = np.zeros(len(item_idx), np.uint64)
        for length in self._lengths:
            mask = lengths == length
            hashes[mask] = window_hashes(self._words, length)[
                (self._firsts[item_idx] + offsets)[mask]
            ]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._items = item_idx[order]
        self._offsets = offsets[order]

        # Prefilter on the leading hash bits to reject most n-grams without a binary search.
        prefix_bits = len(hashes).bit_length() + 4
        self._shift = np.uint64(64 - prefix_bits)
        self._sieve = np.zeros(1 << prefix_bits, bool)
        self._sieve[hashes >> self._shift] = True

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the matching item IDs and their minimum edit distances for each text."""
        words = _normalized_words(texts)
        hashes = words.hashes()
        matches_by_doc: list[dict[int, int]] = [{} for _ in range(len(texts))]
        for item_idx, start, end in self._passages(words, hashes):
            pattern = self._words[self._firsts[item_idx] :][: self._sizes[item_idx]]
            passage = hashes[start:end]
            distance = min_substring_edit_distance(pattern.tolist(), passage.tolist())
            if distance <= self._budgets[item_idx] or self._holds_excerpt(
                pattern, passage, distance
            ):
                distances = matches_by_doc[words.rows[start]]
                distances[item_idx] = min(distance, distances.get(item_idx, distance))
        return pa.array(
            [
                [(self._ids[item_idx], edits) for item_idx, edits in distances.items()]
                for distances in matches_by_doc
            ],
            _MATCHES_ARROW_TYPE,
        )

    def _holds_excerpt(
        self, pattern: np.ndarray, passage: np.ndarray, distance: int
    ) -> bool:
        """Check for a shared excerpt-length n-gram, short-circuiting if the edit distance is too large to allow one."""
        length = self._excerpt_words
        is_possible = distance <= len(pattern) - length
        return (
            is_possible
            and np.isin(
                window_hashes(pattern, length), window_hashes(passage, length)
            ).any()
        )

    def _hits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the starting word positions and piece indices of exact piece matches."""
        ngram_hashes = hashes
        for length in range(1, max(self._lengths, default=0) + 1):
            if length in self._lengths:
                positions = np.flatnonzero(
                    self._sieve[(ngram_hashes >> self._shift).view(np.int64)]
                )
                lower_bounds = np.searchsorted(
                    self._hashes, ngram_hashes[positions], "left"
                )
                counts = (
                    np.searchsorted(self._hashes, ngram_hashes[positions], "right")
                    - lower_bounds
                )
                yield np.repeat(positions, counts), np.repeat(
                    lower_bounds, counts
                ) + positions_in_group(counts)
            ngram_hashes = combine_hashes(ngram_hashes[:-1], hashes[length:])

    def _passages(self, words: Words, hashes: np.ndarray) -> list[list[int]]:
        """Return candidate ``[item_idx, start, end]`` word ranges around the hits, merging overlaps per item."""
        text_ends = np.cumsum(words.counts)
        ranges = set()
        for positions, piece_idx in self._hits(hashes):
            item_idx = self._items[piece_idx]
            aligned_starts = positions - self._offsets[piece_idx]
            doc_idx = words.rows[positions]
            starts = np.maximum(
                aligned_starts - self._budgets[item_idx],
                text_ends[doc_idx] - words.counts[doc_idx],
            )
            ends = np.minimum(
                aligned_starts + self._sizes[item_idx] + self._budgets[item_idx],
                text_ends[doc_idx],
            )
            ranges.update(zip(item_idx.tolist(), starts.tolist(), ends.tolist()))
        merged: list[list[int]] = []
        for item_idx, start, end in sorted(ranges):
            if merged and merged[-1][0] == item_idx and start < merged[-1][2]:
                merged[-1][2] = max(merged[-1][2], end)
            else:
                merged.append([item_idx, start, end])
        return merged


def min_substring_edit_distance(pattern: Sequence[int], text: Iterable[int]) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of a text.

    Each column of the dynamic programming matrix is stored as two bit vectors marking its +1 and -1 vertical deltas.
    """
    match_masks: dict[int, int] = defaultdict(int)
    for row, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = match_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_bit) - bool(horiz_neg & last_row_bit)
        min_distance = min(min_distance, distance)
        horiz_pos = horiz_pos << 1
        horiz_neg = horiz_neg << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return min_distance


def _normalized_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Tokenize into case-folded alphanumeric words. In scripts written without spaces, each character is a word."""
    normalized = pa.array(
        [unicodedata.normalize("NFKC", text).casefold() for text in texts.to_pylist()],
        pa.large_string(),
    )
    spaced = pc.replace_substring_regex(normalized, _NON_ASCII_SEPARATOR, " ")
    return Words(
        pc.replace_substring_regex(spaced, _UNSPACED_LETTER, r" \1 "),
        WHITE_SPACE_AND_PUNCTUATION,
    )
