"""Byte-level BPE implemented as a tree reduction.

Encodings form a monoid: two encodings can be combined by re-encoding the tokens around their boundary. The input is
split in half recursively, and adjacent halves are joined by re-encoding a window around the boundary, doubling the
window until its first and last tokens are unchanged.

This guarantees that the tokens outside the window are correct. A token sequence is the encoding of its bytes if and
only if each adjacent pair is the encoding of its own bytes, because the first merge across a boundary would also occur
in that pair alone. With both end tokens unchanged, every adjacent pair lies within the left half, the window or the
right half.
"""

from __future__ import annotations

import base64
import heapq
import os
import sys
from array import array
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.batches import map_chunks, to_list_array
from lakemart.llm.tables import or_empty

# Pre-tokenization pattern for GPT-2-style vocabularies. Tokens never span the resulting pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LEAF_BYTES = 8
_LEAF_TOKENS = 1024
_MAX_SCAN_BYTES = 64
_CACHE_MAX_ENTRIES = 300_000
_CACHE_MAX_KEY_LENGTH = 64

Tokens = tuple[int, ...]


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, defaulting to ``$TOKENIZER_DIR/byte_bpe_50k.tiktoken``."""
    vocab_path = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )
    entries = (line.split() for line in vocab_path.read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode_texts(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column (empty for null text). Special tokens are treated as plain text."""
    tokenizer = BpeTokenizer(ranks, pattern)

    def encode(texts: pa.Array) -> pa.Array:
        encoded = [tokenizer.encode(text) for text in texts.to_pylist()]
        return to_list_array(
            pa.array(np.concatenate(encoded)), np.array([len(ids) for ids in encoded])
        )

    return docs.withColumn(
        "token_ids", map_chunks(encode, or_empty("text"), "array<int>")
    )


def decode_tokens(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column (empty for a null array, null if any id is unknown)."""
    tokenizer = BpeTokenizer(ranks)

    def decode_or_none(ids: np.ndarray) -> bytes | None:
        try:
            return tokenizer.decode(ids.tolist())
        except KeyError:
            return None

    def decode(token_ids: pa.ListArray) -> pa.Array:
        end_offsets = np.cumsum(token_ids.value_lengths().fill_null(0).to_numpy())
        rows = np.split(token_ids.flatten().fill_null(-1).to_numpy(), end_offsets[:-1])
        return pa.array([decode_or_none(ids) for ids in rows], pa.binary())

    return docs.withColumn("decoded", map_chunks(decode, F.col("token_ids"), "binary"))


class BpeTokenizer:
    """Byte-level BPE tokenizer. The ranked vocabulary must contain all 256 single-byte tokens."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary must hold every single byte")
        self._ranks = dict(ranks)
        self._bytes_of = {rank: token for token, rank in ranks.items()}
        self._pattern = regex.compile(pattern)
        self._pieces = _BoundedCache(self._encode_piece)
        self._halves = _BoundedCache(self._by_halves)
        self._windows = _BoundedCache(self._encode_again)

    def encode(self, text: str) -> np.ndarray:
        pieces = self._pattern.findall(text, concurrent=False)
        return np.frombuffer(b"".join(map(self._pieces.__getitem__, pieces)), np.int32)

    def decode(self, ids: Sequence[int]) -> bytes:
        if len(ids) <= _LEAF_TOKENS:
            return b"".join(map(self._bytes_of.__getitem__, ids))
        mid = len(ids) // 2
        return self.decode(ids[:mid]) + self.decode(ids[mid:])

    def _encode_piece(self, piece: str) -> bytes:
        """Encode a piece as packed integer ids. A piece in the vocabulary maps to one token, bypassing merges."""
        data = piece.encode()
        return array(
            "i", [self._ranks[data]] if data in self._ranks else self._by_halves(data)
        ).tobytes()

    def _by_halves(self, data: bytes) -> Tokens:
        if len(data) <= _LEAF_BYTES:
            return self._merge(data)
        mid = len(data) // 2
        return self._join(self._halves[data[:mid]], self._halves[data[mid:]])

    def _join(self, left: Tokens, right: Tokens) -> Tokens:
        lookbehind = lookahead = 1
        while True:
            window = self._windows[left[-lookbehind:] + right[:lookahead]]
            left_stable = lookbehind >= len(left) or window[0] == left[-lookbehind]
            right_stable = lookahead >= len(right) or window[-1] == right[lookahead - 1]
            if left_stable and right_stable:
                return left[:-lookbehind] + window + right[lookahead:]
            lookbehind *= 1 if left_stable else 2
            lookahead *= 1 if right_stable else 2

    def _encode_again(self, window: Tokens) -> Tokens:
        return self._merge(self.decode(window))

    def _merge(self, data: bytes) -> Tokens:
        """Run standard BPE on a leaf or window: repeatedly merge the lowest-rank adjacent pair, leftmost first."""
        if len(data) > _MAX_SCAN_BYTES:
            return self._merge_by_heap(data)
        get_rank = self._ranks.get
        missing_rank = sys.maxsize
        parts = [data[i : i + 1] for i in range(len(data))]
        pair_ranks = [
            get_rank(data[i : i + 2], missing_rank) for i in range(len(data) - 1)
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) < missing_rank:
            i = pair_ranks.index(min_rank)
            parts[i] = merged = parts[i] + parts.pop(i + 1)
            del pair_ranks[i]
            if i > 0:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + merged, missing_rank)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(merged + parts[i + 1], missing_rank)
        return tuple(map(get_rank, parts))

    def _merge_by_heap(self, data: bytes) -> Tokens:
        """Apply the same merges with a heap, avoiding a scan per merge on long windows such as a repeated letter."""
        ranks, size = self._ranks, len(data)
        end_by_start = {start: start + 1 for start in range(size)}
        start_by_end = {end: start for start, end in end_by_start.items()}
        heap = [
            (ranks[pair], i, i + 1, i + 2)
            for i in range(size - 1)
            if (pair := data[i : i + 2]) in ranks
        ]
        heapq.heapify(heap)
        while heap:
            _, start, boundary, end = heapq.heappop(heap)
            if end_by_start.get(start) != boundary or end_by_start.get(boundary) != end:
                continue
            del end_by_start[boundary]
            end_by_start[start], start_by_end[end] = end, start
            if start > 0 and (pair := data[start_by_end[start] : end]) in ranks:
                heapq.heappush(heap, (ranks[pair], start_by_end[start], start, end))
            if end < size and (pair := data[start : end_by_start[end]]) in ranks:
                heapq.heappush(heap, (ranks[pair], start, end, end_by_start[end]))
        return tuple([ranks[data[start:end]] for start, end in end_by_start.items()])


class _BoundedCache(dict):
    """Memoizes a function's results for short keys. The cache is cleared when it is full."""

    def __init__(self, func: Callable) -> None:
        self._function = func

    def __missing__(self, key: str | bytes | Tokens):
        value = self._function(key)
        if len(key) <= _CACHE_MAX_KEY_LENGTH:
            if len(self) >= _CACHE_MAX_ENTRIES:
                self.clear()
            self[key] = value
        return value
