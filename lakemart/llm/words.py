"""Word tokenization and hashing directly on Arrow buffers, without creating Python strings."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import xxhash

from lakemart.llm.arrays import combine_hashes, group_indices, positions_in_group
from lakemart.llm.batches import from_binary_array

WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITE_SPACE_AND_PUNCTUATION = WHITE_SPACE + string.punctuation

# Words up to this size use vectorized hashing, eight bytes at a time. Longer words are rare and hashed individually.
_SHORT_WORD_BYTES = 48
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def is_any_of(data: np.ndarray, characters: str) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that match any of the given ASCII characters."""
    lookup_table = bytes(chr(value) in characters for value in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


class Words:
    """A chunk of texts tokenized into words, which are maximal runs of non-separator bytes.

    ``data`` holds the concatenated bytes of the texts. Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text
    ``rows[i]``. Text ``r`` has ``sizes[r]`` bytes and ``counts[r]`` words.
    """

    def __init__(self, texts: pa.Array, separators: str = WHITE_SPACE) -> None:
        self.data, self.sizes = from_binary_array(texts, np.uint8)
        text_ends = np.cumsum(self.sizes)
        in_word = np.concatenate([[False], ~is_any_of(self.data, separators), [False]])
        continues_word = in_word[:-1] & in_word[1:]
        continues_word[text_ends] = False
        self.starts = np.flatnonzero(in_word[1:] & ~continues_word)
        self.ends = np.flatnonzero(in_word[:-1] & ~continues_word)
        self.counts = np.diff(np.searchsorted(self.starts, text_ends), prepend=0)
        self.rows = group_indices(self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each word in its text."""
        return positions_in_group(self.counts)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        sizes = (self.ends - self.starts).clip(0, max_bytes)
        hashes = combine_hashes(
            sizes.astype(np.uint64),
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)],
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining_bytes = sizes[pending] - offset
            block = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = combine_hashes(hashes[pending], block)
            pending = pending[remaining_bytes > 8]
        spans = zip(self.starts[pending].tolist(), self.ends[pending].tolist())
        hashes[pending] = np.array(
            [xxhash.xxh3_64_intdigest(padded[start:end]) for start, end in spans],
            np.uint64,
        )
        return hashes

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each sliding window of ``length`` words within a single text."""
        hashes = window_hashes(self.hashes(), length)
        start_indices = np.flatnonzero(
            self.rows[: len(hashes)] == self.rows[length - 1 :]
        )
        return start_indices, hashes[start_indices]


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the combined hash of each sliding window of ``length`` hashes."""
    count = max(len(hashes) - length + 1, 0)
    windows = hashes[:count]
    for offset in range(1, length):
        windows = combine_hashes(windows, hashes[offset : offset + count])
    return windows
