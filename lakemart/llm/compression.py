"""Measure the compressed size of text windows using a zstandard dictionary."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import zstandard

from lakemart.llm.arrays import group_indices, positions_in_group

# Combined size of the frame header and block header, for a frame with no optional fields.
_FRAME_BYTES = 9


def split_into_windows(
    data: np.ndarray, text_lengths: np.ndarray, window_size: int
) -> tuple[list[bytes], np.ndarray]:
    """Split concatenated texts into windows of up to ``window_size`` items. Return them with their text indices."""
    window_counts = -(-text_lengths // window_size)
    text_indices = group_indices(window_counts)
    text_ends = np.cumsum(text_lengths)
    starts = (text_ends - text_lengths)[text_indices] + positions_in_group(
        window_counts
    ) * window_size
    ends = np.minimum(starts + window_size, text_ends[text_indices])
    buffer = data.tobytes()
    byte_ranges = np.column_stack([starts, ends]) * data[:1].nbytes
    return [buffer[start:end] for start, end in byte_ranges.tolist()], text_indices


def compressed_sizes(
    windows: Sequence[bytes], dictionary: bytes, **zstd_options: int
) -> np.ndarray:
    """Return the size of each window when compressed independently with ``dictionary``, which may be empty."""
    params = zstandard.ZstdCompressionParameters(
        write_content_size=False, write_dict_id=False, **zstd_options
    )
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    return (
        np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))
        - _FRAME_BYTES
    )
