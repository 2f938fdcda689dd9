"""Chunked processing of Arrow batches, so that task memory usage does not depend on Spark's batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.llm.arrays import run_lengths, run_starts

CHUNK_BYTES = 1 << 20


def _chunk_bounds(column: pa.Array, chunk_size: int) -> Iterable[tuple[int, int]]:
    """Return the offset and row count of each chunk of ``chunk_size`` bytes or list elements, plus at most one row.

    Struct columns are sized by their first field.
    """
    if pa.types.is_struct(column.type):
        column = column.field(0)
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    row_sizes = length_func(column).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = run_starts((np.cumsum(row_sizes) - row_sizes) // chunk_size)
    return zip(starts.tolist(), run_lengths(starts, len(column)).tolist())


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks containing about ``size`` bytes of ``column``."""
    for batch in batches:
        for offset, length in _chunk_bounds(batch[column], size):
            yield batch.slice(offset, length)


def map_chunks(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply ``func`` to chunks of a column in an Arrow UDF. It must return one result per input value."""

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in arrays:
            for offset, length in _chunk_bounds(values, CHUNK_BYTES):
                yield func(values.slice(offset, length))

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for every filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(column)


def to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Group values like ``to_list_array``, but as raw bytes, which Spark copies in bulk instead of per element."""
    offsets = (np.concatenate([[0], np.cumsum(lengths)]) * values.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into a flat array of ``dtype`` values and the number of values per row."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, dtype), np.zeros(0, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize
