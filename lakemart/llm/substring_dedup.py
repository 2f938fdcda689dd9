"""Substring deduplication: remove passages that occur in an earlier document, using prefix doubling.

Two documents can share a window of words only if they share both of its halves. The first level therefore compares all
short windows, and each later level doubles only the shared ones, until none remain. As in Karp, Miller and Rosenberg,
"Rapid Identification of Repeated Patterns in Strings, Trees and Arrays" (1972), a longer window is identified by
combining the identifiers (here, hashes) of its halves, so only the first level reads the texts. One step overlaps the
halves to reach exactly the minimum length for removal. Levels beyond that only measure the shared length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.arrays import (
    combine_hashes,
    range_mask,
    mix64,
    group_indices,
    make_records,
    run_lengths,
    run_starts,
)
from lakemart.llm.batches import (
    to_binary_array,
    map_chunks,
    iter_chunks,
    to_list_array,
    from_binary_array,
)
from lakemart.llm.packets import (
    BYTES_PER_WORD,
    PACKED_TEXT_BYTES,
    PACKET_SCHEMA,
    Shards,
    pack_texts,
)
from lakemart.llm.stages import Checkpoint
from lakemart.llm.tables import (
    select_comparable_texts,
    total_text_bytes,
    deduplicate_documents,
    with_struct_fields,
    join_results,
)
from lakemart.llm.words import Words
from lakemart.operators.cubes import union_by_name

# One occurrence of a window. ``key`` is its hash, and ``check`` holds extra hash bits to guard against collisions.
# ``shared`` means it is known to occur in two documents, and ``later`` that one of them has a smaller id than this one.
_WINDOW_DTYPE = np.dtype(
    [
        ("key", "u8"),
        ("check", "u4"),
        ("doc_id", "i8"),
        ("position", "i4"),
        ("shared", "?"),
        ("later", "?"),
    ]
)

# A shared window to shuffle back to its document. ``key`` is a hash of the document id, ``name`` the window hash.
_CANDIDATE_DTYPE = np.dtype(
    [
        ("key", "u8"),
        ("doc_id", "i8"),
        ("position", "i4"),
        ("name", "u8"),
        ("later", "?"),
    ]
)

_SPANS_TYPE = "array<struct<start int, end int>>"
_LEVEL_SCHEMA = f"doc_id bigint, length bigint, removed_spans {_SPANS_TYPE}, survivors bigint, positions binary, names binary"
_RESULT_COLUMNS = ("doc_id", "length", "removed_spans")


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    first_length: int = 4,
    measure_longest: bool = True,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization, always against the original input. Adds
    ``n_words`` (before removal), ``n_removed``, ``removed_spans`` (half-open ranges of word positions) and
    ``shared_length``: the longest tested window length that the document shares with any other, which distinguishes a
    quotation from a copy. If ``measure_longest`` is false, doubling stops at ``window``; the same words are removed.

    Null text is treated as empty. Rows are deduplicated by id, and nothing is removed from rows with a null id.
    """
    if min(window, first_length) < 1:
        raise ValueError("a window needs at least one word")
    docs = deduplicate_documents(docs)
    passages_df = _find_shared_passages(
        select_comparable_texts(docs),
        window,
        min(first_length, window),
        measure_longest,
    )
    marked_df = join_results(docs, passages_df).withColumns(
        {
            "removed_spans": F.coalesce("removed_spans", F.array().cast(_SPANS_TYPE)),
            "shared_length": F.coalesce("shared_length", F.lit(0)),
        }
    )
    cleaned_col = map_chunks(
        _remove_spans,
        F.struct("text", "removed_spans"),
        "text string, n_words bigint, n_removed bigint",
    )
    return with_struct_fields(marked_df, cleaned_col)


def _find_shared_passages(
    texts_df: DataFrame, window: int, length: int, measure_longest: bool
) -> DataFrame:
    """Return ``removed_spans`` and ``shared_length`` for documents that share a window of the initial ``length``."""
    shards = Shards.holding(_WINDOW_DTYPE, total_text_bytes(texts_df) // BYTES_PER_WORD)
    # The first comparison is by far the largest shuffle. Checkpointing its output frees it before the next one starts.
    initial_matches = Checkpoint(
        _find_shared_windows(_all_windows(texts_df, length, shards), shards)
    )
    level = Checkpoint(
        _group_by_document(initial_matches.rows, shards, length, window),
        F.col("survivors"),
    )
    initial_matches.discard()
    while level.size and (length < window or measure_longest):
        next_length = min(2 * length, window) if length < window else 2 * length
        shards = Shards.holding(_WINDOW_DTYPE, level.size)
        shared_df = _find_shared_windows(
            _extended_windows(level.rows, next_length - length, shards), shards
        )
        # Carry earlier results forward without their windows, so only one level stays checkpointed at a time.
        next_level_df = union_by_name(
            [
                _group_by_document(shared_df, shards, next_length, window),
                level.rows.select(*_RESULT_COLUMNS),
            ]
        )
        previous_level = level
        level = Checkpoint(next_level_df, F.col("survivors"))
        length = next_length
        previous_level.discard()
    return level.rows.groupBy("doc_id").agg(
        F.flatten(F.collect_list("removed_spans")).alias("removed_spans"),
        F.max("length").alias("shared_length"),
    )


def _all_windows(texts_df: DataFrame, length: int, shards: Shards) -> DataFrame:
    def pack_windows(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(chunk["text"])
        start_indices, hashes = words.windows(length)
        doc_ids = chunk["doc_id"].to_numpy()[words.rows[start_indices]]
        windows = make_records(
            _WINDOW_DTYPE,
            key=hashes,
            doc_id=doc_ids,
            position=words.positions()[start_indices],
        )
        return shards.pack(_toggle_salt(_flag_duplicates(windows)))

    return pack_texts(texts_df, pack_windows)


def _extended_windows(level_df: DataFrame, offset: int, shards: Shards) -> DataFrame:
    """Build longer windows from pairs of shared windows that start ``offset`` words apart."""

    def generate_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "names", PACKED_TEXT_BYTES):
            (hashes, counts), (positions, _) = from_binary_array(
                chunk["names"], np.uint64
            ), from_binary_array(chunk["positions"], np.int32)
            row_indices = group_indices(counts)
            position_keys = (row_indices << 32) + positions
            right = np.minimum(
                np.searchsorted(position_keys, position_keys + offset),
                len(position_keys) - 1,
            )
            left = np.flatnonzero(position_keys[right] == position_keys + offset)
            windows = make_records(
                _WINDOW_DTYPE,
                key=combine_hashes(hashes[left], hashes[right[left]]),
                check=hashes[left].astype(np.uint32),
                doc_id=chunk["doc_id"].to_numpy()[row_indices[left]],
                position=positions[left],
            )
            yield shards.pack(_toggle_salt(_flag_duplicates(windows)))

    return (
        level_df.filter("survivors > 1")
        .select("doc_id", "positions", "names")
        .mapInArrow(generate_packets, PACKET_SCHEMA)
    )


def _flag_duplicates(windows: np.ndarray) -> np.ndarray:
    """Set the ``shared`` and ``later`` flags in place, based on the duplicates within ``windows``."""
    fingerprints = windows["key"] ^ (
        windows["check"].astype(np.uint64) << np.uint64(32)
    )
    order = np.argsort(fingerprints)
    starts = run_starts(fingerprints[order])
    sizes = run_lengths(starts, len(order))
    duplicate_indices, sizes = order[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]
    doc_ids, starts = windows["doc_id"][duplicate_indices], np.cumsum(sizes) - sizes
    min_ids, max_ids = (
        np.repeat(ufunc.reduceat(doc_ids, starts), sizes)
        for ufunc in (np.minimum, np.maximum)
    )
    windows["shared"][duplicate_indices] |= min_ids < max_ids
    windows["later"][duplicate_indices] |= min_ids < doc_ids
    return windows


def _toggle_salt(windows: np.ndarray) -> np.ndarray:
    """Salt or unsalt the keys of occurrences already flagged ``later``, which need no further comparison.

    This limits skew: for a window in many documents, only each chunk's first document goes to the window's own shard.
    """
    resolved = np.flatnonzero(windows["later"])
    windows["key"][resolved] ^= combine_hashes(
        mix64(windows["doc_id"][resolved]), mix64(windows["position"][resolved])
    )
    return windows


def _find_shared_windows(packets_df: DataFrame, shards: Shards) -> DataFrame:
    """Find the shared windows in each shard and repack them for a shuffle by document."""
    doc_shards = Shards(_CANDIDATE_DTYPE, shards.bits)

    def filter_shared(shard: pa.Table) -> pa.Table:
        windows = _flag_duplicates(_toggle_salt(shards.unpack(shard)))
        shared = windows[windows["shared"]]
        copied_fields = {
            field: shared[field] for field in ("doc_id", "position", "later")
        }
        candidates = make_records(
            _CANDIDATE_DTYPE,
            key=doc_shards.key_of(shared["doc_id"]),
            name=shared["key"],
            **copied_fields,
        )
        return pa.table(doc_shards.pack(candidates))

    return shards.group(packets_df).applyInArrow(filter_shared, PACKET_SCHEMA)


def _group_by_document(
    packets_df: DataFrame, shards: Shards, length: int, window: int
) -> DataFrame:
    """Aggregate shared windows into one ``_LEVEL_SCHEMA`` row per document."""
    doc_shards = Shards(_CANDIDATE_DTYPE, shards.bits)

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        candidates = doc_shards.unpack(shard)
        candidates = candidates.take(
            np.lexsort((candidates["position"], candidates["doc_id"]))
        )
        starts = run_starts(candidates["doc_id"])
        counts = run_lengths(starts, len(candidates))
        row_indices = group_indices(counts)
        positions = candidates["position"]
        remove_mask = candidates["later"] & (length == window)
        return pa.table(
            {
                "doc_id": candidates["doc_id"][starts],
                "length": np.full(len(starts), length),
                "removed_spans": _windows_to_spans(
                    row_indices[remove_mask],
                    positions[remove_mask],
                    length,
                    len(starts),
                ),
                "survivors": counts,
                "positions": to_binary_array(positions, counts),
                "names": to_binary_array(candidates["name"], counts),
            }
        )

    return doc_shards.group(packets_df).applyInArrow(aggregate_shard, _LEVEL_SCHEMA)


def _windows_to_spans(
    row_indices: np.ndarray, positions: np.ndarray, length: int, row_count: int
) -> pa.ListArray:
    """Merge each row's overlapping or adjacent windows into word spans. Input must be sorted by row and position."""
    is_span_start = np.ones(len(row_indices), bool)
    is_span_start[1:] = (np.diff(row_indices) > 0) | (np.diff(positions) > length)
    spans = pa.StructArray.from_arrays(
        [positions[is_span_start], positions[np.roll(is_span_start, -1)] + length],
        ["start", "end"],
    )
    return to_list_array(
        spans, np.bincount(row_indices[is_span_start], minlength=row_count)
    )


def _remove_spans(marked: pa.StructArray) -> pa.StructArray:
    """Remove each span of words along with its trailing whitespace."""
    words = Words(marked.field("text"))
    spans = marked.field("removed_spans")
    row_indices = group_indices(spans.value_lengths().to_numpy())
    word_offsets = (np.cumsum(words.counts) - words.counts)[row_indices]
    starts, ends = (
        word_offsets + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends],
        np.cumsum(words.sizes)[row_indices],
    )

    def sum_per_row(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, values, len(marked)).astype(np.int64)

    remaining_bytes = words.data[~range_mask(byte_starts, byte_ends, len(words.data))]
    texts = to_binary_array(
        remaining_bytes, words.sizes - sum_per_row(byte_ends - byte_starts)
    ).view(pa.string())
    return pa.StructArray.from_arrays(
        [texts, words.counts, sum_per_row(ends - starts)],
        ["text", "n_words", "n_removed"],
    )
