"""Compact shuffle format for per-word records, at a few bytes per record.

Storing each record as a Spark row would cost several times its size. Instead, each task sorts its records by ``key``,
range-partitions them and emits one compressed row (a packet) per key range. Spark then groups the packets by range.

A record's routing can depend on the other records in its packet. A task retried after an executor failure must
therefore produce identical packets, so all input is first sorted into a deterministic order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lakemart.llm.arrays import mix64, run_starts
from lakemart.llm.batches import iter_chunks

PACKET_SCHEMA = "shard bigint, packet binary"

# Target number of records that one Python UDF call holds in memory.
SHARD_RECORDS = 1_000_000

# Bytes of text packed into one batch of packets, and the average bytes per word in typical prose.
PACKED_TEXT_BYTES = 4 << 20
BYTES_PER_WORD = 6


@dataclass(frozen=True)
class Shards:
    """Range partitioning into ``2 ** bits`` shards by ``key``, the uniformly distributed 64-bit first field of ``dtype``.

    Each shuffle step splits records into at most ``2 ** step_bits`` packets. Higher shard counts take multiple steps,
    which keeps packets large regardless of corpus size.
    """

    dtype: np.dtype
    bits: int
    step_bits: int = 11

    @classmethod
    def holding(cls, dtype: np.dtype, record_count: int) -> Shards:
        """Create a partitioning with enough shards for ``record_count`` records."""
        return cls(
            dtype, max(3, math.ceil(math.log2(max(record_count, 1) / SHARD_RECORDS)))
        )

    def key_of(self, ids: np.ndarray) -> np.ndarray:
        """Return partition keys that co-locate equal ids. They encode only the shard, so take no space in a packet."""
        return mix64(ids) << np.uint64(64 - self.bits)

    def pack(self, records: np.ndarray) -> pa.RecordBatch:
        """Serialize records into ``PACKET_SCHEMA`` rows for ``group``."""
        return _split_into_packets(records, min(self.bits, self.step_bits))

    def group(
        self,
        packets: DataFrame,
        reduce: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> GroupedData:
        """Group packets by shard. ``reduce`` optionally combines records with the same key between shuffle steps."""
        for prefix_bits in range(self.step_bits, self.bits, self.step_bits):
            salt = F.pmod(F.xxhash64("packet"), F.lit(1 << self.bits - prefix_bits))
            step_fn = self._next_step(
                min(self.bits, prefix_bits + self.step_bits), reduce
            )
            packets = (
                packets.withColumn("lane", salt)
                .groupBy("shard", "lane")
                .applyInArrow(step_fn, PACKET_SCHEMA)
            )
        return packets.groupBy("shard")

    def unpack(self, packets: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Deserialize ``PACKET_SCHEMA`` rows into records, sorted by key within each packet."""
        decompress = zstandard.ZstdDecompressor().decompress
        record_size = self.dtype.itemsize
        parts = [np.zeros((0, record_size), np.uint8)]
        for packet in sorted(packets["packet"].to_pylist()):
            part = (
                np.frombuffer(decompress(packet), np.uint8)
                .reshape(record_size, -1)
                .T.copy()
            )
            keys = part.view(self.dtype)["key"]
            np.cumsum(keys, axis=0, out=keys)
            parts.append(part)
        return np.concatenate(parts).view(self.dtype).ravel()

    def repack(self, records: np.ndarray) -> pa.Table:
        """Serialize records into the storage format of one packet per shard."""
        return pa.table(_split_into_packets(records, self.bits))

    def _next_step(
        self, bits: int, reduce: Callable[[np.ndarray], np.ndarray] | None
    ) -> Callable:
        def repartition_packets(packets: pa.Table) -> pa.Table:
            records = self.unpack(packets)
            return pa.table(
                _split_into_packets(reduce(records) if reduce else records, bits)
            )

        return repartition_packets


class BroadcastRecords:
    """Records sent to every task as a single packet and deserialized once per task."""

    def __init__(self, records: np.ndarray) -> None:
        self._whole = Shards(records.dtype, bits=0)
        self._packet = self._whole.pack(records)

    @cached_property
    def columns(self) -> dict[str, np.ndarray]:
        """One array per field, ordered by key."""
        records = self._whole.unpack(self._packet)
        return {name: records[name].copy() for name in records.dtype.names}


def pack_texts(
    texts: DataFrame, pack_fn: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    """Build packets by applying ``pack_fn`` to each chunk of ``texts``, which must have one ``text`` per ``doc_id``."""

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(pack_fn, iter_chunks(batches, "text", PACKED_TEXT_BYTES))

    return texts.sortWithinPartitions("doc_id").mapInArrow(pack_chunks, PACKET_SCHEMA)


def _split_into_packets(records: np.ndarray, bits: int) -> pa.RecordBatch:
    """Build one packet per distinct value of the key's top ``bits`` bits. Keys are delta-encoded within each packet."""
    records = records.take(np.argsort(records["key"]))
    keys = records["key"].copy()
    shard_ids = (keys >> np.uint64(64 - bits)).astype(np.int64)
    starts = run_starts(shard_ids)
    records["key"][1:] -= keys[:-1]
    records["key"][starts] = keys[starts]
    compressor = zstandard.ZstdCompressor(level=1)
    record_bytes = records.view(np.uint8).reshape(-1, records.itemsize)
    packets = [
        _compress(compressor, part) for part in np.split(record_bytes, starts)[1:]
    ]
    return pa.record_batch(
        {"shard": shard_ids[starts], "packet": pa.array(packets, pa.binary())}
    )


def _compress(compressor: zstandard.ZstdCompressor, record_bytes: np.ndarray) -> bytes:
    """Compress records by byte plane (all first bytes, then all second bytes, etc.), entropy-coding each separately."""
    stream = compressor.compressobj(record_bytes.size)
    planes = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in record_bytes.T.copy()
    ]
    return b"".join([*planes, stream.flush()])
