"""Interpolated modified Kneser-Ney word bigram model, trained on the full corpus without pruning.

Smoothing follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
Words and bigrams are identified by 64-bit hashes. Per-word statistics are stored in a table of sorted shards that
grows with the corpus. Only the most frequent words and bigrams are broadcast. Occurrences of all other bigrams are
shuffled to the shard of their rarer word, where they are counted and scored. They need a second lookup shuffle only
if neither word is broadcast. To avoid skew, the key of a bigram of two common words is salted with its other word.

Each word is encoded as an integer code: its rank if it is frequent, which packs compactly, and otherwise its hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.arrays import (
    combine_hashes,
    lookup_sorted,
    group_indices,
    make_records,
    run_lengths,
    run_starts,
)
from lakemart.llm.batches import iter_chunks
from lakemart.llm.packets import (
    BYTES_PER_WORD,
    PACKET_SCHEMA,
    BroadcastRecords,
    Shards,
    pack_texts,
)
from lakemart.llm.stages import Checkpoint
from lakemart.llm.tables import total_text_bytes
from lakemart.llm.words import Words
from lakemart.operators.cubes import union_by_name

# Maximum number of bigrams to broadcast. The same limit applies to words.
MAX_FREQUENT = 1_000_000

# Number of passes over the texts to count and score bigrams. Each pass needs only a fraction of the disk space.
NUM_PASSES = 2

# Words are hashed and looked up in arrays small enough to fit in the CPU cache.
_CACHED_RANKS = 1 << 17
_CACHED_WORDS = 1 << 15
_CACHED_TEXT_BYTES = _CACHED_WORDS * BYTES_PER_WORD

# Start-of-text code, used as the context of the first word.
_START_CODE = 0

# Number of top ranks per shard that count as common words. Any other word accounts for less than
# 1 / _COMMON_PER_SHARD of a shard's records.
_COMMON_PER_SHARD = 16

# Documents whose ids differ only in this many low bits are aggregated in the same shard.
_NEIGHBOUR_BITS = 6

# Surprisals are summed as integer multiples of this unit, so totals do not depend on task order.
_SURPRISAL_UNIT = 2.0**-12

# Count histograms are capped at this value because the discounts only need lower counts.
_HISTOGRAM_MAX_COUNT = 5

_COUNT_DTYPE = np.dtype([("key", "u8"), ("count", "i8")])
_RANK_DTYPE = np.dtype([("key", "u8"), ("rank", "u4")])
_BIGRAM_DTYPE = np.dtype(
    [("key", "u8"), ("context", "u8"), ("word", "u8"), ("count", "i8")]
)
_SCORED_BIGRAM_DTYPE = np.dtype([("key", "u8"), ("count", "i8"), ("surprisal", "i4")])
_OCCURRENCE_DTYPE = np.dtype(
    [("key", "u8"), ("context", "u8"), ("word", "u8"), ("doc_id", "i8")]
)
_PARTIAL_SCORE_DTYPE = np.dtype([("key", "u8"), ("surprisal", "i8")])
_PARTIAL_SCORE_SCHEMA = "doc_id bigint, n_words bigint, surprisal bigint"

# Shuffle record for a bigram: a salted key that encodes its rarer word, the other word, and a count or document id.
_SHUFFLE_DTYPE = np.dtype(
    [("key", "u8"), ("partner", "u8"), ("partner_first", "?"), ("value", "i8")]
)

# Per word: its total count as a context, the number of distinct followers seen once, twice and more often, and its
# continuation count (the number of distinct bigrams it ends).
_COUNT_BUCKETS = ("once", "twice", "more")
_WORD_COUNTS_DTYPE = np.dtype(
    [
        ("key", "u8"),
        *((name, "i8") for name in ("followers", *_COUNT_BUCKETS, "continued")),
    ]
)

# Per-word statistics needed for scoring. ``discounted`` is the sum of the discounts of the word's followers.
_WORD_STATS_DTYPE = np.dtype(
    [("key", "u8"), ("followers", "i8"), ("discounted", "f4"), ("continued", "i8")]
)

# An occurrence with its bigram count and the statistics of both words, which are 0 until looked up.
_SCORE_REQUEST_DTYPE = np.dtype(
    [*_OCCURRENCE_DTYPE.descr, ("count", "i8"), *_WORD_STATS_DTYPE.descr[1:]]
)
_LOOKUP_FIELD_BY_STAT = {
    "followers": "context",
    "discounted": "context",
    "continued": "word",
}

# Packets hold ``_PARTIAL_SCORE_DTYPE`` records if ``scored`` is true, and ``_SCORE_REQUEST_DTYPE`` records otherwise.
_RESPONSE_SCHEMA = f"{PACKET_SCHEMA}, scored boolean"

# Per bigram shard: partial word counts, the most frequent bigrams and a histogram of bigram counts.
_SUMMARY_SCHEMA = "words binary, frequent binary, histogram array<bigint>"


@dataclass(frozen=True)
class Smoothing:
    """Kneser-Ney smoothing parameters. ``uniform`` is the total unigram discount divided by the vocabulary size."""

    discounts: np.ndarray
    word_discounts: np.ndarray
    uniform: float
    bigram_kinds: int

    @classmethod
    def of(cls, bigram_hist: np.ndarray, continuation_hist: np.ndarray) -> Smoothing:
        discounts, word_discounts = (
            modified_discounts(hist[:-1]) for hist in (bigram_hist, continuation_hist)
        )
        total_discount = (
            word_discounts[np.arange(1, _HISTOGRAM_MAX_COUNT + 1).clip(max=3)]
            @ continuation_hist
        )
        return cls(
            discounts,
            word_discounts,
            total_discount / max(continuation_hist.sum(), 1),
            bigram_hist.sum(),
        )

    def figures(self, word_counts: np.ndarray) -> np.ndarray:
        """Convert ``_WORD_COUNTS_DTYPE`` records to ``_WORD_STATS_DTYPE`` records."""
        discounted = sum(
            discount * word_counts[bucket]
            for discount, bucket in zip(self.discounts[1:], _COUNT_BUCKETS)
        )
        return _cast_records(word_counts, _WORD_STATS_DTYPE, discounted=discounted)

    def surprisals(self, requests: np.ndarray) -> np.ndarray:
        """Return the leave-one-out negative log probabilities of counted bigrams, in multiples of ``_SURPRISAL_UNIT``.

        Leaving out the scored occurrence keeps the model from memorizing gibberish, where each word has one follower.
        """
        counts = requests["count"]
        discount = self.discounts[counts.clip(max=3)]
        loo_discount = self.discounts[(counts - 1).clip(max=3)]
        n_contexts = requests["continued"] - (counts == 1)
        backoff_prob = (
            n_contexts - self.word_discounts[n_contexts.clip(max=3)] + self.uniform
        ) / self.bigram_kinds
        numerator = (
            counts
            - 1
            - loo_discount
            + (requests["discounted"] - discount + loo_discount) * backoff_prob
        )
        denominator = requests["followers"] - 1
        return np.rint(
            -np.log(
                np.where(
                    denominator > 0, numerator / denominator.clip(min=1), backoff_prob
                )
            )
            / _SURPRISAL_UNIT
        ).astype(np.int64)


class _RankLookup(BroadcastRecords):
    """Broadcast ``_RANK_DTYPE`` records. A small cache of the top ranks resolves most words without a search."""

    @cached_property
    def _slots(self) -> tuple[np.ndarray, np.ndarray]:
        """Cache indexed by low hash bits. Each slot holds the hash and rank of its most frequent word, or 0."""
        hashes, ranks = self.columns.values()
        slots = np.zeros((2, _CACHED_RANKS), np.uint64)
        top_idx = np.flatnonzero(ranks <= _CACHED_RANKS)
        top_idx = top_idx[np.argsort(ranks[top_idx])]
        slot_idx, first_idx = np.unique(
            hashes[top_idx] & _CACHED_RANKS - 1, return_index=True
        )
        slots[:, slot_idx] = hashes[top_idx[first_idx]], ranks[
            top_idx[first_idx]
        ].astype(np.uint64)
        return slots[0], slots[1]

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        slot_idx = (hashes & _CACHED_RANKS - 1).view(np.int64)
        cached_hashes, codes = (column.take(slot_idx) for column in self._slots)
        miss_idx = np.flatnonzero((cached_hashes != hashes) | (codes == 0))
        miss_hashes = hashes[miss_idx]
        ranks = _lookup_in_key_order(*self.columns.values(), miss_hashes)
        # Invert hashes that are small enough to be mistaken for a rank.
        codes[miss_idx] = np.where(
            ranks > 0, ranks, np.where(miss_hashes >> 32 > 0, miss_hashes, ~miss_hashes)
        )
        return codes


@dataclass(frozen=True)
class BigramModel:
    """Bigram model trained on a DataFrame of ``doc_id`` and ``text``. ``table`` has one row per word shard."""

    texts: DataFrame
    shards: Shards
    table: DataFrame
    smoothing: Smoothing
    ranks: _RankLookup
    frequent_words: BroadcastRecords
    frequent: BroadcastRecords

    @classmethod
    def count(cls, texts: DataFrame, max_frequent: int = MAX_FREQUENT) -> BigramModel:
        """Count all words and bigrams. ``max_frequent`` limits broadcast size and does not affect probabilities."""
        shards = Shards.holding(
            _SHUFFLE_DTYPE, total_text_bytes(texts) // BYTES_PER_WORD
        )
        ranked = _rank_words(texts, replace(shards, dtype=_COUNT_DTYPE), max_frequent)
        ranks = _RankLookup(ranked)
        checkpoints = [
            Checkpoint(_count_bigrams(texts, ranks, shards, i, max_frequent))
            for i in range(NUM_PASSES)
        ]
        summaries = union_by_name([checkpoint.rows for checkpoint in checkpoints])
        word_shards = replace(shards, dtype=_WORD_COUNTS_DTYPE)
        word_table = Checkpoint(_count_words(summaries, word_shards)).rows
        smoothing = Smoothing.of(
            _total_histogram(summaries), _total_histogram(word_table)
        )
        word_stats = smoothing.figures(
            _ranked_words(word_table, word_shards, len(ranked))
        )
        frequent = _frequent_bigrams(summaries, smoothing, word_stats, max_frequent)
        for checkpoint in checkpoints:
            checkpoint.discard()
        return cls(
            texts,
            shards,
            word_table,
            smoothing,
            ranks,
            BroadcastRecords(word_stats),
            frequent,
        )

    def perplexities(self) -> DataFrame:
        """Return ``n_words`` and the leave-one-out ``perplexity`` of each training document with at least one word."""
        return (
            union_by_name(
                [
                    self._frequent_shares(),
                    *(self._rare_shares(i) for i in range(NUM_PASSES)),
                ]
            )
            .groupBy("doc_id")
            .agg(
                F.sum("n_words").alias("n_words"), F.sum("surprisal").alias("surprisal")
            )
            .filter("n_words > 0")
            .select(
                "doc_id",
                "n_words",
                F.exp(F.col("surprisal") * _SURPRISAL_UNIT / F.col("n_words")).alias(
                    "perplexity"
                ),
            )
        )

    def _frequent_shares(self) -> DataFrame:
        ranks, frequent = self.ranks, self.frequent

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches, "text"):
                hashes, counts = _hashed_words(chunk)
                keys = combine_hashes(*_encode_bigrams(hashes, counts, ranks))
                surprisals = _lookup_in_key_order(
                    frequent.columns["key"], frequent.columns["surprisal"], keys
                )
                sums = np.bincount(group_indices(counts), surprisals, len(chunk))
                yield _partial_score_batch(
                    chunk["doc_id"], counts, sums.astype(np.int64)
                )

        return self.texts.mapInArrow(score_batches, _PARTIAL_SCORE_SCHEMA)

    def _rare_shares(self, pass_number: int) -> DataFrame:
        doc_shards = replace(self.shards, dtype=_PARTIAL_SCORE_DTYPE)
        router = _ScoreRouter(
            self.smoothing, doc_shards, replace(self.shards, dtype=_SCORE_REQUEST_DTYPE)
        )

        def sum_scores(packets: pa.Table) -> pa.Table:
            scores = doc_shards.unpack(packets)
            keys, sums = _sum_by_key(scores["key"], scores["surprisal"])
            return pa.table(
                _partial_score_batch(
                    _toggle_document_key(keys, doc_shards).view(np.int64),
                    np.zeros_like(sums),
                    sums,
                )
            )

        counted = Checkpoint(self._count_rare_bigrams(pass_number, router))
        # A bigram has two words, so every request is scored after the second lookup.
        responses = union_by_name(
            [counted.rows, self._look_up_partners(counted.rows, router)]
        )
        partial_scores = Checkpoint(
            doc_shards.group(responses.filter("scored").drop("scored")).applyInArrow(
                sum_scores, _PARTIAL_SCORE_SCHEMA
            )
        )
        counted.discard()
        return partial_scores.rows

    def _count_rare_bigrams(self, pass_number: int, router: _ScoreRouter) -> DataFrame:
        shards = self.shards
        ranks = self.ranks
        frequent_words = self.frequent_words
        frequent = self.frequent

        def build_requests(chunk: pa.RecordBatch) -> pa.RecordBatch:
            occurrences = _extract_occurrences(chunk, ranks, shards, pass_number)
            rare = occurrences[
                lookup_sorted(
                    frequent.columns["key"],
                    frequent.columns["count"],
                    occurrences["key"],
                )
                == 0
            ]
            return shards.pack(_to_shuffle_records(rare, rare["doc_id"], shards))

        def count_and_score(
            request_packets: pa.Table, word_packets: pa.Table
        ) -> pa.Table:
            requests = _from_shuffle_records(
                shards.unpack(request_packets), _SCORE_REQUEST_DTYPE, "doc_id", shards
            )
            _, bigram_idx, counts = np.unique(
                requests["key"], return_inverse=True, return_counts=True
            )
            requests["count"] = counts[bigram_idx]
            return router.answers(
                _with_word_stats(requests, frequent_words.columns), word_packets
            )

        grouped_words = (
            self.table.filter(F.col("shard") % NUM_PASSES == pass_number)
            .select("shard", "packet")
            .groupBy("shard")
        )
        return (
            shards.group(pack_texts(self.texts, build_requests))
            .cogroup(grouped_words)
            .applyInArrow(count_and_score, _RESPONSE_SCHEMA)
        )

    def _look_up_partners(
        self, responses: DataFrame, router: _ScoreRouter
    ) -> DataFrame:
        def score_requests(
            request_packets: pa.Table, word_packets: pa.Table
        ) -> pa.Table:
            return router.answers(router.by_word.unpack(request_packets), word_packets)

        pending = router.by_word.group(responses.filter("not scored").drop("scored"))
        return pending.cogroup(
            self.table.select("shard", "packet").groupBy("shard")
        ).applyInArrow(score_requests, _RESPONSE_SCHEMA)


@dataclass(frozen=True)
class _ScoreRouter:
    """Scores the requests that a word shard completes and routes the rest to the shard of their missing word."""

    smoothing: Smoothing
    by_document: Shards
    by_word: Shards

    def answers(self, requests: np.ndarray, word_packets: pa.Table) -> pa.Table:
        self._fill_in(requests, word_packets)
        complete = _is_complete(requests)
        ready = requests[complete]
        pending = requests[~complete]
        doc_ids, sums = _sum_by_key(ready["doc_id"], self.smoothing.surprisals(ready))
        partial_scores = make_records(
            _PARTIAL_SCORE_DTYPE,
            key=_toggle_document_key(doc_ids.view(np.uint64), self.by_document),
            surprisal=sums,
        )
        missing_codes = np.where(
            pending["followers"] == 0, pending["context"], pending["word"]
        )
        pending["key"] = _word_keys(missing_codes, self.by_word)
        scored = self.by_document.pack(partial_scores)
        packets = pa.Table.from_batches(
            [scored, self.by_word.pack(pending)]
        ).combine_chunks()
        return packets.append_column(
            "scored", pa.array(np.arange(len(packets)) < len(scored))
        )

    def _fill_in(self, requests: np.ndarray, word_packets: pa.Table) -> None:
        word_stats = self.smoothing.figures(
            replace(self.by_word, dtype=_WORD_COUNTS_DTYPE).unpack(word_packets)
        )
        keys = word_stats["key"].copy()
        for stat, lookup_field in _LOOKUP_FIELD_BY_STAT.items():
            missing_idx = np.flatnonzero(requests[stat] == 0)
            requests[stat][missing_idx] = lookup_sorted(
                keys,
                word_stats[stat],
                _word_keys(requests[lookup_field][missing_idx], self.by_word),
            )


def modified_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the numbers of distinct n-grams seen one to four times.

    Falls back to fixed discounts if the corpus is too small to give valid estimates.
    """
    counts = np.arange(1, 4)
    if count_of_counts.all():
        estimates = (
            counts
            - (counts + 1)
            * count_of_counts[0]
            / (count_of_counts[0] + 2 * count_of_counts[1])
            * count_of_counts[1:]
            / count_of_counts[:-1]
        )
        if (estimates > 0).all():
            return np.append(0.0, estimates)
    return np.append(0.0, counts / 2)


def _hashed_words(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word in the chunk and the word count of each text."""
    word_batches = (
        Words(batch["text"])
        for batch in iter_chunks([chunk], "text", _CACHED_TEXT_BYTES)
    )
    hashes, counts = zip(*((words.hashes(), words.counts) for words in word_batches))
    return np.concatenate(hashes), np.concatenate(counts)


def _encode_bigrams(
    hashes: np.ndarray, counts: np.ndarray, ranks: _RankLookup
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context (previous word) code and the word code at each position."""
    codes = ranks.codes(hashes)
    contexts = np.roll(codes, 1)
    contexts[(np.cumsum(counts) - counts)[counts > 0]] = _START_CODE
    return contexts, codes


def _lookup_in_key_order(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Call ``lookup_sorted`` with sorted query keys, which is several times faster on a large table."""
    order = np.argsort(query_keys)
    result = np.empty(len(query_keys), values.dtype)
    result[order] = lookup_sorted(keys, values, query_keys[order])
    return result


def _word_keys(codes: np.ndarray, shards: Shards) -> np.ndarray:
    """Rotate codes so their low bits select the shard. Ranks then spread evenly, with small key deltas per packet."""
    return (codes << 64 - shards.bits) | (codes >> shards.bits)


def _word_codes(keys: np.ndarray, shards: Shards) -> np.ndarray:
    return (keys << shards.bits) | (keys >> 64 - shards.bits)


def _strip_shard_bits(keys: np.ndarray, shards: Shards) -> np.ndarray:
    return keys & ((1 << 64 - shards.bits) - 1)


def _toggle_salt(keys: np.ndarray, partners: np.ndarray, shards: Shards) -> np.ndarray:
    """Salt or unsalt the key of each bigram's rarer word with its other word. Only common words are salted."""
    return np.where(
        _strip_shard_bits(keys, shards) < _COMMON_PER_SHARD,
        keys ^ shards.key_of(partners),
        keys,
    )


def _toggle_document_key(ids: np.ndarray, shards: Shards) -> np.ndarray:
    """Convert document ids to evenly distributed keys, or back, so a packet only stores the deltas between ids."""
    return ids ^ shards.key_of(_strip_shard_bits(ids, shards) >> _NEIGHBOUR_BITS)


def _salted_keys(contexts: np.ndarray, words: np.ndarray, shards: Shards) -> np.ndarray:
    return _toggle_salt(
        _word_keys(np.maximum(contexts, words), shards),
        np.minimum(contexts, words),
        shards,
    )


def _extract_occurrences(
    chunk: pa.RecordBatch, ranks: _RankLookup, shards: Shards, pass_number: int
) -> np.ndarray:
    """Return the chunk's bigram occurrences that belong to the given pass, sorted by key."""
    hashes, counts = _hashed_words(chunk)
    contexts, codes = _encode_bigrams(hashes, counts, ranks)
    in_pass = np.arange(1 << shards.bits) % NUM_PASSES == pass_number
    offsets = range(0, len(codes), _CACHED_WORDS)
    salted_keys = (
        _salted_keys(*batch, shards)
        for batch in zip(np.split(contexts, offsets), np.split(codes, offsets))
    )
    indices = np.flatnonzero(
        np.concatenate([in_pass[batch >> 64 - shards.bits] for batch in salted_keys])
    )
    keys = combine_hashes(contexts[indices], codes[indices])
    order = np.argsort(keys)
    indices = indices[order]
    doc_ids = np.repeat(chunk["doc_id"].to_numpy(), counts)[indices]
    return make_records(
        _OCCURRENCE_DTYPE,
        key=keys[order],
        context=contexts[indices],
        word=codes[indices],
        doc_id=doc_ids,
    )


def _to_shuffle_records(
    bigrams: np.ndarray, values: np.ndarray, shards: Shards
) -> np.ndarray:
    contexts = bigrams["context"]
    words = bigrams["word"]
    salted_keys = _salted_keys(contexts, words, shards)
    partners = np.minimum(contexts, words)
    return make_records(
        _SHUFFLE_DTYPE,
        key=salted_keys,
        partner=partners,
        partner_first=contexts < words,
        value=values,
    )


def _from_shuffle_records(
    records: np.ndarray, dtype: np.dtype, value_field: str, shards: Shards
) -> np.ndarray:
    partners = records["partner"]
    partner_first = records["partner_first"]
    rarer_codes = _word_codes(_toggle_salt(records["key"], partners, shards), shards)
    contexts = np.where(partner_first, partners, rarer_codes)
    words = np.where(partner_first, rarer_codes, partners)
    return make_records(
        dtype,
        key=combine_hashes(contexts, words),
        context=contexts,
        word=words,
        **{value_field: records["value"]},
    )


def _with_word_stats(
    requests: np.ndarray, stats_by_rank: np.ndarray | dict[str, np.ndarray]
) -> np.ndarray:
    """Populate the requests in place with the statistics of frequent words."""
    for stat, lookup_field in _LOOKUP_FIELD_BY_STAT.items():
        ranked_idx = np.flatnonzero(requests[lookup_field] < len(stats_by_rank[stat]))
        requests[stat][ranked_idx] = stats_by_rank[stat][
            requests[lookup_field][ranked_idx]
        ]
    return requests


def _is_complete(requests: np.ndarray) -> np.ndarray:
    return (requests["followers"] > 0) & (requests["continued"] > 0)


def _cast_records(
    source: np.ndarray, dtype: np.dtype, **fields: np.ndarray
) -> np.ndarray:
    """Convert records to ``dtype``, copying shared fields and setting those given in ``fields``."""
    return make_records(
        dtype,
        **{name: source[name] for name in dtype.names if name in source.dtype.names}
        | fields,
    )


def _partial_score_batch(
    doc_ids: np.ndarray | pa.Array, n_words: np.ndarray, surprisals: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"doc_id": doc_ids, "n_words": n_words, "surprisal": surprisals}
    )


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    starts = run_starts(keys)
    return keys[starts], np.add.reduceat(values[order], starts)


def _merge_counts(parts: np.ndarray) -> np.ndarray:
    """Sum partial counts into one record per key."""
    order = np.argsort(parts["key"])
    starts = run_starts(parts["key"][order])
    merged = parts.take(order[starts])
    for name in set(parts.dtype.names) - {"key", "context", "word"}:
        merged[name] = np.add.reduceat(parts[name][order], starts)
    return merged


def _most_frequent(records: np.ndarray, limit: int, shard_bits: int = 0) -> np.ndarray:
    """Return the top ``limit`` records by count, or one shard's quota of ``limit`` if ``shard_bits`` is set."""
    return records.take(
        np.argsort(-records["count"], kind="stable")[: -(-limit >> shard_bits)]
    )


def _histogram(counts: np.ndarray) -> pa.Array:
    """Return a single-row histogram of the counts, with bins from 1 to ``_HISTOGRAM_MAX_COUNT`` or more."""
    return pa.array(
        [
            np.bincount(
                counts.clip(max=_HISTOGRAM_MAX_COUNT),
                minlength=_HISTOGRAM_MAX_COUNT + 1,
            )[1:]
        ]
    )


def _total_histogram(df: DataFrame) -> np.ndarray:
    total = np.zeros(_HISTOGRAM_MAX_COUNT, np.int64)
    for bin_idx, count in (
        df.select(F.posexplode("histogram")).groupBy("pos").sum("col").collect()
    ):
        total[bin_idx] = count
    return total


def _rank_words(texts: DataFrame, shards: Shards, limit: int) -> np.ndarray:
    """Return the hashes and 1-based ranks of the most frequent words."""

    def count_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        hashes, counts = np.unique(_hashed_words(chunk)[0], return_counts=True)
        return shards.pack(make_records(_COUNT_DTYPE, key=hashes, count=counts))

    def select_top_words(packets: pa.Table) -> pa.Table:
        return shards.repack(
            _most_frequent(_merge_counts(shards.unpack(packets)), limit, shards.bits)
        )

    candidates = Checkpoint(
        shards.group(pack_texts(texts, count_chunk), reduce=_merge_counts).applyInArrow(
            select_top_words, PACKET_SCHEMA
        )
    )
    words = _most_frequent(shards.unpack(candidates.rows.toArrow()), limit)
    candidates.discard()
    return _cast_records(words, _RANK_DTYPE, rank=np.arange(1, len(words) + 1))


def _count_bigrams(
    texts: DataFrame, ranks: _RankLookup, shards: Shards, pass_number: int, limit: int
) -> DataFrame:
    """Count the bigrams of one pass and return a ``_SUMMARY_SCHEMA`` row per shard."""

    def count_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        occurrences = _extract_occurrences(chunk, ranks, shards, pass_number)
        starts = run_starts(occurrences["key"])
        return shards.pack(
            _to_shuffle_records(
                occurrences.take(starts), run_lengths(starts, len(occurrences)), shards
            )
        )

    def summarize_shard(packets: pa.Table) -> pa.Table:
        bigrams = _merge_counts(
            _from_shuffle_records(
                shards.unpack(packets), _BIGRAM_DTYPE, "count", shards
            )
        )
        word_counts = _word_counts(bigrams, shards)
        frequent = _most_frequent(bigrams, limit, shards.bits)
        return pa.table(
            {
                "words": _to_single_packet(word_counts),
                "frequent": _to_single_packet(frequent),
                "histogram": _histogram(bigrams["count"]),
            }
        )

    def merge_records(records: np.ndarray) -> np.ndarray:
        bigrams = _merge_counts(
            _from_shuffle_records(records, _BIGRAM_DTYPE, "count", shards)
        )
        return _to_shuffle_records(bigrams, bigrams["count"], shards)

    return shards.group(
        pack_texts(texts, count_chunk), reduce=merge_records
    ).applyInArrow(summarize_shard, _SUMMARY_SCHEMA)


def _to_single_packet(records: np.ndarray) -> pa.Array:
    """Pack all records into one packet, or return a null if there are none."""
    return (
        Shards(records.dtype, bits=0).pack(records)["packet"]
        if len(records)
        else pa.nulls(1, pa.binary())
    )


def _word_counts(bigrams: np.ndarray, shards: Shards) -> np.ndarray:
    """Compute partial ``_WORD_COUNTS_DTYPE`` records from fully aggregated bigram counts."""
    contexts, context_idx = np.unique(bigrams["context"], return_inverse=True)
    context_counts = make_records(
        _WORD_COUNTS_DTYPE,
        key=_word_keys(contexts, shards),
        followers=np.bincount(context_idx, bigrams["count"]),
    )
    for count, bucket in enumerate(_COUNT_BUCKETS, 1):
        context_counts[bucket] = np.bincount(
            context_idx[bigrams["count"].clip(max=3) == count], minlength=len(contexts)
        )
    words, continuation_counts = np.unique(bigrams["word"], return_counts=True)
    return _merge_counts(
        np.concatenate(
            [
                context_counts,
                make_records(
                    _WORD_COUNTS_DTYPE,
                    key=_word_keys(words, shards),
                    continued=continuation_counts,
                ),
            ]
        )
    )


def _count_words(summaries: DataFrame, shards: Shards) -> DataFrame:
    """Aggregate partial word counts into ``_WORD_COUNTS_DTYPE`` shards, each with a histogram of ``continued``."""

    def partition_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "packet"):
            yield shards.pack(_merge_counts(shards.unpack(chunk)))

    def merge_shard(packets: pa.Table) -> pa.Table:
        word_counts = _merge_counts(shards.unpack(packets))
        return shards.repack(word_counts).append_column(
            "histogram", _histogram(word_counts["continued"])
        )

    packets = summaries.select(F.col("words").alias("packet")).mapInArrow(
        partition_counts, PACKET_SCHEMA
    )
    return shards.group(packets, reduce=_merge_counts).applyInArrow(
        merge_shard, f"{PACKET_SCHEMA}, histogram array<bigint>"
    )


def _ranked_words(word_table: DataFrame, shards: Shards, max_rank: int) -> np.ndarray:
    """Collect the records for ``_START_CODE`` and the frequent words, keyed and sorted by code."""

    def filter_ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "packet"):
            words = shards.unpack(chunk)
            yield from shards.repack(
                words[_word_codes(words["key"], shards) <= max_rank]
            ).to_batches()

    ranked = shards.unpack(
        word_table.select("packet").mapInArrow(filter_ranked, PACKET_SCHEMA).toArrow()
    )
    ranked["key"] = _word_codes(ranked["key"], shards)
    return ranked.take(np.argsort(ranked["key"]))


def _frequent_bigrams(
    summaries: DataFrame, smoothing: Smoothing, stats_by_rank: np.ndarray, limit: int
) -> BroadcastRecords:
    """Score and broadcast the most frequent bigrams whose words are both frequent."""
    packets = summaries.select(F.col("frequent").alias("packet")).dropna().toArrow()
    requests = _with_word_stats(
        _cast_records(
            _most_frequent(Shards(_BIGRAM_DTYPE, bits=0).unpack(packets), limit),
            _SCORE_REQUEST_DTYPE,
        ),
        stats_by_rank,
    )
    requests = requests[_is_complete(requests)]
    return BroadcastRecords(
        _cast_records(
            requests, _SCORED_BIGRAM_DTYPE, surprisal=smoothing.surprisals(requests)
        )
    )
