"""Candidate generation for set similarity joins, using Chosen Path trees over MinHash signatures.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). All sets start at the root
of every tree. Each node samples ``1 / similarity`` signature positions on average and partitions its sets by the
MinHash value at each, so a pair at the threshold is expected to share one child. Small nodes become leaves, whose
sets are compared pairwise by sketch. The number of trees is derived from the target recall.

Instead of listing candidate pairs, the output assigns each set to a cluster containing all of its candidate matches.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.arrays import label_components, mix64, group_indices
from lakemart.llm.batches import iter_chunks, from_binary_array
from lakemart.llm.stages import Checkpoint
from lakemart.operators.graphs import connected_components

SIGNATURE_LENGTH = 128

_FACTORS, _OFFSETS = (
    mix64(np.arange(2 * SIGNATURE_LENGTH)).astype(np.uint32) | 1
).reshape(2, -1, 1)
_HASH_BATCH_SIZE = 1024
_COMPARE_BATCH_SIZE = 20_000


def minhash_signature(hashes: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of a set of hashes: the minimum value under each permutation."""
    signature = np.full(SIGNATURE_LENGTH, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        permuted = _FACTORS * hashes[start : start + _HASH_BATCH_SIZE].astype(np.uint32)
        permuted += _OFFSETS
        np.minimum(signature, permuted.min(axis=1), out=signature)
    return signature


def signature_to_sketch(signature: np.ndarray) -> np.ndarray:
    """Keep the low byte of each MinHash value, which is enough to estimate similarity."""
    return signature.astype(np.uint8)


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest sized to find a pair at exactly ``similarity`` with probability ``recall``, even at maximum depth.

    Most pairs share a leaf near the root or exceed the threshold, so their false negative rate is much lower.
    """

    similarity: float
    recall: float = 0.9999
    leaf_size: int = 64
    # Depths at which node sizes are counted and small nodes become leaves. Each costs a pass over the remaining sets.
    depths: tuple[int, ...] = (1, 3, 8)

    def __post_init__(self) -> None:
        if not (0.5 <= self.similarity <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the similarity must be from 0.5 to 1, and the recall between 0 and 1"
            )

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching bytes between two sketches. This filter uses 1% of the false negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_odds()), (1 - self.recall) / 100, "right"
            )
        )

    @property
    def trees(self) -> int:
        match_rate = np.arange(SIGNATURE_LENGTH + 1) / SIGNATURE_LENGTH
        second_draw_prob = 1 / self.similarity - 1
        miss_prob = np.zeros_like(match_rate)
        for _ in range(self.depths[-1]):
            branch_miss_prob = 1 - match_rate * (1 - miss_prob)
            miss_prob = (
                1 - second_draw_prob
            ) * branch_miss_prob + second_draw_prob * branch_miss_prob**2
        pmf = self._agreement_odds()
        return next(
            n_trees
            for n_trees in itertools.count(1)
            if pmf @ miss_prob**n_trees <= 0.99 * (1 - self.recall)
        )

    def clusters(self, signatures: DataFrame) -> DataFrame:
        """Assign a ``cluster`` to rows of ``doc_id``, ``signature`` and ``sketch``, omitting singletons.

        Sets in a node that still exceeds ``leaf_size`` at maximum depth share many MinHash values. They skip the
        sketch comparison and are all merged into one cluster.
        """
        roots = F.sequence(F.lit(1), F.lit(self.trees)).cast("array<bigint>")
        frontier = signatures.select(
            "doc_id", "signature", "sketch", roots.alias("nodes")
        )
        levels = []
        for start_depth, end_depth in itertools.pairwise((0, *self.depths)):
            level = Checkpoint(
                self._descend(frontier, end_depth - start_depth), weight=F.size("nodes")
            )
            levels.append(level.rows)
            frontier = level.rows.filter(F.size("nodes") > 0)
            if not level.size:
                break
        leaves = (
            functools.reduce(DataFrame.union, levels)
            .select(
                F.explode("leaves").alias("leaf"),
                F.struct("doc_id", "sketch").alias("member"),
            )
            .groupBy("leaf")
            .agg(F.collect_list("member").alias("members"))
        )
        link_leaves = functools.partial(_link_leaves, self.min_agreement)
        leaf_edges = leaves.select("members").mapInArrow(
            link_leaves, "a bigint, b bigint"
        )
        anchor_edges = frontier.select("doc_id", F.explode("anchors"))
        components = connected_components(leaf_edges.union(anchor_edges)).toDF(
            "doc_id", "cluster"
        )
        return components.union(components.select("cluster", "cluster").distinct())

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching MinHash values for a pair at the threshold."""
        n, p = SIGNATURE_LENGTH, self.similarity
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    def _branch(self, members: DataFrame) -> DataFrame:
        """Assign the sets in each ``node`` to child nodes by their MinHash values at the node's sampled positions."""
        has_second_draw = (
            F.pmod(F.xxhash64("node"), F.lit(1 << 20)) / (1 << 20)
            < 1 / self.similarity - 1
        )
        draw_hash = F.xxhash64("node", "draw")
        minhash = F.substring(
            "signature",
            4 * F.pmod(draw_hash, F.lit(SIGNATURE_LENGTH)).cast("int") + 1,
            4,
        )
        draws = members.withColumn(
            "draw", F.explode(F.sequence(F.lit(0), has_second_draw.cast("int")))
        )
        return draws.select(
            "doc_id", "signature", F.xxhash64(draw_hash, minhash).alias("node")
        )

    def _descend(self, frontier: DataFrame, n_levels: int) -> DataFrame:
        """Descend ``n_levels`` and return each set's ``leaves``, large ``nodes`` and their ``anchors`` (lowest IDs)."""
        members = frontier.withColumn("node", F.explode("nodes"))
        for _ in range(n_levels):
            members = self._branch(members)
        # The members are read twice, so checkpoint a multi-level descent to avoid recomputing it.
        members = (
            Checkpoint(members.drop("signature")).rows
            if n_levels > 1
            else members.drop("signature")
        )
        shared_nodes = Checkpoint(
            members.groupBy("node")
            .agg(F.count("*").alias("size"), F.min("doc_id").alias("anchor"))
            .filter("size > 1")
        )
        is_large = F.col("size") > self.leaf_size
        return (
            shared_nodes.attach_to(members, "node", count_column="size")
            .filter(F.col("size").isNotNull())
            .groupBy("doc_id")
            .agg(
                F.collect_list(F.when(~is_large, F.col("node"))).alias("leaves"),
                F.collect_list(F.when(is_large, F.col("node"))).alias("nodes"),
                F.collect_set(F.when(is_large, F.col("anchor"))).alias("anchors"),
            )
            .join(frontier.select("doc_id", "signature", "sketch"), "doc_id")
        )


def _link_leaves(
    min_agreement: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare sketches pairwise within each leaf, and link each set only to the first in its connected component."""
    for chunk in iter_chunks(batches, "members", _COMPARE_BATCH_SIZE):
        leaf_sizes = chunk["members"].value_lengths().to_numpy()
        members = chunk["members"].flatten()
        doc_ids, doc_indices = np.unique(
            members.field("doc_id").to_numpy(), return_inverse=True
        )
        leaf_ids = group_indices(leaf_sizes)
        sketches = from_binary_array(members.field("sketch"), np.uint8)[0].reshape(
            len(members), -1
        )
        pairs = []
        for offset in range(1, leaf_sizes.max()):
            left = np.flatnonzero(leaf_ids[:-offset] == leaf_ids[offset:])
            left = left[
                np.count_nonzero(sketches[left] == sketches[left + offset], axis=1)
                >= min_agreement
            ]
            pairs.append(doc_indices[[left, left + offset]])
        root_ids = doc_ids[label_components(*np.hstack(pairs), len(doc_ids))]
        yield pa.record_batch({"a": doc_ids, "b": root_ids}).filter(doc_ids != root_ids)
