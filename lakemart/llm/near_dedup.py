"""Near-duplicate detection by Jaccard similarity of word shingle sets.

Identical sets are deduplicated first. ``chosen_path`` then groups the remaining sets into candidate clusters, and this
module verifies the links on the full sets, in tiles of bounded size. Most clusters fit in one tile. Larger clusters go
through three lossless steps, so cost scales with the number of unresolved members rather than quadratically with
cluster size: prune sets with too many unique shingles, connect most of the rest with two random tilings, and compare
only the sets still outside the largest component against all others.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from lakemart.llm.arrays import (
    combine_hashes,
    label_components,
    group_indices,
    run_lengths,
    run_starts,
)
from lakemart.llm.batches import map_chunks, to_list_array
from lakemart.llm.chosen_path import (
    ChosenPathForest,
    minhash_signature,
    signature_to_sketch,
)
from lakemart.llm.stages import Checkpoint
from lakemart.llm.tables import (
    select_comparable_texts,
    or_empty,
    deduplicate_documents,
    with_struct_fields,
    join_results,
)
from lakemart.llm.words import Words
from lakemart.operators.graphs import connected_components

# Approximate number of shingles per tile. Each set also adds a fixed overhead, which caps the number of sets per tile.
TILE_SHINGLES = 500_000
_SHINGLES_PER_SET = 1_000

MAX_TASK_LINKS = 1_000_000

_MATMUL_BATCH_SIZE = 4096
_LINK_SCHEMA = "cluster bigint, doc_id bigint, component bigint"
_SUMMARY_SCHEMA = (
    "n_shingles bigint, fingerprint binary, signature binary, sketch binary"
)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    recall: float = ChosenPathForest.recall,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the lowest id in the document's connected component) and a ``kept`` flag.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``similarity``. A shingle is
    ``shingle_words`` consecutive words, ASCII-lowercased; a shorter text forms a single shingle. There are no false
    positives, and each link is found with probability at least ``recall``.

    Null texts and texts without words are never linked. Rows with the same id are treated as one document. Rows with a
    null id are kept, and have no shingle set or component.
    """
    forest = ChosenPathForest(similarity, recall)
    docs = deduplicate_documents(docs)
    texts = select_comparable_texts(docs)
    summary = map_chunks(
        lambda chunk: _summarize_shingles(chunk, shingle_words),
        or_empty("text"),
        _SUMMARY_SCHEMA,
    )
    summaries = Checkpoint(with_struct_fields(texts, summary).drop("text"))
    originals = Checkpoint(_with_originals(summaries.rows)).rows
    summaries.discard()

    clusters = Checkpoint(
        forest.clusters(originals.filter("doc_id = original AND n_shingles > 0"))
    )
    candidates = clusters.attach_to(texts, "doc_id").filter(
        F.col("cluster").isNotNull()
    )
    shingles = map_chunks(
        lambda chunk: _shingle_lists(chunk, shingle_words),
        or_empty("text"),
        "array<bigint>",
    )
    sets = candidates.select(
        "cluster", "doc_id", shingles.alias("shingles")
    ).withColumn("size", F.size("shingles"))
    components = _TiledComparator(Fraction(str(similarity)), tile_shingles).components(
        Checkpoint(sets).rows
    )

    labelled = Checkpoint(
        components.select(F.col("doc_id").alias("original"), "component")
    ).attach_to(originals, "original")
    results = labelled.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "original").alias("component_id"),
    )
    return join_results(docs, results).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words(pc.ascii_lower(texts))
    remaining_words = words.counts[words.rows] - words.positions()
    word_hashes = shingles = words.hashes()
    for offset in range(1, shingle_words):
        shingles = combine_hashes(
            shingles, np.roll(word_hashes, -offset) * (remaining_words > offset)
        )
    sets = []
    for end, count in zip(np.cumsum(words.counts).tolist(), words.counts.tolist()):
        doc_shingles = np.sort(
            shingles[end - count : end][: max(count - shingle_words + 1, 1)]
        )
        sets.append(doc_shingles[run_starts(doc_shingles)])
    return sets


def _shingle_lists(texts: pa.Array, shingle_words: int) -> pa.ListArray:
    sets = shingle_sets(texts, shingle_words)
    return to_list_array(
        pa.array(np.concatenate(sets).view(np.int64)),
        np.array([len(shingles) for shingles in sets]),
    )


def _summarize_shingles(texts: pa.Array, shingle_words: int) -> pa.StructArray:
    sets = shingle_sets(texts, shingle_words)
    signatures = [minhash_signature(shingles) for shingles in sets]
    columns = {
        "n_shingles": [len(shingles) for shingles in sets],
        "fingerprint": [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
        ],
        "signature": [signature.tobytes() for signature in signatures],
        "sketch": [
            signature_to_sketch(signature).tobytes() for signature in signatures
        ],
    }
    return pa.record_batch(columns).to_struct_array()


def _with_originals(summaries: DataFrame) -> DataFrame:
    """Add ``original``, the lowest ``doc_id`` with an identical shingle set. Empty sets never match each other."""
    duplicate_groups = Checkpoint(
        summaries.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = duplicate_groups.attach_to(summaries, "fingerprint").drop(
        "fingerprint", "copies"
    )
    return joined.withColumn("original", F.coalesce("original", "doc_id"))


class _TiledComparator:
    """Exact Jaccard comparison of shingle sets, given as rows of ``cluster``, ``doc_id``, ``shingles`` and ``size``."""

    def __init__(self, similarity: Fraction, tile_shingles: int) -> None:
        self._similarity = similarity
        self._tile_shingles = tile_shingles

    def components(self, sets: DataFrame) -> DataFrame:
        """Return the ``component`` (lowest reachable id) of every set that has at least one link."""
        large_clusters = Checkpoint(
            sets.groupBy("cluster")
            .agg(self._tiles().alias("tiles"), F.min("size").alias("least"))
            .filter("tiles > 1")
        )
        sets = large_clusters.attach_to(sets, "cluster")
        single_tile_links = self._links(
            sets.filter(F.col("tiles").isNull()).groupBy("cluster")
        )
        if not large_clusters.size:
            return single_tile_links
        candidates = Checkpoint(
            self._linkable(sets.filter(F.col("tiles").isNotNull()))
        ).rows
        seed_links = _merge_components(self._links_by_chance(candidates))
        return single_tile_links.union(
            _merge_components(
                self._remaining_links(candidates, seed_links).union(seed_links)
            )
        )

    def _tiles(self, condition: Column | None = None) -> Column:
        """Return an aggregate for the number of tiles needed, counting only sets that match ``condition`` if given."""
        weight = F.col("size") + _SHINGLES_PER_SET
        return F.ceil(
            F.sum(weight if condition is None else weight * condition.cast("int"))
            / self._tile_shingles
        )

    def _linkable(self, sets: DataFrame) -> DataFrame:
        """Prune sets that cannot reach the threshold even if another set contains all their non-unique shingles."""
        unique_counts = (
            sets.select("cluster", "doc_id", F.explode("shingles").alias("shingle"))
            .groupBy("cluster", "shingle")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
            .filter("holders = 1")
            .groupBy("doc_id")
            .agg(F.count("*").alias("own"))
        )
        size = F.col("size")
        n_unique = F.coalesce("own", F.lit(0))
        can_match = _meets_jaccard_threshold(
            self._similarity,
            size - n_unique,
            F.greatest(size, F.col("least") + n_unique),
        )
        return (
            sets.join(unique_counts, "doc_id", "left")
            .filter(can_match)
            .select("cluster", "doc_id", "shingles", "size")
        )

    def _links_by_chance(self, sets: DataFrame) -> DataFrame:
        """Find links within the tiles of two independent random tilings. Each tiling connects the other's tiles."""
        tiled = (
            Checkpoint(sets.groupBy("cluster").agg(self._tiles().alias("tiles")))
            .attach_to(sets, "cluster")
            .withColumn("tiling", F.explode(F.lit([0, 1])))
            .withColumn("tile", F.pmod(F.xxhash64("tiling", "doc_id"), "tiles"))
        )
        return self._links(tiled.groupBy("cluster", "tiling", "tile"))

    def _remaining_links(self, sets: DataFrame, seed_links: DataFrame) -> DataFrame:
        """Find links for sets outside their cluster's largest component by pairing their tiles with all other tiles."""
        sets = sets.join(seed_links.drop("cluster"), "doc_id", "left")
        largest_components = (
            sets.groupBy("cluster", "component")
            .agg(F.count("component").alias("members"))
            .groupBy("cluster")
            .agg(F.max(F.struct("members", "component"))["component"].alias("largest"))
        )
        sets = Checkpoint(largest_components).attach_to(sets, "cluster")
        in_largest = F.coalesce(F.col("component") == F.col("largest"), F.lit(False))
        tile_counts = sets.groupBy("cluster").agg(
            self._tiles(~in_largest).alias("outer"),
            self._tiles(in_largest).alias("inner"),
        )

        n_outer = F.col("outer")
        n_inner = F.col("inner")
        doc_hash = F.xxhash64("doc_id")
        tile = F.when(in_largest, n_outer + F.pmod(doc_hash, n_inner)).otherwise(
            F.pmod(doc_hash, n_outer)
        )
        tile_pairs = (
            Checkpoint(tile_counts)
            .attach_to(sets, "cluster")
            .filter(n_outer > 0)
            .withColumn(
                "partner",
                F.explode(
                    F.sequence(
                        F.lit(0),
                        F.when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1,
                    )
                ),
            )
            .withColumns(
                {
                    "first": F.least(tile, "partner"),
                    "second": F.greatest(tile, "partner"),
                }
            )
        )
        return self._links(tile_pairs.groupBy("cluster", "first", "second"))

    def _links(self, tiles: GroupedData) -> DataFrame:
        """Link each set to the lowest id reachable from it within its tile."""
        similarity = self._similarity

        def find_tile_links(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("doc_id")
            doc_ids = tile["doc_id"].to_numpy()
            sizes = tile["size"].to_numpy().astype(np.int64)
            intersections = _intersection_sizes(
                pc.list_flatten(tile["shingles"]).to_numpy(), sizes
            )
            adjacency = np.triu(
                _meets_jaccard_threshold(
                    similarity, intersections, sizes[:, None] + sizes - intersections
                ),
                1,
            )
            return _to_star_links(tile, doc_ids, *np.nonzero(adjacency))

        return tiles.applyInArrow(find_tile_links, _LINK_SCHEMA)


def _merge_components(links: DataFrame) -> DataFrame:
    """Merge overlapping components found in different tiles.

    Only the distinct edges between components are traversed, as there are far fewer of them than members. Up to
    ``MAX_TASK_LINKS`` edges in total are resolved in one task per cluster; larger graphs take multiple passes.
    """
    memberships = Checkpoint(
        links.groupBy("cluster", "doc_id").agg(
            F.collect_set("component").alias("components")
        )
    ).rows
    memberships = memberships.withColumn("component", F.array_min("components"))
    other_components = F.explode(
        F.array_remove("components", F.col("component"))
    ).alias("doc_id")
    edges = Checkpoint(
        memberships.select("cluster", other_components, "component").distinct()
    )
    if edges.size <= MAX_TASK_LINKS:
        roots = (
            edges.rows.groupBy("cluster")
            .applyInArrow(_resolve_components, _LINK_SCHEMA)
            .drop("cluster")
        )
    else:
        roots = connected_components(edges.rows.drop("cluster").toDF("a", "b"))
    merged = Checkpoint(roots.toDF("component", "lowest")).attach_to(
        memberships, "component"
    )
    return merged.select(
        "cluster", "doc_id", F.coalesce("lowest", "component").alias("component")
    )


def _to_star_links(
    rows: pa.Table, doc_ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> pa.Table:
    """Convert edges (indices into sorted ``doc_ids``) to one ``_LINK_SCHEMA`` row per linked document, roots included."""
    roots = label_components(src, dst, len(doc_ids))
    linked = np.flatnonzero(np.bincount(roots)[roots] > 1)
    cluster = np.full(len(linked), rows["cluster"][0].as_py())
    return pa.table(
        {
            "cluster": cluster,
            "doc_id": doc_ids[linked],
            "component": doc_ids[roots[linked]],
        }
    )


def _resolve_components(links: pa.Table) -> pa.Table:
    doc_ids, endpoints = np.unique(
        [links["doc_id"].to_numpy(), links["component"].to_numpy()], return_inverse=True
    )
    return _to_star_links(links, doc_ids, *endpoints.reshape(2, -1))


def _meets_jaccard_threshold(
    similarity: Fraction, intersection: Column | np.ndarray, union: Column | np.ndarray
) -> Column | np.ndarray:
    return intersection * similarity.denominator >= union * similarity.numerator


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of different sets by multiplying incidence matrices of shared shingles."""
    order = np.argsort(shingles)
    doc_freqs = run_lengths(run_starts(shingles[order]), len(order))
    rows = group_indices(sizes)[order[np.repeat(doc_freqs > 1, doc_freqs)]]
    columns = group_indices(doc_freqs[doc_freqs > 1])
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    batch_starts = run_starts(columns // _MATMUL_BATCH_SIZE)
    for batch_rows, batch_columns in zip(
        np.split(rows, batch_starts)[1:],
        np.split(columns % _MATMUL_BATCH_SIZE, batch_starts)[1:],
    ):
        incidence = np.zeros((len(sizes), batch_columns[-1] + 1), np.float32)
        incidence[batch_rows, batch_columns] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
