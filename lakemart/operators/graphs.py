"""Iterative graph algorithms: root finding in a forest, and connected components.

In both, the number of iterations is logarithmic in the longest path. Each iteration is materialized to the shared
scratch directory, so query plans stay short and losing an executor costs at most the current iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.operators.cubes import union_by_name
from lakemart.operators.joins import join_dimension
from lakemart.sources.scratch import materialize_with_count, materialize_with_metrics


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of every ``node``. Both are null for nodes in or descending from a cycle.

    Nodes must be unique. A node is a root if its ``parent`` is null or not a known node.

    Uses pointer jumping: in each iteration, every unresolved node adopts its ancestor's pointer, doubling the distance
    covered. Tree depths are contiguous, so once an iteration resolves no node, the rest can never reach a root.
    """
    nodes, node_count = materialize_with_count(
        edges.select("node", F.col("parent").alias("ancestor"))
    )
    known_nodes = nodes.select(
        F.col("node").alias("ancestor"), F.lit(True).alias("_known")
    )
    is_root = F.col("_known").isNull()
    paths = join_dimension(nodes, known_nodes, ["ancestor"], "node", node_count).select(
        "node",
        F.when(is_root, F.col("node")).otherwise(F.col("ancestor")).alias("ancestor"),
        F.when(is_root, 0).otherwise(1).cast("bigint").alias("depth"),
        is_root.alias("settled"),
    )

    resolved = []
    while True:
        paths, counts = materialize_with_metrics(
            paths, settled=F.count_if("settled"), rows=F.count("*")
        )
        resolved.append(paths.filter("settled"))
        unresolved = paths.filter("NOT settled")
        if counts["settled"] in (0, counts["rows"]):
            break
        pointers = union_by_name([*resolved, unresolved]).toDF(
            "ancestor", "_ancestor", "_depth", "_settled"
        )
        paths = join_dimension(
            unresolved, pointers, ["ancestor"], "node", node_count
        ).select(
            "node",
            F.col("_ancestor").alias("ancestor"),
            (F.col("depth") + F.col("_depth")).alias("depth"),
            F.col("_settled").alias("settled"),
        )
    return union_by_name(
        [
            union_by_name(resolved).select(
                "node", F.col("ancestor").alias("root"), "depth"
            ),
            unresolved.select("node"),
        ]
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node ID in its connected component, as ``group_id``.

    Edges connect the numeric node IDs ``a`` and ``b``. The minimum node of a component has no output row.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Neither step adds edges, and each only moves endpoints to lower IDs. The graph has therefore
    converged to stars around the minimum nodes when an iteration changes neither the edge count nor the endpoint sum.
    """
    edges = input_edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    endpoint_sum = F.sum(F.col("high").cast("decimal(20,0)") + F.col("low"))
    edges, previous_metrics = materialize_with_metrics(
        edges.distinct(), edges=F.count("*"), ends=endpoint_sum
    )
    while True:
        rewired = _small_star(
            _large_star(edges, previous_metrics["edges"]),
            previous_metrics["edges"],
            counted_in=edges,
        )
        edges, metrics = materialize_with_metrics(
            rewired, edges=F.count("*"), ends=endpoint_sum
        )
        if metrics == previous_metrics:
            return edges.select(
                F.col("high").alias("node"), F.col("low").alias("group_id")
            )
        previous_metrics = metrics


def _lowest_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return (
        edges.groupBy(F.col("high").alias("_node"))
        .agg(F.min("low").alias("lowest"))
        .toDF(join_key, "lowest")
    )


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Reconnect each node's higher neighbours to the minimum of the node and its neighbours."""
    joined = join_dimension(
        edges, _lowest_neighbours(edges, "low"), ["low"], "high", edge_count
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame, edge_count: int, counted_in: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its lowest neighbour."""
    joined = join_dimension(
        edges,
        _lowest_neighbours(edges, "high"),
        ["high"],
        "low",
        edge_count,
        counted_in,
    )
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()
