"""Graph reachability on edge lists. Each iteration is saved to shared storage to truncate lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallystar.operators.frames import (
    materialize,
    materialize_with_count,
    prepare_skew_join,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the minimum node in its component.

    Roots and isolated nodes are omitted. Uses the large-star/small-star algorithm of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014). Long chains converge in few
    iterations, and a high-degree node's neighbours are only aggregated and joined, never collected.
    """
    star_edges = materialize(_orient_edges(edges.toDF("a", "b")).distinct())
    while True:
        star_edges, unconverged_count = materialize_with_count(
            _large_star(star_edges), "unsettled"
        )
        if not unconverged_count:
            return star_edges.select("node", "root")
        star_edges = materialize(_small_star(star_edges))


def _orient_edges(pairs: DataFrame) -> DataFrame:
    return pairs.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_skew_join(edges.groupBy("node").agg(expr("min(root) AS lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with its minimum neighbour; flag unconverged edges."""
    min_neighbours = _find_min_neighbours(edges)
    rewired_edges = (
        edges.join(min_neighbours.toDF("root", "lower"), "root", "left")
        .groupBy("node", expr("coalesce(lower, root) AS root"))
        .agg(expr("count(lower) > 0 AS moved"))
    )
    return rewired_edges.join(min_neighbours, "node").selectExpr(
        "node", "root", "moved OR root != lowest AS unsettled"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    pairs = edges.join(_find_min_neighbours(edges), "node").selectExpr(
        "IF(root = lowest, node, root) AS a", "lowest AS b"
    )
    return _orient_edges(pairs).distinct()


def find_ancestors(parents: DataFrame) -> DataFrame:
    """Pair each `node` with itself and every `ancestor`, given (node, nullable parent) rows.

    Traversal stops at a parent that is not listed as a node, and cycles are traversed once.
    Pointer doubling resolves a chain of length n in log n iterations.
    """
    pointers = parents.toDF("node", "target")
    paths, path_count = materialize_with_count(
        pointers.selectExpr("node", "node AS ancestor")
    )
    while True:
        extended_paths = pointers.join(paths.toDF("target", "ancestor"), "target").drop(
            "target"
        )
        paths, new_count = materialize_with_count(
            paths.unionByName(extended_paths).distinct()
        )
        if new_count == path_count:
            return paths
        two_hop = pointers.join(pointers.toDF("target", "beyond"), "target")
        pointers = materialize(two_hop.selectExpr("node", "beyond AS target"))
        path_count = new_count
