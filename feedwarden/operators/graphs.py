"""Graph algorithms built on iterative joins. Each pass is materialized to truncate lineage."""

from pyspark.sql import DataFrame

from feedwarden.operators.frames import project, union_by_name, aggregate_by
from feedwarden.operators.skew import fits_broadcast, skew_aware_join
from feedwarden.scratch import materialize

HOPS_PER_PASS = 4

# Compact the materialized passes above this count to keep query plans small in deep searches.
_MAX_MATERIALIZED_PASSES = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``a``, ``b``, map each ``node`` to its ``component``, the smallest connected node.

    The component roots themselves are omitted. Large-star and small-star steps alternate until only
    stars remain (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014): the edge
    count never grows, and even long chains converge in a few passes.
    """
    parent_edges = project(
        edges.filter("a != b"), node="greatest(a, b)", parent="least(a, b)"
    )
    parent_edges = materialize(parent_edges.distinct())
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(_small_star(materialize(_large_star(parent_edges))))
    return project(parent_edges, "node", component="parent")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node to its parent's smallest parent, if there is one."""
    min_parents = aggregate_by(edges, ["node AS parent"], least="min(parent)")
    joined = skew_aware_join(edges, min_parents, ["parent"], "left", spread_by="node")
    return project(joined, "node", parent="coalesce(least, parent)").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    min_parents = aggregate_by(edges, ["node"], least="min(parent)")
    joined = skew_aware_join(edges, min_parents, ["node"], spread_by="parent")
    return project(
        joined, node="IF(parent = least, node, parent)", parent="least"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (end, is_child)"
    )
    degrees = aggregate_by(
        endpoints, ["end"], links="count(*)", is_child="bool_or(is_child)"
    )
    return degrees.filter("is_child AND links > 1").isEmpty()


def compute_shortest_path_lengths(
    start_nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Run a breadth-first search from every ``start`` at once, along ``source`` to ``target`` edges.

    Returns one row per ``start`` and ``node`` reachable in at least one hop, with the minimum
    ``hops``. If the edges can be broadcast, a hop is cheaper than materializing its result and
    anti-joining it with the visited nodes, so each pass advances several hops.
    """
    adjacency = materialize(project(edges, node="source", target="target").distinct())
    hops_per_pass = HOPS_PER_PASS if fits_broadcast(adjacency) else 1
    frontier = project(start_nodes, "start", node="start", hops="0")
    visited: list[DataFrame] = []
    depth = 0
    while not visited or not frontier.isEmpty():
        reached = frontier
        for _ in range(hops_per_pass):
            reached = _expand_frontier(reached, adjacency, depth)
            depth += 1
        if visited:
            reached = reached.join(
                union_by_name(visited), ["start", "node"], "left_anti"
            )
        visited.append(materialize(reached))
        frontier = visited[-1].filter(f"hops = {depth}")
        if len(visited) > _MAX_MATERIALIZED_PASSES:
            visited = [materialize(union_by_name(visited))]
    return union_by_name(visited)


def _expand_frontier(reached: DataFrame, adjacency: DataFrame, depth: int) -> DataFrame:
    """Add the nodes one hop from those at ``depth``, and drop the start rows at depth 0."""
    probes = project(
        reached, "start", "hops", here="node", node=f"IF(hops = {depth}, node, NULL)"
    )
    expanded = skew_aware_join(
        probes, adjacency, ["node"], "left", spread_by="start, here"
    ).selectExpr("start", "stack(2, here, hops, target, hops + 1) AS (node, hops)")
    return aggregate_by(
        expanded.filter("node IS NOT NULL AND hops > 0"),
        ["start", "node"],
        hops="min(hops)",
    )
