"""Shard documents by balanced label propagation (Ugander and Backstrom, 2013), entirely in SQL.

Documents are first assigned round-robin in hash order. In each pass, a linked document proposes a
move to the shard that holds most of its neighbours, subject to that shard's quota. Unlinked
documents do not affect the edge cut, so they are assigned last and fill every shard to its quota.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from feedwarden.llm.corpus import wrap_rows, materialize_with_row_ids, unwrap_rows
from feedwarden.operators.frames import (
    project,
    union_by_name,
    aggregate_by,
    with_columns,
)
from feedwarden.operators.ordering import with_rank
from feedwarden.operators.skew import skew_aware_join
from feedwarden.scratch import materialize

TEXT_HASH_EXPR = "unhex(sha2(coalesce(text, ''), 256))"

# Bounded because move allocation collects one count per pair of shards.
MAX_SHARDS = 1024

# Number of times per pass that capacity freed by outgoing moves is reallocated.
_MOVE_ALLOCATION_PASSES = 4

Flows = Mapping[tuple[int, int], int]


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    group: str = TEXT_HASH_EXPR,
    links: DataFrame | None = None,
    max_passes: int = 8,
) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns, both numbered consecutively from 0.

    Shard row counts differ by at most one. Rows with the same non-null value of the SQL expression
    ``group`` are linked as a star graph, and ``links`` may add edges between ids ``a`` and ``b``.
    A group larger than a shard fills one and overflows into the others.

    By default, null and empty texts form one group, and texts are compared in full at any length.
    Ties are broken by a hash of the id. Null ids and duplicate rows each get a slot, and links to
    unknown ids are ignored. Empty input produces empty output.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"The number of shards must be between 1 and {MAX_SHARDS}.")
    wrapped = materialize_with_row_ids(wrap_rows(docs, doc_id="doc_id", family=group))
    sort_keys = ["xxhash64(doc_id)", "doc_id", "family", "row_id"]
    nodes = materialize(with_rank(wrapped.drop("row"), [], sort_keys, "node"))
    num_nodes = nodes.count()
    quotas = [
        (num_nodes + num_shards - 1 - shard) // num_shards
        for shard in range(num_shards)
    ]
    linked, free_capacity = _propagate_labels(
        _build_bidirectional_edges(nodes, links), quotas, max_passes
    )
    slots = _assign_slots(
        nodes.select("row_id", "node").join(linked, "node", "left"),
        quotas,
        free_capacity,
    )
    return unwrap_rows(
        wrapped.select("row", "row_id").join(slots, "row_id"), "shard", "slot"
    )


def write_shards(
    sharded_docs: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write a new Parquet table partitioned by shard, with each file sorted by slot."""
    repartitioned = sharded_docs.repartition(
        "shard", floor(col("slot") / rows_per_file)
    )
    writer = repartitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    )
    writer.option("maxRecordsPerFile", rows_per_file).parquet(path)


def _build_bidirectional_edges(nodes: DataFrame, links: DataFrame | None) -> DataFrame:
    """Return every edge in both directions, as ``node`` and ``neighbour``."""
    members = nodes.filter("family IS NOT NULL").select("family", "node")
    hubs = aggregate_by(members, ["family"], neighbour="min(node)", members="count(*)")
    hubs = materialize(hubs.filter("members > 1").drop("members"))
    edges = skew_aware_join(members, hubs, ["family"], spread_by="node").drop("family")
    if links is not None:
        node_lookup = materialize(aggregate_by(nodes, ["doc_id"], first="min(node)"))
        link_edges = links.select("a", "b")
        link_edges = skew_aware_join(
            link_edges,
            project(node_lookup, a="doc_id", node="first"),
            ["a"],
            spread_by="b",
        )
        link_edges = skew_aware_join(
            link_edges,
            project(node_lookup, b="doc_id", neighbour="first"),
            ["b"],
            spread_by="a",
        )
        edges = union_by_name([edges, link_edges.select("node", "neighbour")])
    bidirectional_expr = (
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    return materialize(edges.filter("node != neighbour").selectExpr(bidirectional_expr))


def _propagate_labels(
    edges: DataFrame, quotas: Sequence[int], max_passes: int
) -> tuple[DataFrame, list[int]]:
    """Return the ``shard`` of every linked ``node`` and the remaining capacity of each shard."""
    assignments = materialize(
        project(edges, "node", shard=f"int((node - 1) % {len(quotas)})").distinct()
    )
    shard_sizes = Counter(dict(assignments.groupBy("shard").count().collect()))
    free_capacity = [quota - shard_sizes[shard] for shard, quota in enumerate(quotas)]
    for pass_index in range(max_passes):
        moves = materialize(
            _filter_moves_by_gain(
                edges, materialize(_propose_moves(edges, assignments)), pass_index
            )
        )
        counts = moves.groupBy("shard", "target").count().collect()
        requested = {(source, target): count for source, target, count in counts}
        granted, free_capacity = allocate_moves(requested, free_capacity)
        if not any(granted.values()):
            break
        if granted != requested:
            moves = _select_best_moves(moves, granted, len(quotas))
        with_targets = assignments.join(moves.select("node", "target"), "node", "left")
        assignments = materialize(
            project(with_targets, "node", shard="coalesce(target, shard)")
        )
    return assignments, free_capacity


def _propose_moves(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each node's current ``shard`` and the ``target`` shard with the most neighbours.

    Ties favour the current shard.
    """
    neighbour_shards = skew_aware_join(
        edges,
        project(assignments, "shard", neighbour="node"),
        ["neighbour"],
        spread_by="node",
    )
    votes = union_by_name(
        [
            project(neighbour_shards, "node", "shard", vote="2"),
            project(assignments, "*", vote="1"),
        ]
    )
    vote_totals = aggregate_by(
        votes, ["node", "shard AS option"], votes="sum(vote)", is_own="min(vote) = 1"
    )
    return aggregate_by(
        vote_totals,
        ["node"],
        shard="max(option) FILTER (WHERE is_own)",
        target="max_by(option, shiftleft(votes, 20) + pmod(option * 40503 + node, 1048576))",
    )


def _filter_moves_by_gain(
    edges: DataFrame, proposals: DataFrame, pass_index: int
) -> DataFrame:
    """Keep proposed moves with a positive ``gain``, assuming higher-priority neighbours move first.

    Without this check, two linked nodes would swap shards indefinitely. Priorities are rehashed in
    each pass, so a neighbour held back by a quota cannot block a node permanently.
    """
    moving_edges = skew_aware_join(
        edges, proposals.filter("target != shard"), ["node"], spread_by="neighbour"
    )
    neighbour_moves = project(
        proposals, neighbour="node", stays_in="shard", goes_to="target"
    )
    joined = skew_aware_join(
        moving_edges, neighbour_moves, ["neighbour"], spread_by="node"
    )
    neighbour_shard = f"IF(xxhash64(neighbour, {pass_index}) < xxhash64(node, {pass_index}), goes_to, stays_in)"
    gain = f"count_if({neighbour_shard} = target) - count_if({neighbour_shard} = shard)"
    return aggregate_by(joined, ["node", "shard", "target"], gain=gain).filter(
        "gain > 0"
    )


def allocate_moves(
    requested: Flows, free_capacity: Sequence[int]
) -> tuple[Flows, list[int]]:
    """Return the number of moves granted per shard pair and each shard's remaining capacity.

    Moves in opposite directions are paired as swaps, which need no free capacity. The rest are
    granted smallest flow first, so that one large group does not starve the small ones.
    """
    free_capacity = list(free_capacity)
    granted = {
        flow: min(count, requested.get(flow[::-1], 0))
        for flow, count in requested.items()
    }
    for source, target in (
        sorted(requested, key=lambda flow: (requested[flow], flow))
        * _MOVE_ALLOCATION_PASSES
    ):
        additional = min(
            requested[source, target] - granted[source, target], free_capacity[target]
        )
        granted[source, target] += additional
        free_capacity[target] -= additional
        free_capacity[source] += additional
    return granted, free_capacity


def _select_best_moves(moves: DataFrame, granted: Flows, num_shards: int) -> DataFrame:
    """Select the granted number of moves for each shard pair, highest gain first."""
    limits = [
        [granted.get((a, b), 0) for b in range(num_shards)] for a in range(num_shards)
    ]
    limit_expr = f"from_json('{limits}', 'ARRAY<ARRAY<BIGINT>>')[shard][target]"
    candidates = with_columns(moves, allowed=limit_expr).filter("allowed > 0")
    ranked = with_rank(candidates, ["shard", "target"], ["-gain", "node"], "rank")
    return ranked.filter("rank <= allowed")


def _assign_slots(
    nodes: DataFrame, quotas: Sequence[int], free_capacity: Sequence[int]
) -> DataFrame:
    """Number the nodes within each shard, and fill the remaining slots with unassigned nodes."""
    cumulative_capacity = (
        f"from_json('{list(accumulate(free_capacity))}', 'ARRAY<BIGINT>')"
    )
    sizes = f"from_json('{list(quotas)}', 'ARRAY<BIGINT>')"
    ranked = with_rank(nodes, ["shard"], ["node"], "rank")
    ranked = with_columns(
        ranked,
        is_linked="shard IS NOT NULL",
        shard=f"coalesce(shard, size(filter({cumulative_capacity}, last -> last < rank)))",
    )
    slot = f"IF(is_linked, rank, {sizes}[shard] - ({cumulative_capacity}[shard] - rank)) - 1"
    return project(ranked, "row_id", "shard", slot=slot)
