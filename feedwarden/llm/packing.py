"""Pack pieces into training sequences using best-fit decreasing vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost (the sum of squared lengths).
A piece's demand on each depends only on its length, so packing is planned from the length
histogram, with equally filled sequences run-length encoded. The plan size is bounded by the
capacities regardless of corpus size, and the result matches a single best-fit pass over all pieces.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from feedwarden.llm.corpus import wrap_rows, materialize_with_row_ids, unwrap_rows
from feedwarden.llm.words import sizes_to_offsets
from feedwarden.operators.frames import project, aggregate_by
from feedwarden.operators.ordering import with_rank


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits and the rule for choosing the best-fitting sequence.

    ``attention`` defaults to the cost of one full-length piece. Residuals are normalised by the
    capacities and weighted by ``weights``. The ``norm`` rule minimises the residual norm after the
    piece is added, and ``dot`` minimises the dot product of that residual with the piece's demand.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self):
        if (
            self.rule not in ("norm", "dot")
            or self.limits.min() < 1
            or min(self.weights) < 0
        ):
            raise ValueError(f"Not a usable capacity: {self}")

    @property
    def limits(self) -> np.ndarray:
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, self.documents, attention], np.int64)

    def slack(self, residuals: np.ndarray, demand: np.ndarray) -> np.ndarray:
        """Score how well ``demand`` fits each residual capacity; lower is a tighter fit."""
        remaining = (residuals - demand) / self.limits
        multiplier = remaining if self.rule == "norm" else demand / self.limits
        return (remaining * multiplier * self.weights).sum(axis=-1)


class Placement(NamedTuple):
    """One step of a packing plan, covering ``sequences`` consecutive sequences from id ``first``.

    Every sequence receives ``each`` pieces of ``length`` tokens, starting at token ``offset``.
    """

    length: int
    first: int
    sequences: int
    each: int
    offset: int


def plan_packing(
    histogram: Mapping[int, int], capacity: SequenceCapacity
) -> list[Placement]:
    """Build a packing plan from a histogram of piece lengths, placing the longest first."""
    runs = _SequenceRuns(capacity, len(histogram))
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            plan.append(runs.place(length, count))
            count -= plan[-1].sequences * plan[-1].each
    return plan


class _SequenceRuns:
    """Runs of consecutive sequences with equal residuals. Each length adds at most two runs."""

    def __init__(self, capacity: SequenceCapacity, num_lengths: int):
        self.capacity = capacity
        self.residual = np.zeros((2 * num_lengths, 3), np.int64)
        self.first = np.zeros(2 * num_lengths, np.int64)
        self.size = np.zeros(2 * num_lengths, np.int64)
        self.used = 0

    def place(self, length: int, count: int) -> Placement:
        """Place up to ``count`` pieces in the best-fitting run, or in new sequences if none fits.

        Adding a piece only makes a sequence a tighter fit, so each is filled before the next.
        """
        demand = np.array([length, 1, length**2])
        run = self._best_run(demand)
        if run is None:
            residual = self.capacity.limits
            first_id = self.size.sum()
            available = count
        else:
            residual = self.residual[run].copy()
            first_id = self.first[run]
            available = self.size[run]
        pieces_per_sequence = min(
            count, (residual[demand > 0] // demand[demand > 0]).min()
        )
        if pieces_per_sequence == 0:
            raise ValueError(f"A piece of {length} tokens exceeds {self.capacity}.")
        num_sequences = min(available, count // pieces_per_sequence)
        if run is not None and num_sequences == available:
            self.residual[run] -= pieces_per_sequence * demand
        else:
            if run is not None:
                self.first[run] += num_sequences
                self.size[run] -= num_sequences
            self.residual[self.used] = residual - pieces_per_sequence * demand
            self.first[self.used], self.size[self.used] = first_id, num_sequences
            self.used += 1
        offset = self.capacity.tokens - residual[0]
        return Placement(
            *map(int, (length, first_id, num_sequences, pieces_per_sequence, offset))
        )

    def _best_run(self, demand: np.ndarray) -> int | None:
        feasible_runs = np.flatnonzero(
            (self.residual[: self.used] >= demand).all(axis=1)
        )
        if not len(feasible_runs):
            return None
        slack = self.capacity.slack(self.residual[feasible_runs], demand)
        best_runs = feasible_runs[slack == slack.min()]
        return best_runs[self.first[best_runs].argmin()]


def pack_pieces(
    pieces: DataFrame, capacity: SequenceCapacity = SequenceCapacity()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have ``doc_id``, ``piece`` and ``length``.

    Both are zero-based, leave no gaps and replace existing columns of the same name. Placement is
    looked up from a piece's rank by length, which is computed in slices so that no length becomes
    a hot key. Ties are broken by a hash of id and piece, and duplicate rows are placed separately.
    A null length counts as 0, and a length that fits no sequence raises ``ValueError``. Empty input
    returns an empty result.
    """
    # Map all out-of-range lengths to one sentinel value to bound the histogram size.
    is_valid_length = f"coalesce(length, 0) BETWEEN 0 AND {capacity.tokens}"
    tokens_expr = f"IF({is_valid_length}, coalesce(length, 0), {capacity.tokens + 1})"
    wrapped = materialize_with_row_ids(
        wrap_rows(pieces, tokens=tokens_expr, draw="xxhash64(doc_id, piece)")
    )
    plan = plan_packing(dict(wrapped.groupBy("tokens").count().collect()), capacity)
    ranked = with_rank(wrapped.drop("row"), [], ["-tokens", "draw", "row_id"], "rank")
    placements = ranked.select(
        "row_id", _make_placement_lookup(plan)("rank").alias("place")
    )
    packed = wrapped.join(placements.select("row_id", "place.*"), "row_id")
    return unwrap_rows(packed, "sequence_id", "offset")


def _make_placement_lookup(plan: list[Placement]):
    """Build a UDF that maps a piece's rank to its sequence id and offset.

    Assignment is round-robin, so adjacent pieces, such as duplicates, go to different sequences.
    """
    lengths, first_ids, num_sequences, pieces_per_sequence, offsets = (
        np.array(plan, np.int64).reshape(-1, 5).T
    )
    start_ranks = sizes_to_offsets(num_sequences * pieces_per_sequence) + 1

    def lookup_placement(ranks: pa.Array) -> pa.Array:
        step = np.searchsorted(start_ranks, ranks.to_numpy(), side="right") - 1
        piece_idx, sequence_idx = np.divmod(
            ranks.to_numpy() - start_ranks[step], num_sequences[step]
        )
        columns = [
            first_ids[step] + sequence_idx,
            offsets[step] + piece_idx * lengths[step],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return arrow_udf(lookup_placement, "sequence_id BIGINT, offset BIGINT")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces with ``ids`` into per-sequence ``ids``, ``doc_ids`` and ``offsets``."""
    parts_expr = (
        "sort_array(collect_list(struct(offset, doc_id, coalesce(ids, X'') AS ids)))"
    )
    return project(
        aggregate_by(packed, ["sequence_id"], parts=parts_expr),
        "sequence_id",
        ids="aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids))",
        doc_ids="parts.doc_id",
        offsets="parts.offset",
    )
