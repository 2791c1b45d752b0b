"""Near-duplicate detection by banded min-max hashing.

Documents with identical shingle sets are first collapsed into one node. Nodes are then grouped into
LSH buckets and compared only with the bucket's smallest node, so the cost is linear in bucket size.
That leaves some buckets with members in different components. Among those members, a positional
prefix filter (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection") generates
every candidate pair that could still merge two components. If there are many, a sample is verified
first, since one edge into a component eliminates a node's other candidates there. Bucket sizes are
not capped, the last pass checks all remaining pairs, and each edge is verified on the full sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedwarden.llm.corpus import (
    DOCUMENT_KEY,
    join_by_key,
    materialize_with_row_ids,
    filter_by_verdicts,
    select_texts,
)
from feedwarden.llm.minmax import (
    LshBanding,
    intersection_size,
    parity_sketch,
    compute_shingle_sets,
)
from feedwarden.llm.tasks import map_blocks, make_text_udf
from feedwarden.llm.words import sizes_to_offsets
from feedwarden.operators.frames import project, aggregate_by, with_columns
from feedwarden.operators.graphs import connected_components
from feedwarden.operators.skew import skew_aware_join
from feedwarden.scratch import materialize

# Fraction of rows sampled to detect hot join keys. Affects load balancing only, never results.
_SKEW_SAMPLE_FRACTION = 0.05

# Candidate pair budget per unresolved node in the first pass. It doubles with each later pass.
_PAIRS_PER_NODE = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``shingle_words``) and minimum Jaccard ``similarity`` for near-duplicates.

    ``miss_chance`` is the LSH false-negative probability for a pair exactly at the threshold. It is
    lower for more similar pairs.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    miss_chance: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not (
            0 < self.similarity <= 1 and 0 < self.miss_chance < 1
        ):
            raise ValueError(f"Not a usable likeness: {self}")

    @property
    def ratio(self) -> tuple[int, int]:
        """The similarity as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.similarity).limit_denominator(10**6).as_integer_ratio()


def find_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the component's
    smallest id), ``kept``, and the document's ``key``.

    Null texts and texts without words match nothing, and long texts are not truncated. Duplicate
    rows with words match each other. Exactly one row per component is kept, preferring non-null
    ids. Other columns are ignored, and empty input returns an empty result.
    """
    texts = project(select_texts(docs), "text", key=DOCUMENT_KEY)
    signatures = materialize_with_row_ids(_compute_signatures(texts, likeness))
    sort_key = "struct(key.doc_id IS NULL AS nameless, key, row_id)"
    nodes = aggregate_by(
        signatures.filter("n_shingles > 0"),
        ["digest"],
        first=f"min({sort_key})",
        copies="count(*)",
        buckets="any_value(buckets)",
    )
    nodes = materialize(project(nodes, "*", node="first.row_id"))
    representatives = _select_representatives(
        nodes.drop("buckets"), _find_components(nodes, texts, signatures, likeness)
    )
    return project(
        skew_aware_join(
            signatures, representatives, ["digest"], "left", spread_by="row_id"
        ),
        "key.doc_id",
        "n_shingles",
        "coalesce(keeper.key, key).doc_id AS component_id",
        "coalesce(keeper.row_id, row_id) = row_id AS kept",
        "key",
    )


def drop_near_copies(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per component from :func:`find_near_duplicates`, with all columns unchanged.

    Identical rows are deduplicated even if they have no words.
    """
    return filter_by_verdicts(docs, find_near_duplicates(docs, likeness))


def _compute_signatures(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    banding = LshBanding.finding(likeness.similarity, likeness.miss_chance)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            shingle_sets = compute_shingle_sets(batch["text"], likeness.shingle_words)
            yield {
                "key": batch["key"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "buckets": _to_list_array(banding.buckets(shingle_sets)),
            }

    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, n_shingles BIGINT, digest BINARY, buckets ARRAY<BIGINT>"
    return map_blocks(texts, hash_batches, schema)


def _to_list_array(rows) -> pa.Array:
    offsets = sizes_to_offsets([len(row) for row in rows]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).view(np.int64))


def _find_components(
    nodes: DataFrame,
    texts: DataFrame,
    signatures: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Map each matched ``node`` to its ``component`` root (the smallest node), omitting roots."""
    members = _explode_buckets(nodes)
    pairs = materialize(project(members, a="node", b="pivot").distinct())
    candidate_nodes = pairs.selectExpr("explode(array(a, b)) AS node").distinct()
    candidate_keys = materialize(
        project(nodes.join(candidate_nodes, "node"), "node", "first.key")
    )
    candidate_texts = join_by_key(texts, candidate_keys, "inner", key_sample=signatures)
    candidate_texts = materialize(candidate_texts.drop("key").dropDuplicates(["node"]))
    components = connected_components(_confirmed(pairs, candidate_texts, likeness))

    unresolved = candidate_texts.join(
        _find_unresolved_nodes(members, components), "node"
    )
    unresolved = materialize(_with_shingles(unresolved, likeness))
    entries = materialize(_build_prefix_index(unresolved, likeness))
    pair_budget = _PAIRS_PER_NODE * max(unresolved.count(), 1)
    for iteration in count():
        pairs, is_exhaustive = _generate_candidate_pairs(
            _with_component_rank(entries, components), pair_budget << iteration
        )
        new_edges = _confirmed(
            _prefilter_pairs(pairs, unresolved, likeness), unresolved, likeness
        )
        known_edges = project(components, a="node", b="component")
        components = connected_components(new_edges.unionByName(known_edges))
        if is_exhaustive:
            return components


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    """Pair each ``bucket``'s smallest node, its ``pivot``, with every other ``node`` in it."""

    def explode_nodes(df: DataFrame) -> DataFrame:
        return project(df, "node", bucket="explode(buckets)")

    buckets = aggregate_by(
        explode_nodes(nodes), ["bucket"], pivot="min(node)", members="count(*)"
    )
    shared_buckets = materialize(buckets.filter("members > 1").drop("members"))
    sample = nodes.sample(_SKEW_SAMPLE_FRACTION, seed=0)
    members = skew_aware_join(
        explode_nodes(nodes),
        shared_buckets,
        ["bucket"],
        spread_by="node",
        key_sample=lambda: explode_nodes(sample),
    )
    return materialize(members.filter("node != pivot"))


def _join_pair_values(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Add ``column`` from node ``a``, and from node ``b`` (a possible hot key) as ``other``."""
    left = pairs.join(project(nodes, column, a="node"), "a")
    right = project(nodes, b="node", other=column)
    return skew_aware_join(left, right, ["b"], spread_by="a", key_sample=lambda: pairs)


def _prefilter_pairs(
    pairs: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Drop pairs whose parity sketches rule out a match, to avoid shuffling most texts."""
    num, denom = likeness.ratio
    sketch_pairs = with_columns(
        _join_pair_values(
            pairs, project(nodes, "node", own="struct(size, sketch)"), "own"
        ),
        words="concat(own.sketch, other.sketch)",
        width="least(size(own.sketch), size(other.sketch))",
    )
    xor_fold = "aggregate(sequence(i, size(words) - 1, width), 0L, (word, j) -> word ^ words[j])"
    hamming_distance = f"aggregate(sequence(0, width - 1), 0L, (bits, i) -> bits + bit_count({xor_fold}))"
    is_candidate = (
        f"{hamming_distance} * {denom + num} <= (own.size + other.size) * {denom - num}"
    )
    return materialize(sketch_pairs.filter(is_candidate).select("a", "b"))


def _confirmed(
    pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the node pairs (``a``, ``b``) whose exact Jaccard similarity meets the threshold."""
    num, denom = likeness.ratio

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        overlap = intersection_size(left, right)
        return denom * overlap >= num * (len(left) + len(right) - overlap)

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            shingle_sets = (
                compute_shingle_sets(batch[column], likeness.shingle_words)
                for column in ("text", "other")
            )
            is_match = pa.array(map(is_similar, *shingle_sets), pa.bool_())
            yield {column: batch[column].filter(is_match) for column in ("a", "b")}

    return map_blocks(
        _join_pair_values(pairs, texts, "text"), verify_pairs, "a BIGINT, b BIGINT"
    )


def _with_component(df: DataFrame, components: DataFrame, spread_by: str) -> DataFrame:
    labelled = skew_aware_join(df, components, ["node"], "left", spread_by=spread_by)
    return with_columns(labelled, component="coalesce(component, node)")


def _find_unresolved_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket with a node from a different ``component``."""
    labelled = _with_component(members, components, spread_by="bucket")
    buckets = aggregate_by(
        labelled, ["bucket"], mixed="min(component) != max(component)"
    )
    mixed_buckets = materialize(buckets.filter("mixed").drop("mixed"))
    nodes = skew_aware_join(labelled, mixed_buckets, ["bucket"], spread_by="node")
    return nodes.select("node", "component").distinct()


def _with_component_rank(entries: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``standing``, a unique sort key per component that orders by index entry count."""
    labelled = _with_component(entries, components, spread_by="shingle")
    entry_counts = materialize(
        aggregate_by(labelled, ["component"], entries="count(*)")
    )
    joined = skew_aware_join(labelled, entry_counts, ["component"], spread_by="node")
    return materialize(
        project(joined, *entries.columns, standing="struct(entries, component)")
    )


def _with_shingles(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def compute_shingle_columns(texts: pa.Array) -> dict:
        shingle_sets = compute_shingle_sets(texts, likeness.shingle_words)
        sketches = _to_list_array([*map(parity_sketch, shingle_sets)])
        return {
            "shingles": _to_list_array(shingle_sets),
            "size": [*map(len, shingle_sets)],
            "sketch": sketches,
        }

    shingle_udf = make_text_udf(
        compute_shingle_columns,
        "shingles ARRAY<BIGINT>, size BIGINT, sketch ARRAY<BIGINT>",
    )
    return nodes.withColumn("set", shingle_udf(col("text"))).select(
        *nodes.columns, "set.*"
    )


def _generate_candidate_pairs(
    entries: DataFrame, pair_budget: int
) -> tuple[DataFrame, bool]:
    """Return cross-component pairs that share a prefix shingle and meet both size bounds.

    Nodes are blocked by shingle, size and reach. A node probes only blocks containing a
    higher-ranked component, so nodes in the same component are never paired. If the pair count
    exceeds ``pair_budget``, blocks are split into hash buckets and each probe reads just one. Also
    returns whether the pairs are exhaustive.
    """
    block_keys = ["shingle", "other_size", "other_reach"]
    targets = project(
        entries,
        "shingle",
        other_size="size",
        other_reach="reach",
        b="node",
        above="standing",
    )
    blocks = materialize(
        aggregate_by(targets, block_keys, highest="max(above)", members="count(*)")
    )
    probes = skew_aware_join(entries, blocks, ["shingle"], spread_by="node")
    probes = materialize(
        probes.filter(
            "highest > standing AND other_size <= reach AND size <= other_reach"
        )
    )
    [num_buckets] = probes.selectExpr(
        f"coalesce(ceil(sum(double(members)) / {pair_budget}), 1)"
    ).first()
    probes = with_columns(
        probes, lane=f"pmod(xxhash64(node, {pair_budget}L), {num_buckets})"
    )
    targets = with_columns(
        targets, lane=f"pmod(xxhash64(b, {pair_budget}L), {num_buckets})"
    )
    pairs = skew_aware_join(
        probes, targets, [*block_keys, "lane"], spread_by="node"
    ).filter("above > standing")
    return materialize(project(pairs, "b", a="node").distinct()), num_buckets == 1


def _build_prefix_index(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Index the shingles that could be the rarest one a node shares with another component.

    For such a shingle, the overlap is at most ``rest``, which counts it and the node's more frequent
    shingles. That overlap meets the threshold only if the other node has at most ``reach`` shingles.
    """
    num, denom = likeness.ratio

    def explode_shingles(df: DataFrame) -> DataFrame:
        return project(df, "node", "component", "size", shingle="explode(shingles)")

    shingle_counts = aggregate_by(
        explode_shingles(nodes),
        ["shingle"],
        holders="count(*)",
        mixed="min(component) != max(component)",
    )
    shared_shingles = materialize(shingle_counts.filter("mixed").drop("mixed"))
    sample = nodes.sample(_SKEW_SAMPLE_FRACTION, seed=0)
    postings = skew_aware_join(
        explode_shingles(nodes),
        shared_shingles,
        ["shingle"],
        spread_by="node",
        key_sample=lambda: explode_shingles(sample),
    )
    max_overlap = (
        "bigint(row_number() OVER (PARTITION BY node ORDER BY holders DESC, shingle))"
    )
    prefixes = project(postings, "*", rest=max_overlap).filter(
        f"rest * {denom} >= size * {num}"
    )
    max_other_size = f"rest * {denom + num} DIV {num} - size"
    return project(prefixes, "shingle", "node", "size", reach=max_other_size)


def _select_representatives(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each ``digest`` with exact or near duplicates to the first row of its component."""
    membership = components.selectExpr(
        "explode(array(node, component)) AS node", "component"
    ).distinct()
    duplicates = nodes.join(membership, "node", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    duplicates = with_columns(duplicates, component="coalesce(component, node)")
    duplicates = materialize(duplicates.select("digest", "first", "component"))
    first_rows = materialize(
        aggregate_by(duplicates, ["component"], keeper="min(first)")
    )
    representatives = skew_aware_join(
        duplicates, first_rows, ["component"], spread_by="digest"
    )
    return materialize(representatives.select("digest", "keeper"))
