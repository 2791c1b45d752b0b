"""Find similar contracts by the exact Jaccard similarity of their field name sets.

Identical sets are deduplicated first. The distinct sets are then joined using prefix filtering:
with names sorted by ascending frequency, two similar sets must share two names within their
prefixes (Xiao et al. 2008; Wang, Li and Feng 2012). Pairs of rare names are selective signatures
even when all vendors use the same vocabulary, and the filter has no false negatives.
"""

from fractions import Fraction

from pyspark.sql import DataFrame

from feedwarden.operators.frames import (
    with_columns_no_pushdown,
    project,
    union_by_name,
    aggregate_by,
    with_columns,
)
from feedwarden.operators.graphs import connected_components
from feedwarden.operators.skew import (
    skew_aware_join,
    repartition_across_cores,
    repartition_if_small,
)
from feedwarden.scratch import materialize
from feedwarden.session import run_concurrently

DEFAULT_THRESHOLD = Fraction(7, 10)

# Larger sets would generate too many name pairs, so they use single-name signatures.
MAX_SIZE_FOR_PAIRS = 40

# A signature is considered hot when it indexes more than this many sets.
CROWD = 16


def find_similar_pairs(
    contracts: DataFrame, threshold: Fraction = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return vendor pairs whose field names have a Jaccard similarity of at least ``threshold``."""
    members, sets = _deduplicate_field_sets(contracts)
    matches = _find_verified_pairs(
        _build_probe_signatures(sets, threshold),
        materialize(_build_signature_index(sets, threshold)),
        threshold,
    )
    exact_matches = project(
        sets.filter("vendors > 1"),
        a="set_id",
        b="set_id",
        shared_fields="size",
        similarity="1D",
    )
    set_pairs = materialize(union_by_name([matches, exact_matches]))
    left = skew_aware_join(
        project(members, a="set_id", one="vendor_id"), set_pairs, ["a"], spread_by="one"
    )
    right = project(members, b="set_id", other="vendor_id")
    # Every pair in a large group of duplicates must be output, so spread that work over all tasks.
    pairs = skew_aware_join(
        repartition_across_cores(left), right, ["b"], spread_by="one"
    )
    return pairs.filter("a != b OR one < other").selectExpr(
        "least(one, other) AS vendor_a",
        "greatest(one, other) AS vendor_b",
        "shared_fields",
        "similarity",
    )


def cluster_contract_families(
    contracts: DataFrame, threshold: Fraction = DEFAULT_THRESHOLD
) -> DataFrame:
    """Assign each vendor to a family: its connected component in the contract similarity graph.

    A large family of near-duplicates has quadratically many edges, but few are needed to connect
    it. Each set is therefore first compared with a limited number of sets per signature. A second
    pass compares the remaining sets of each hot signature, skipping pairs already in one family.
    """
    members, sets = _deduplicate_field_sets(contracts)
    probes = _build_probe_signatures(sets, threshold)
    index = _build_signature_index(sets, threshold)
    size_rank = "row_number() OVER (PARTITION BY signature ORDER BY size, set_id)"
    capped_index = with_columns(index, place=size_rank).filter(f"place <= {CROWD + 1}")
    capped_index = materialize(capped_index)
    components = connected_components(
        _find_verified_pairs(probes, capped_index, threshold)
    )
    labelled = _relabel_families(
        with_columns(members, family_id="set_id"), components, "vendor_id"
    )

    hot_signatures = capped_index.filter(f"place > {CROWD}").select("signature")
    if not hot_signatures.isEmpty():
        cross_edges = _find_cross_family_edges(
            probes, index, hot_signatures, components, threshold
        )
        labelled = _relabel_families(
            labelled, connected_components(cross_edges), "vendor_id"
        )

    labelled = materialize(labelled)
    sizes = aggregate_by(labelled, ["family_id"], family_size="count(*)")
    with_sizes = skew_aware_join(labelled, sizes, ["family_id"], spread_by="vendor_id")
    return with_sizes.select("vendor_id", "family_id", "family_size")


def _find_cross_family_edges(
    probes: DataFrame,
    index: DataFrame,
    hot_signatures: DataFrame,
    components: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Find edges between families that share a hot signature, skipping pairs within a family."""

    def filter_and_label(signatures: DataFrame) -> DataFrame:
        hot_rows = skew_aware_join(
            signatures, hot_signatures, ["signature"], "left_semi", spread_by="set_id"
        )
        return materialize(
            _relabel_families(
                with_columns(hot_rows, family_id="set_id"), components, "set_id"
            )
        )

    probes = filter_and_label(probes)
    index = filter_and_label(index)
    index_families = materialize(
        project(index, "signature", host="family_id").distinct()
    )
    cross_probes = skew_aware_join(
        probes, index_families, ["signature"], spread_by="set_id"
    ).filter("host != family_id")
    index_by_family = with_columns(index, host="family_id")
    return _find_verified_pairs(
        cross_probes, index_by_family, threshold, "family_id", ("signature", "host")
    )


def _relabel_families(
    df: DataFrame, components: DataFrame, spread_by: str
) -> DataFrame:
    family_mapping = project(components, "component", family_id="node")
    joined = skew_aware_join(
        df, family_mapping, ["family_id"], "left", spread_by=spread_by
    )
    return with_columns(joined, family_id="coalesce(component, family_id)").drop(
        "component"
    )


def _deduplicate_field_sets(contracts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the vendor-to-``set_id`` mapping and the distinct sets, with names sorted rarest first.

    ``set_id`` is the minimum ``vendor_id`` among vendors with the same field names.
    """
    vendors = materialize(
        project(contracts, "vendor_id", names="sort_array(fields.name)")
    )
    distinct_sets = aggregate_by(
        vendors, ["names"], set_id="min(vendor_id)", vendors="count(*)"
    )
    members = skew_aware_join(vendors, distinct_sets, ["names"], spread_by="vendor_id")
    exploded_names = distinct_sets.selectExpr(
        "set_id", "vendors", "explode(names) AS name"
    )
    name_counts = aggregate_by(exploded_names, ["name"], uses="count(*)")
    sets = aggregate_by(
        skew_aware_join(exploded_names, name_counts, ["name"], spread_by="set_id"),
        ["set_id", "vendors"],
        names="sort_array(collect_list(struct(uses, name))).name",
        size="CAST(count(*) AS INT)",
    )
    members, sets = run_concurrently(
        contracts.sparkSession,
        lambda: materialize(members.select("vendor_id", "set_id")),
        lambda: materialize(sets),
    )
    return members, sets


def _build_signature_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build signatures for the smaller side of a pair, whose size determines the signature type."""
    max_missing = _max_missing_names(2 * threshold / (1 + threshold))
    use_pairs = (
        f"size BETWEEN {_min_size_for_pairs(threshold)} AND {MAX_SIZE_FOR_PAIRS}"
    )
    return _explode_signatures(
        sets,
        f"IF({use_pairs}, {_name_pair_signatures(max_missing)}, {_single_name_signatures(max_missing)})",
    )


def _build_probe_signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build signatures for the larger side of a pair, covering every type its matches may use."""
    max_missing = _max_missing_names(threshold)
    min_match_size = f"size - {max_missing}"
    needs_pairs = f"{min_match_size} <= {MAX_SIZE_FOR_PAIRS}"
    needs_singles = f"size > {MAX_SIZE_FOR_PAIRS} OR {min_match_size} < {_min_size_for_pairs(threshold)}"
    pairs = f"IF({needs_pairs}, {_name_pair_signatures(max_missing)}, array())"
    return _explode_signatures(
        sets,
        f"concat({pairs}, IF({needs_singles}, {_single_name_signatures(max_missing)}, array()))",
    )


def _min_size_for_pairs(threshold: Fraction) -> int:
    """Return the minimum set size that ensures two shared names with any match at least as large."""
    return int((1 + threshold) / (2 * threshold)) + 1


def _max_missing_names(share: Fraction) -> str:
    """Return SQL for how many of a set's names a match may lack while keeping ``share`` of them."""
    missing_share = 1 - share
    return f"CAST(size * {missing_share.numerator}L DIV {missing_share.denominator} AS INT)"


def _single_name_signatures(max_missing: str) -> str:
    return f"transform(slice(names, 1, {max_missing} + 1), name -> xxhash64(name))"


def _name_pair_signatures(max_missing: str) -> str:
    pair_hashes = (
        "transform(slice(names, 1, place), earlier -> xxhash64(earlier, name))"
    )
    return f"flatten(transform(slice(names, 1, {max_missing} + 2), (name, place) -> {pair_hashes}))"


def _explode_signatures(sets: DataFrame, signatures: str) -> DataFrame:
    signature = f"explode(array_distinct({signatures}))"
    return project(
        repartition_if_small(sets), "set_id", "size", "names", signature=signature
    )


def _find_verified_pairs(
    probes: DataFrame,
    index: DataFrame,
    threshold: Fraction,
    label: str = "set_id",
    join_keys: tuple[str, ...] = ("signature",),
) -> DataFrame:
    """Join sets on signature and return verified pairs, with their ``label`` in ``a`` and ``b``.

    Two sets may match on several signatures. Only the signature built from their rarest shared
    names emits the pair, which avoids a shuffle for deduplication.
    """

    def meets_threshold(numerator: str, denominator: str) -> str:
        return f"{numerator} * {threshold.denominator}L >= ({denominator}) * {threshold.numerator}L"

    smaller_sets = project(
        index, *join_keys, other=f"struct(size, set_id, names, {label} AS label)"
    )
    candidates = skew_aware_join(
        probes, smaller_sets, join_keys, spread_by="set_id"
    ).filter(
        f"other.label != {label} AND (other.size, other.set_id) < (size, set_id)"
        f" AND {meets_threshold('other.size', 'size')}"
    )
    overlaps = with_columns_no_pushdown(
        candidates, shared="array_intersect(names, other.names)"
    )
    union_size = "size + other.size - size(shared)"
    rarest = "get(shared, 0)"
    second_rarest = "get(shared, 1)"
    is_rarest_signature = (
        f"signature IN (xxhash64({rarest}), xxhash64({rarest}, {second_rarest}))"
    )
    return project(
        overlaps.filter(
            f"{meets_threshold('size(shared)', union_size)} AND {is_rarest_signature}"
        ),
        a="other.label",
        b=label,
        shared_fields="size(shared)",
        similarity=f"size(shared) / ({union_size})",
    )
