"""Mix sources to target weights by Poisson replication."""

import math
from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    create_map,
    exp,
    lit,
    log,
    log1p,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from feedwarden.llm.corpus import wrap_rows, materialize_with_row_ids, unwrap_rows
from feedwarden.operators.frames import (
    project,
    union_by_name,
    aggregate_by,
    with_columns,
    with_global_aggregates,
)
from feedwarden.operators.ordering import with_rank
from feedwarden.operators.skew import skew_aware_join, get_shuffle_partitions
from feedwarden.scratch import materialize

_DOC_SIZE_EXPR = "nvl(octet_length(text), 0) + 1L"

# Duplicate rows have identical values, so their joins are salted by partition id.
_PARTITION_ID_EXPR = "spark_partition_id()"

# Number of hash bits that a double can represent exactly.
_FRACTION_BITS = 53

# A source is replicated without repartitioning unless both its rate and output size exceed these.
_LOW_RATE_THRESHOLD = 8
MAX_LOCAL_BYTES = 256 * 2**20

# Poisson mass beyond this many standard deviations from the mean is below double precision.
_TAIL_STD_DEVS = 9

# Minimum count at which Stirling's series gives the log-factorial to twelve decimal places.
_STIRLING_THRESHOLD = 100


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the ``size``, ``target_share`` and required sampling ``rate`` of each ``source``.

    Sizes are UTF-8 bytes plus one per document, and the mixture is ``epochs`` times as large as the
    corpus. ``weights`` need not sum to one; omitted sources get zero weight, and null is treated as
    a regular source. By default, a source's weight is its size to the power 1 / ``temperature``.
    """
    return _compute_rates_from_sizes(
        project(docs, "source", size=_DOC_SIZE_EXPR), weights, temperature, epochs
    )


def _compute_rates_from_sizes(
    doc_sizes: DataFrame,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
) -> DataFrame:
    if temperature <= 0 or not all(
        0 <= x < math.inf for x in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "The temperature must be positive, and epochs and weights not negative."
        )
    source_sizes = materialize(aggregate_by(doc_sizes, ["source"], size="sum(size)"))
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    weighted = source_sizes.withColumn("weight", weight)
    totals = with_global_aggregates(
        weighted, weighted, all_sizes="sum(size)", all_weights="sum(weight)"
    )
    shares = with_columns(
        totals, target_share="coalesce(try_divide(weight, all_weights), 0)"
    )
    rate_expr = f"target_share * {float(epochs)}D * all_sizes / size"
    return project(shares, "source", "size", "target_share", rate=rate_expr)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    max_local_bytes: int = MAX_LOCAL_BYTES,
) -> DataFrame:
    """Poisson-sample each document at its source's rate and shuffle the result globally.

    See :func:`compute_source_rates` for the rates. Copy counts come from the inverse CDF at a hash
    of id, text and ``seed``, so they are deterministic across reruns and task retries. The result
    has the columns of ``docs``, then ``copy`` (zero-based), ``copies``, ``rate`` and
    ``shuffle_key``, which replace existing columns of the same name. Rows are sorted by that key
    across and within partitions.

    A small source with a large weight causes skew, as a few tasks produce much of the output. If
    it is heavily upsampled, to more than ``max_local_bytes``, its replication is distributed over
    all tasks. The output rows are the same either way.

    Null and empty texts count as one byte and pass through unchanged. Long texts and null ids also
    pass through unchanged. Duplicate rows get independent copy counts and shuffle keys. Empty
    input returns an empty result.
    """
    draw_expr = f"xxhash64({int(seed)}L, doc_id, text)"
    doc_stats = materialize(
        project(docs, "source", size=_DOC_SIZE_EXPR, draw=draw_expr)
    )
    rates = _compute_rates_from_sizes(doc_stats, weights, temperature, epochs)
    is_skewed = f"rate > {_LOW_RATE_THRESHOLD} AND rate * size > {int(max_local_bytes)}"
    rates = materialize(
        project(rates, "rate", origin="struct(source)", swells=is_skewed)
    )
    hashed_docs = _rehash_duplicate_draws(
        wrap_rows(docs, origin="struct(source)", draw=draw_expr), doc_stats
    )
    copy_ranges = [
        project(
            _with_copy_counts(hashed_docs, rates.filter("NOT swells")),
            "*",
            first="0",
            length="copies",
        )
    ]
    if not rates.filter("swells").isEmpty():
        copy_ranges.append(
            _distribute_copy_ranges(
                _with_copy_counts(hashed_docs, rates.filter("swells"))
            )
        )
    copy_indices = (
        "IF(copies > 0, sequence(first, least(first + length, copies) - 1), NULL)"
    )
    copies = project(union_by_name(copy_ranges), "*", copy=f"explode({copy_indices})")
    keyed = copies.withColumn(
        "shuffle_key", _hash_to_unit_interval(xxhash64("draw", "copy"))
    )
    return _sort_by_key(unwrap_rows(keyed, "copy", "copies", "rate", "shuffle_key"))


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds ``probability``.

    Terms are computed in log space to avoid underflow for large means. Both tails are truncated
    where they fall below double precision, so the number of terms grows as ``sqrt(mean)``.
    """

    def add_term(acc: Column, count: Column) -> Column:
        cdf = acc["mass"] + exp(acc["log_term"])
        return struct(
            (acc["log_term"] + log(mean / (count + 1))).alias("log_term"),
            cdf.alias("mass"),
            (acc["passed"] + (cdf <= probability).cast("int")).alias("passed"),
        )

    half_width = _TAIL_STD_DEVS * sqrt(mean)
    min_count = when(
        mean - half_width >= _STIRLING_THRESHOLD, (mean - half_width).cast("int")
    ).otherwise(0)
    log_term = when(min_count > 0, _poisson_log_pmf(min_count, mean)).otherwise(-mean)
    counts = sequence(min_count, ceil(mean + half_width + 12).cast("int"))
    initial = struct(
        log_term.alias("log_term"), lit(0.0).alias("mass"), min_count.alias("passed")
    )
    return when(mean > 0, aggregate(counts, initial, add_term)["passed"]).otherwise(0)


def _poisson_log_pmf(count: Column, mean: Column) -> Column:
    """Approximate the Poisson log-PMF for a large ``count`` using Stirling's series."""
    delta = mean - count
    series = (
        log(2 * math.pi * count) / 2 + 1 / (12.0 * count) - 1 / (360 * F.pow(count, 3))
    )
    return count * log1p(delta / count) - delta - series


def _rehash_duplicate_draws(hashed_docs: DataFrame, draws: DataFrame) -> DataFrame:
    """Rehash rows whose hash repeats in the materialized ``draws``, salting it with their rank.

    Otherwise a heavily duplicated row would determine its source's share with a single random
    draw, and all its copies would land in a few partitions. Ranks depend on the input layout only
    among identical rows, so the result is still deterministic.
    """
    draw_counts = aggregate_by(draws, ["draw"], holders="count(*)")
    duplicate_draws = materialize(draw_counts.filter("holders > 1").select("draw"))
    if duplicate_draws.isEmpty():
        return hashed_docs
    unique_rows, duplicate_rows = (
        skew_aware_join(
            hashed_docs,
            duplicate_draws,
            ["draw"],
            how,
            spread_by=_PARTITION_ID_EXPR,
            key_sample=lambda: draws,
        )
        for how in ("left_anti", "left_semi")
    )
    content_hash = "xxhash64(to_json(row, map('timeZone', 'UTC')))"
    duplicate_rows = materialize_with_row_ids(
        with_columns(duplicate_rows, content=content_hash)
    )
    ranked = with_rank(duplicate_rows, ["draw"], ["content", "row_id"], "number")
    return union_by_name(
        [unique_rows, project(ranked, "row", "origin", draw="xxhash64(number, draw)")]
    )


def _with_copy_counts(hashed_docs: DataFrame, rates: DataFrame) -> DataFrame:
    joined = skew_aware_join(hashed_docs, rates, ["origin"], spread_by="draw")
    return joined.withColumn(
        "copies", poisson_quantile(_hash_to_unit_interval(col("draw")), col("rate"))
    )


def _distribute_copy_ranges(df: DataFrame) -> DataFrame:
    """Split each row's copies into (``first``, ``length``) ranges and repartition them.

    The number and length of the ranges are both about ``sqrt(copies)``, which limits the fan-out
    of each explode.
    """
    with_length = project(df, "*", length="int(ceil(sqrt(copies)))")
    range_starts = "IF(copies > 0, sequence(0, copies - 1, length), NULL)"
    copy_ranges = project(with_length, "*", first=f"explode({range_starts})")
    return copy_ranges.repartition(get_shuffle_partitions(copy_ranges), "draw", "first")


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    entries = [
        (source, float(weight))
        for source, weight in weights.items()
        if source is not None
    ]
    weight_map = create_map(*map(lit, chain.from_iterable(entries))).cast(
        "map<string, double>"
    )
    fallback = when(col("source").isNull(), float(weights.get(None, 0))).otherwise(0.0)
    return coalesce(try_element_at(weight_map, "source"), fallback)


def _hash_to_unit_interval(hash_col: Column) -> Column:
    return shiftrightunsigned(hash_col, 64 - _FRACTION_BITS) / float(2**_FRACTION_BITS)


def _sort_by_key(df: DataFrame) -> DataFrame:
    """Sort globally. Keys are uniform, so equal-width range partitions need no sampling pass."""
    num_partitions = get_shuffle_partitions(df)
    partitioned = df.repartitionById(
        num_partitions, (col("shuffle_key") * num_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("shuffle_key")
