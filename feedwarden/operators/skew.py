"""Join and partitioning helpers that keep tasks balanced under data skew."""

from collections.abc import Callable, Sequence
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from feedwarden.operators.frames import (
    project,
    aggregate_by,
    with_columns,
    with_global_aggregates,
)
from feedwarden.scratch import materialize

# Data derived from an input up to this size can be processed in a single task.
ONE_TASK_BYTES = 32 * 2**20

# Ratios of in-memory to on-disk size. Spark's broadcast threshold refers to the on-disk size.
_TYPICAL_EXPANSION_FACTOR = 16
_MAX_EXPANSION_FACTOR = 256

# A broadcast row takes at least one word for its null bitmap and one for its key.
_MIN_ROW_BYTES = 16

# Keep salt buckets smaller than a partition, since several may hash to the same partition.
_SALTS_PER_PARTITION = 4

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20

# Parsing this much compressed JSON takes about as long as starting a task.
_MIN_BYTES_PER_TASK = 16 * 2**10


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for the session of ``df``."""
    return _get_sql_conf(df).numShufflePartitions()


def estimate_scanned_bytes(df: DataFrame) -> int:
    """Estimate the total size in bytes of the source tables of ``df``."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the input of ``df`` is small enough to skip skew handling."""
    return estimate_scanned_bytes(df) <= ONE_TASK_BYTES


@lru_cache(maxsize=16)
def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the uncompressed table fits the budget implied by the broadcast threshold.

    The planner's estimate can be too low or too high: contracts based on one template compress
    100x, and an aggregate is assumed to be as large as its input. All but tiny tables are therefore
    measured, unless a stored table's file footers already show too many rows.
    """
    budget = (
        _get_sql_conf(table).autoBroadcastJoinThreshold() * _TYPICAL_EXPANSION_FACTOR
    )
    if budget <= 0:
        return False
    estimate = int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if estimate * _MAX_EXPANSION_FACTOR <= budget:
        return True
    if (
        estimate > budget
        and _is_stored(table)
        and table.count() * _MIN_ROW_BYTES > budget
    ):
        return False
    [size] = table.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()
    return size <= budget


def _is_stored(table: DataFrame) -> bool:
    """Return whether the plan is a file scan with only projections, so a count reads no columns."""
    plan = table._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def skew_aware_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    key_sample: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``table``; ``how`` must be inner or a left join variant.

    Broadcast ``table`` if it passes :func:`fits_broadcast`, which avoids shuffling ``df``.
    Otherwise, fall back to :func:`salted_join`.
    """
    if fits_broadcast(table):
        return df.join(broadcast(table), list(keys), how)
    return salted_join(df, table, keys, how, spread_by=spread_by, key_sample=key_sample)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    key_sample: Callable[[], DataFrame] | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join like :func:`skew_aware_join`, but shuffle both sides and salt the hot keys.

    Spark can still broadcast a small side if ``may_broadcast`` is set.

    Each key too large for one shuffle partition is salted across as many as it needs, using a hash
    of the ``spread_by`` columns. Only the ``table`` rows for those keys are replicated. Rows with a
    null join key never match, so they are distributed across all partitions.

    Hot keys are detected by counting ``df``. If that pass is expensive, ``key_sample`` can supply a
    cheaper DataFrame with a similar key distribution; it affects balance only, never the result.
    """
    keys = list(keys)
    hot_keys = broadcast(_find_hot_keys(key_sample() if key_sample else df, keys))
    num_salts = "coalesce(_salts, 1)"
    has_null = " OR ".join(f"{key} IS NULL" for key in keys)
    row_hash = f"xxhash64({spread_by})"
    salt = f"IF({has_null}, {row_hash}, pmod({row_hash}, {num_salts}))"
    left = with_columns(df.join(hot_keys, keys, "left"), _salt=salt)
    right = with_columns(
        table.join(hot_keys, keys, "left"),
        _salt=f"explode(sequence(0, {num_salts} - 1))",
    )
    right = right if may_broadcast else right.hint("merge")
    return (
        left.drop("_salts")
        .join(right.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return keys that need multiple ``_salts``; there are at most a few per shuffle partition."""
    num_buckets = _SALTS_PER_PARTITION * get_shuffle_partitions(df)
    counts = materialize(aggregate_by(df, keys, weight="count(*)"))
    with_total = with_global_aggregates(counts, counts, total="sum(weight)")
    return project(
        with_total, *keys, _salts=f"ceil(weight / total * {num_buckets})"
    ).filter("_salts > 1")


def with_group_aggregates(
    df: DataFrame, group: Sequence[str], /, *, spread_by: str, **aggregates: str
) -> DataFrame:
    """Add aggregates over each row's ``group``, treating null as a regular grouping value.

    A window processes each group in one task, so inputs that fail :func:`fits_one_task` use
    map-side aggregation and join the totals back with :func:`salted_join`. There may be nearly as
    many groups as rows, so broadcasting the totals could send much of the input through the driver.
    """
    columns = ", ".join(group)
    if fits_one_task(df):
        windows = {
            name: f"{sql} OVER (PARTITION BY {columns})"
            for name, sql in aggregates.items()
        }
        return with_columns(df, **windows)
    materialized = with_columns(materialize(df), _group=f"struct({columns})")
    totals = aggregate_by(materialized, ["_group"], **aggregates)
    return salted_join(
        materialized,
        totals,
        ["_group"],
        "left",
        spread_by=spread_by,
        may_broadcast=False,
    ).drop("_group")


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition ``df`` evenly into one partition per core."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def repartition_if_small(
    df: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition ahead of expensive work if scanning the input would leave cores idle.

    Large, tiny and already repartitioned inputs are not shuffled. A stream has no size estimate,
    so it is repartitioned only if ``sized_like`` supplies a table to estimate from.
    """
    source = df if sized_like is None else sized_like
    if source.isStreaming or _is_repartitioned(source):
        return df
    size = estimate_scanned_bytes(source)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(cores, size // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size < cores * _MIN_SPLIT_BYTES
        else df
    )


def _is_repartitioned(df: DataFrame) -> bool:
    """Return whether ``df`` retains the partitioning of an explicit repartition."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "Window", "Generate"):
        plan = plan.child()
    return plan.nodeName().startswith("Repartition")
