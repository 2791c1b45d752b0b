"""Skew-resistant window functions: row numbers, running totals and lags.

A window partitioned by vendor sends all rows of the largest vendor to one task. To avoid this, rows
are first range-partitioned by (group, order) into similarly sized slices, so a large group spans
many slices. The window is evaluated within each slice, then merged with state carried over from
earlier slices, which is at most one small row per slice.

``group`` is a list of columns; null is treated as a regular key value. ``order`` is a list of
expressions, sorted ascending with nulls first, that should uniquely order the rows of a group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from feedwarden.operators.frames import project, with_columns
from feedwarden.operators.skew import fits_one_task, get_shuffle_partitions
from feedwarden.scratch import materialize


def with_rank(
    df: DataFrame, group: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, or across all rows if ``group`` is empty."""
    return with_running_total(df, group, order, "1", output_col)


def with_position(
    df: DataFrame, group: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add :func:`with_rank` as an INT; small inputs use a plain window to avoid materializing."""
    if fits_one_task(df):
        window = f"PARTITION BY {', '.join(group)} ORDER BY {', '.join(order)}"
        return with_columns(df, **{output_col: f"row_number() OVER ({window})"})
    return with_columns(
        with_rank(df, group, order, output_col), **{output_col: f"int({output_col})"}
    )


def with_running_total(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    amount: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group, including the current row."""
    windows = _SliceWindows(group, order)
    local_df = windows.scan(
        df, f"sum({amount}) OVER ({windows.within} ROWS UNBOUNDED PRECEDING)"
    )
    carry_expr = (
        f"sum(_local) OVER ({windows.across} ROWS UNBOUNDED PRECEDING) - _local"
    )
    return windows.combine(
        local_df, f"nullif({carry_expr}, 0)", "_local + _carried", output_col
    )


def with_preceding(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: str,
    count: int,
    output_col: str,
) -> DataFrame:
    """Add an array of the last ``count`` non-null ``value``s before each row, nearest first.

    Rows with a null value receive preceding values but contribute none. Unioning such rows with
    another table therefore turns this into an as-of join.
    """

    def lag_non_null(column: str, window: str) -> str:
        lags = (
            f"lag({column}, {offset + 1}) IGNORE NULLS OVER ({window})"
            for offset in range(count)
        )
        return f"array_compact(array({', '.join(lags)}))"

    def take_nearest(values: str) -> str:
        return f"nullif(slice({values}, 1, {count}), array())"

    windows = _SliceWindows(group, order)
    local_df = windows.scan(
        with_columns(df, _value=value), lag_non_null("_value", windows.within)
    )
    tail_expr = take_nearest("array_compact(array_prepend(_local, _value))")
    carry_expr = take_nearest(f"flatten({lag_non_null(tail_expr, windows.across)})")
    return windows.combine(
        local_df, carry_expr, take_nearest("concat(_local, _carried)"), output_col
    ).drop("_value")


def with_previous(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: str,
    output_col: str,
) -> DataFrame:
    """Add the previous non-null ``value`` within each group, or null if there is none."""
    preceding_df = with_preceding(df, group, order, value, 1, output_col)
    return with_columns(preceding_df, **{output_col: f"get({output_col}, 0)"})


class _SliceWindows:
    """Window specs for sliced groups: ``within`` one slice, and ``across`` a group's slices."""

    def __init__(self, group: Sequence[str], order: Sequence[str]):
        self.group, self.order = group, order
        self.within = (
            f"PARTITION BY {', '.join([*group, '_slice'])} ORDER BY {', '.join(order)}"
        )
        self.across = f"PARTITION BY {', '.join(group or ['true'])} ORDER BY _slice"

    def scan(self, df: DataFrame, local_expr: str) -> DataFrame:
        """Evaluate the window expression ``local_expr`` within each slice, as ``_local``.

        Range boundaries are sampled, so the result is materialized to give all consumers the same
        slices.
        """
        range_partitioned = df.repartitionByRange(
            *map(expr, [*self.group, *self.order])
        )
        sliced = with_columns(range_partitioned, _slice="spark_partition_id()")
        repartitioned = sliced.repartitionById(get_shuffle_partitions(df), "_slice")
        is_last = f"lead(_slice) OVER ({self.within}) IS NULL"
        return materialize(
            with_columns(repartitioned, _local=local_expr, _is_last=is_last)
        )

    def combine(
        self, local_df: DataFrame, carry_expr: str, merge_expr: str, output_col: str
    ) -> DataFrame:
        """Merge ``_local`` with any ``_carried`` state from earlier slices using ``merge_expr``.

        ``carry_expr`` is evaluated over the last row of each group and slice. It is null unless the
        group began in an earlier slice, which leaves at most one row per slice to broadcast.
        """
        join_key = f"struct({', '.join([*self.group, '_slice'])})"
        carry_df = project(
            local_df.filter("_is_last"), _piece=join_key, _carried=carry_expr
        )
        carry_df = broadcast(carry_df.filter("_carried IS NOT NULL"))
        joined = with_columns(local_df, _piece=join_key).join(
            carry_df, "_piece", "left"
        )
        result = with_columns(joined, **{output_col: f"coalesce({merge_expr}, _local)"})
        return result.drop("_piece", "_slice", "_local", "_is_last", "_carried")
