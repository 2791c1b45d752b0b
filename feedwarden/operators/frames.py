"""Helpers for applying SQL expressions to DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns, evaluating every expression against the input columns."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def project(df: DataFrame, /, *kept: str, **expressions: str) -> DataFrame:
    """Select the ``kept`` columns, followed by one column per named expression."""
    return df.selectExpr(
        *kept, *(f"{sql} AS {name}" for name, sql in expressions.items())
    )


def aggregate_by(df: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys``, which may be aliased expressions, and compute the named aggregates."""
    agg_columns = [expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    return df.groupBy(*map(expr, keys)).agg(*agg_columns)


def with_columns_no_pushdown(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown so later filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expression. It cannot do
    that for generator output, so the columns are produced by a single-row generator.
    """
    fields = ", ".join(f"{sql} AS {name}" for name, sql in expressions.items())
    return df.selectExpr("*", f"inline(array(struct({fields})))")


def with_global_aggregates(
    df: DataFrame, source: DataFrame, /, **aggregates: str
) -> DataFrame:
    """Add global aggregates of ``source`` to every row, using scalar subqueries."""
    return df.withColumns(
        {name: source.selectExpr(sql).scalar() for name, sql in aggregates.items()}
    )


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``, with nulls sorted first.

    Partial aggregation reduces hot keys before the shuffle.
    """
    return _select_row_per_key(df, keys, "min_by", order_by)


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``; see :func:`get_first_per_key`."""
    return _select_row_per_key(df, keys, "max_by", order_by)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_func: str, order_by: Sequence[str]
) -> DataFrame:
    non_key_columns = ", ".join(column for column in df.columns if column not in keys)
    row_expr = f"{agg_func}(struct({non_key_columns}), struct({', '.join(order_by)}))"
    return aggregate_by(df, keys, picked=row_expr).selectExpr(*keys, "picked.*")
