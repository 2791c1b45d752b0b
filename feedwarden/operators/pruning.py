"""Prune a stored table to the rows a small batch can reference, using predicate pushdown."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

MAX_LISTED_KEYS = 1000


def prune_by_range(table: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Filter ``table`` to the inclusive min/max range of ``column`` in ``batch``."""
    if dict(batch.dtypes)[column] == "timestamp":
        bounds = batch.select(
            unix_micros(F.min(column)), unix_micros(F.max(column))
        ).first()
        bounds = [timestamp_micros(lit(bound).cast("bigint")) for bound in bounds]
    else:
        bounds = batch.select(F.min(column), F.max(column)).first()
    return table.filter(col(column).between(*bounds))


def prune_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter ``table`` to rows whose ``key`` occurs in ``batch``.

    Small key sets become an IN filter, which skips most pages of a table sorted by that key.
    Larger sets would touch most pages anyway, so they use a semi join.
    """
    keys = batch.select(key).distinct()
    key_values = [value for (value,) in keys.limit(MAX_LISTED_KEYS + 1).collect()]
    if len(key_values) <= MAX_LISTED_KEYS:
        return table.filter(col(key).isin(key_values))
    return table.join(keys, key, "left_semi").select(table.columns)
