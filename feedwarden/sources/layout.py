"""Repartition DataFrames before writing to control the output file layout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedwarden.operators.skew import fits_one_task


def repartition_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Repartition to avoid small files while splitting large output partitions across tasks."""
    if fits_one_task(df):
        # Rebalancing would leave a single task writing every output partition sequentially.
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *partition_cols
        )
    return df.hint("rebalance", *partition_cols)
