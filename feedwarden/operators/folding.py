"""Arrow-based helpers for running Python on executors when the logic cannot be expressed in SQL."""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import feedwarden

ROWS_PER_BATCH = 4096

# Pickle this library's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(feedwarden)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition; ``schema`` columns missing from its output are null."""
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(batches)
        while chunk := list(islice(results, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema=arrow_schema)

    return df.mapInArrow(process_partition, result_type)


def map_columns(
    func: Callable[..., pa.Array], schema: str, *expressions: str
) -> Column:
    """Apply ``func`` as an Arrow UDF returning ``schema`` structs; only its inputs leave the JVM."""
    return arrow_udf(func, StructType.fromDDL(schema))(*map(expr, expressions))


def fold_in_order(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    fold_func: Callable[[Iterator[dict]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Call ``fold_func`` once per key with its rows sorted by ``order_by`` ascending, nulls first.

    Spark partitions and sorts the rows, spilling as needed, and streams them through the fold.
    A key's rows are never loaded into memory all at once; only the fold's state is retained.
    """

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        records = chain.from_iterable(map(_iter_records, batches))
        for _, group in groupby(records, itemgetter(key)):
            yield from fold_func(group)

    sorted_df = df.repartition(key).sortWithinPartitions(key, *map(expr, order_by))
    return map_batches(sorted_df, fold_partition, schema)


def _iter_records(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield rows as dicts; timestamps become naive UTC datetimes, which round-trip losslessly."""

    def column_to_list(column: pa.Array) -> list:
        # Converting via NumPy is ten times faster, but would cast integers with nulls to floats.
        if pa.types.is_string(column.type) or pa.types.is_timestamp(column.type):
            return column.to_numpy(zero_copy_only=False).tolist()
        return column.to_pylist()

    column_names = batch.schema.names
    for row in zip(*map(column_to_list, batch.columns), strict=True):
        yield dict(zip(column_names, row, strict=True))
