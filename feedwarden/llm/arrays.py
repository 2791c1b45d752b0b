"""Array expressions for operators that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    sqrt,
    transform,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def cumulative_sum(array_col: Column) -> Column:
    """Return the prefix sums of a non-empty integer array.

    ``aggregate`` copies its accumulator at every step, so an array of length n is processed in
    blocks of about sqrt(n) elements.
    """

    def append_running_total(acc: Column, x: Column) -> Column:
        return array_append(acc, element_at(acc, -1) + x)

    def scan_in_blocks(values: Column) -> Column:
        block_size = ceil(sqrt(size(values))).cast("int")

        def scan_block(offset: Column) -> Column:
            prior_sum = aggregate(
                F.slice(values, 1, offset), lit(0), lambda acc, x: acc + x
            )
            totals = aggregate(
                F.slice(values, offset + 1, block_size),
                array(prior_sum),
                append_running_total,
            )
            return F.slice(totals, 2, block_size)

        return flatten(
            transform(sequence(lit(0), size(values) - 1, block_size), scan_block)
        )

    return bind(array_col, scan_in_blocks)
