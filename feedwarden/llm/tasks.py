"""Run NumPy code over texts inside tasks, one bounded block at a time."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedwarden import llm
from feedwarden.llm.words import iter_blocks

# These functions travel with their tasks, so executors need no installed copy of them.
cloudpickle.register_pickle_by_value(llm)


def make_text_udf(
    compute: Callable[[pa.Array], Mapping], schema: str
) -> Callable[[Column], Column]:
    """A SQL function from a text, null as empty, to a struct of the columns ``compute`` returns."""
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def run(texts: pa.Array) -> pa.Array:
        results = (
            pa.table(compute(texts[block]), arrow_schema)
            for block in iter_blocks(texts)
        )
        return pa.concat_tables(results).to_struct_array().combine_chunks()

    # Marked so, a costly call is neither repeated nor pushed below the spreading of a small input.
    function = arrow_udf(run, result_type).asNondeterministic()
    return lambda text: function(coalesce(text, lit("")))


def map_blocks(
    texts: DataFrame,
    step: Callable[[Iterator[pa.RecordBatch]], Iterable[Mapping]],
    schema: str,
) -> DataFrame:
    """Hand ``step`` each partition in blocks of bounded ``text``; it yields columns by name."""
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[block] for batch in batches for block in iter_blocks(batch["text"])
        )
        for columns in step(blocks):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

    return texts.mapInArrow(run, result_type)
