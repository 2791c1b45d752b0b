"""Corpus table definitions and helpers for joining operator results back to the input rows.

Each operator uses a few working columns. The input row is carried alongside them in a single
struct, ``row``, so input column names cannot collide with the working columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, monotonically_increasing_id

from feedwarden.operators.frames import project, aggregate_by
from feedwarden.operators.skew import salted_join, repartition_if_small
from feedwarden.scratch import materialize
from feedwarden.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "BIGINT",
        "text": "STRING",
        "lang": "STRING",
        "source": "STRING",
        "n_chars": "BIGINT",
    },
)

LABELS = Table("labels", {"doc_id": "BIGINT", "quality": "INT", "toxic": "INT"})

CONVERSATIONS = Table(
    "conversations",
    {"conv_id": "BIGINT", "turn": "BIGINT", "role": "STRING", "text": "STRING"},
)

# Identifies documents even when ids are null or duplicated; struct comparison is null-safe.
DOCUMENT_KEY = "struct(doc_id, xxhash64(coalesce(text, '')) AS text_hash)"

# Each broadcast key uses about 130 bytes of executor memory.
MAX_BROADCAST_KEYS = 500_000


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` (null as empty) and ``extra_cols``, partitioned to use all cores."""
    return repartition_if_small(
        project(docs, "doc_id", *extra_cols, text="coalesce(text, '')")
    )


def wrap_rows(df: DataFrame, **working_cols: str) -> DataFrame:
    """Pack each row into the ``row`` struct and add working columns derived from it."""
    return project(df, row="struct(*)", **working_cols)


def unwrap_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Unpack the ``row`` struct and append ``result_cols``, replacing columns of the same name."""
    result_names = {name.lower() for name in result_cols}
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in input_cols), *result_cols
    )


def materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``row_id`` and materialize the result so ids are stable across retries."""
    return materialize(df.withColumn("row_id", monotonically_increasing_id()))


def join_by_key(
    texts: DataFrame, keys: DataFrame, how: str, key_sample: DataFrame
) -> DataFrame:
    """Join large text rows to a narrow, materialized table on the document ``key``.

    Broadcasts the table to avoid shuffling the texts, or uses a salted join if it is too large.
    """
    if keys.count() <= MAX_BROADCAST_KEYS:
        return texts.join(broadcast(keys), "key", how)
    return salted_join_by_key(texts, keys, how, key_sample)


def salted_join_by_key(
    texts: DataFrame, keys: DataFrame, how: str, key_sample: DataFrame
) -> DataFrame:
    """Join on ``key``, salting the hot keys found in ``key_sample``.

    Duplicate rows are indistinguishable, so the salt is derived from their input partition id.
    """
    return salted_join(
        texts,
        keys,
        ["key"],
        how,
        spread_by="spark_partition_id()",
        key_sample=lambda: key_sample,
    )


def filter_by_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Filter ``docs`` to rows marked ``kept`` in ``verdicts``, which must cover every row's ``key``.

    Rows that share a key are deduplicated: one is retained if any of them is marked ``kept``.
    """
    verdicts_by_key = aggregate_by(
        verdicts, ["key"], copies="count(*)", kept="bool_or(kept)"
    )
    duplicate_or_dropped = materialize(verdicts_by_key.filter("copies > 1 OR NOT kept"))
    keyed_docs = wrap_rows(docs, key=DOCUMENT_KEY)
    result = join_by_key(
        keyed_docs, duplicate_or_dropped.select("key"), "left_anti", verdicts
    )
    duplicate_keys = duplicate_or_dropped.filter("kept").select("key")
    if not duplicate_keys.isEmpty():
        deduplicated = join_by_key(
            keyed_docs, duplicate_keys, "left_semi", verdicts
        ).dropDuplicates(["key"])
        result = result.unionByName(deduplicated)
    return unwrap_rows(result)
