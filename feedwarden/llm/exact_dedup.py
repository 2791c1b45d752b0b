"""Exact deduplication using content-defined chunking, implemented entirely in Spark SQL.

Chunk boundaries are chosen by hashing adjacent word pairs, so identical passages produce identical
chunks regardless of position. Each distinct chunk gets an id, and a text's manifest (the ``recipe``
column) is the ordered list of its chunk ids. Each task shuffles its distinct chunks once to check
for id collisions. After that only manifests are shuffled, at a few percent of the text size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    concat_ws,
    flatten,
    least,
    lit,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    zip_with,
)

from feedwarden.llm.arrays import bind
from feedwarden.llm.corpus import DOCUMENT_KEY, filter_by_verdicts, select_texts
from feedwarden.operators.frames import project, aggregate_by
from feedwarden.operators.skew import skew_aware_join
from feedwarden.scratch import materialize

CHUNK_WORDS = 128
CHUNK_ID_DIGITS = 24

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_SHA256_DIGITS = 64


def split_into_chunks(text: Column, chunk_words: int = CHUNK_WORDS) -> Column:
    """Split ``text`` into content-defined chunks of about ``chunk_words`` words.

    Joining the chunks with spaces gives the normalized text, in which each run of ASCII whitespace
    is collapsed to one space. A candidate boundary less than ``chunk_words // 8`` words after the
    previous candidate is skipped, and chunks are capped at ``chunk_words * 8`` words.
    """
    min_words = max(chunk_words // 8, 1)
    max_words = chunk_words * 8

    def build_chunks(words: Column) -> Column:
        def is_anchor(pos: Column) -> Column:
            return (pos == 0) | (F.hash(words[pos - 1], words[pos]) % chunk_words == 0)

        def enforce_min_gap(anchors: Column) -> Column:
            return F.filter(
                anchors, lambda pos, i: (i == 0) | (pos - anchors[i - 1] >= min_words)
            )

        def split_range(start: Column, end: Column) -> Column:
            def slice_chunk(pos: Column) -> Column:
                return concat_ws(
                    " ", F.slice(words, pos + 1, least(end - pos, lit(max_words)))
                )

            return transform(sequence(start, end - 1, lit(max_words)), slice_chunk)

        def split_at_boundaries(starts: Column) -> Column:
            ends = array_append(F.slice(starts, 2, size(starts)), size(words))
            return flatten(zip_with(starts, ends, split_range))

        anchors = F.filter(sequence(lit(0), size(words) - 1), is_anchor)
        return bind(bind(anchors, enforce_min_gap), split_at_boundaries)

    return bind(
        split(regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "), " ", -1),
        build_chunks,
    )


def build_chunk_manifests(
    docs: DataFrame,
    chunk_words: int = CHUNK_WORDS,
    chunk_id_digits: int = CHUNK_ID_DIGITS,
) -> DataFrame:
    """Return each document's ``key``, ``text_sha256`` and ``recipe``, with ``copies`` per ``part``.

    Duplicate rows are counted per input partition, so no count exceeds the rows read by one task.

    A chunk id is a prefix of the chunk's SHA-256. Chunks are deduplicated by content, and if two
    distinct chunks collide on an id, the computation is retried with longer ids. Manifests are
    therefore equal if and only if the normalized texts are.
    """
    chunked = select_texts(docs).withColumn(
        "chunks", split_into_chunks(col("text"), chunk_words)
    )
    while True:
        entries = materialize(_distinct_chunks_and_docs(chunked, chunk_id_digits))
        chunks_per_id = aggregate_by(
            entries.filter("chunk_id IS NOT NULL"), ["chunk_id"], chunks="count(*)"
        )
        if chunks_per_id.filter("chunks > 1").isEmpty():
            return entries.filter("chunk_id IS NULL").select("document.*", "copies")
        if chunk_id_digits >= _SHA256_DIGITS:
            raise RuntimeError("Two different chunks have the same SHA-256.")
        chunk_id_digits *= 2


def _distinct_chunks_and_docs(chunked: DataFrame, chunk_id_digits: int) -> DataFrame:
    """Return one row per distinct chunk and per distinct document, chunking the texts only once."""
    manifests = project(
        chunked,
        "chunks",
        key=DOCUMENT_KEY,
        part="spark_partition_id()",
        recipe=f"transform(chunks, chunk -> left(sha2(chunk, 256), {chunk_id_digits}))",
    )
    document_expr = (
        "struct(key, part, sha2(concat_ws(' ', chunks), 256) AS text_sha256, recipe)"
    )
    entries = manifests.selectExpr(
        f"inline(arrays_zip(array({document_expr}), array_prepend(recipe, NULL),"
        " array_prepend(chunks, NULL))) AS (document, chunk_id, chunk)"
    )
    return aggregate_by(entries, entries.columns, copies="count(*)").drop("chunk")


def find_exact_duplicates(
    docs: DataFrame,
    chunk_words: int = CHUNK_WORDS,
    chunk_id_digits: int = CHUNK_ID_DIGITS,
) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's smallest id),
    ``group_size``, ``kept``, ``text_sha256`` of the normalized text, its chunk manifest
    ``recipe``, and the document's ``key``.

    Null texts are treated as empty, and long texts simply have longer manifests. Duplicate rows
    are all counted, and exactly one row per group is kept; a null id is kept only if the group has
    no other id. Other columns are ignored, and empty input produces empty output.
    """
    manifests = build_chunk_manifests(docs, chunk_words, chunk_id_digits)
    groups = aggregate_by(
        manifests,
        ["recipe"],
        keeper="min(struct(key.doc_id IS NULL AS nameless, key, part))",
        group_size="sum(copies)",
    )
    groups = materialize(groups.filter("group_size > 1"))
    exploded = project(manifests, "*", copy="explode(sequence(1, copies))")
    return project(
        skew_aware_join(
            exploded, groups, ["recipe"], "left", spread_by="key, part, copy"
        ),
        "key.doc_id",
        "coalesce(keeper.key, key).doc_id AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "copy = 1 AND coalesce(keeper.key = key AND keeper.part = part, true) AS kept",
        "text_sha256",
        "recipe",
        "key",
    )


def drop_exact_copies(docs: DataFrame, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all columns unchanged."""
    return filter_by_verdicts(docs, find_exact_duplicates(docs, chunk_words))
