"""Test chunk-based exact deduplication against full-text comparison."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from feedwarden.llm import corpus, queries, sql
from feedwarden.llm.exact_dedup import (
    split_into_chunks,
    drop_exact_copies,
    find_exact_duplicates,
)
from tests.llm.corpora import assert_matches_sql, documents, make_edge_case_rows, prose
from tests.support import assert_same_rows, get_physical_plan, to_tuples


def normalise_text(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def expected_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[normalise_text(text)].append(doc_id)
    for text, ids in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (n, ids[0], len(ids), rank == 0, digest) for rank, n in enumerate(ids)
        )


def collect_chunks(spark, texts, chunk_words):
    docs = documents(spark, enumerate(texts))
    chunk_rows = to_tuples(
        docs.select("doc_id", split_into_chunks(col("text"), chunk_words).alias("c"))
    )
    return [chunks for _, chunks in sorted(chunk_rows)]


@pytest.fixture
def rows():
    text = prose(0, 900)
    variants = [text, text.replace(" ", " \t\r\n"), f" {text}", f"\n\n{text}"]
    variants += [f"{text} ", text.upper()]
    other_texts = [prose(n % 50, 3) if n % 3 else text for n in range(300)]
    return [
        *enumerate([*variants, text.replace(" ", " ", 1), *other_texts]),
        *make_edge_case_rows(),
    ]


def test_chunks_are_bounded_and_reconstruct_normalised_text(spark):
    texts = [text or "" for _, text in make_edge_case_rows()] + [
        f"w{n} " * 500 for n in range(40)
    ]
    for text, chunks in zip(texts, collect_chunks(spark, texts, 16), strict=True):
        assert " ".join(chunks) == normalise_text(text)
        assert max(chunk.count(" ") for chunk in chunks) < 128
        assert len(chunks) <= normalise_text(text).count(" ") / 2 + 2


def test_insertion_changes_only_nearby_chunks(spark):
    text = prose(0, 3000)
    before, after = collect_chunks(spark, [text, f"a few more words {text}"], 32)
    assert len(before) > 40 and len(set(before) - set(after)) <= 2


@pytest.mark.parametrize("identifier_digits", [24, 1], ids=["usual", "colliding"])
def test_duplicate_groups_match_full_text_comparison(
    spark, as_if_large, rows, identifier_digits
):
    actual = find_exact_duplicates(documents(spark, rows), 16, identifier_digits)
    assert_same_rows(actual.drop("recipe", "key"), expected_duplicate_groups(rows))


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_keeps_one_unmodified_row_per_group(
    spark, as_if_large, monkeypatch, rows, broadcast_keys
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_KEYS", broadcast_keys)
    docs = documents(spark, rows)
    deduped = drop_exact_copies(docs)
    assert deduped.columns == docs.columns and set(to_tuples(deduped)) <= set(
        to_tuples(docs)
    )
    assert_same_rows(
        deduped.select("doc_id"),
        [row[:1] for row in expected_duplicate_groups(rows) if row[3]],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_copies(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_sql_without_python_udfs(
    spark, sample_folder, stored_plans
):
    actual = queries.exact_copies(spark, sample_folder)
    assert_matches_sql(actual, sql.EXACT_DUPLICATES_SQL, sample_folder)
    plans = "".join([*stored_plans, get_physical_plan(actual)])
    assert not re.search("Python|Arrow", plans)
    assert (
        len(re.findall(r"FileScan.*\btext#", plans))
        == plans.count("regexp_replace")
        == 1
    )
