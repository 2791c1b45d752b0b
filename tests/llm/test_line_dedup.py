"""Test the minimal perfect hash and compare index-based line deduplication with exact counts."""

from collections import defaultdict

import numpy as np
import pytest

from feedwarden.llm import line_dedup, queries, sql
from feedwarden.llm.line_dedup import (
    MAX_LOADED_BYTES,
    build_line_index,
    drop_repeated_lines,
)
from feedwarden.llm.perfect_hash import PerfectHash, build_shard
from tests.llm.corpora import (
    ascii_lower,
    assert_matches_sql,
    documents,
    make_edge_case_rows,
    prose,
)
from tests.support import assert_same_rows, get_physical_plan

PARAMETRIZE_LOAD_LIMIT = pytest.mark.parametrize(
    "limit", [MAX_LOADED_BYTES, 0], ids=["in place", "at shards"]
)


def expected_deduplicated_rows(rows, counted=None):
    def normalise_line(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    ids_by_line = defaultdict(set)
    for doc_id, text in counted or rows:
        for line in (text or "").split("\n"):
            ids_by_line[normalise_line(line)].add(-np.inf if doc_id is None else doc_id)
    keep_ids = {
        key: max(ids)
        for key, ids in ids_by_line.items()
        if len(key) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if keep_ids.get(normalise_line(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


@pytest.fixture
def rows():
    footer = "All rights are reserved here."
    min_length_line = "é" * 20
    two_doc_line = "A line of two documents"
    return [
        *((n, f"{prose(n % 150, 30)}\n{footer}") for n in range(400)),
        (401, f" \t{footer.upper()}\r\n\n{footer}\n"),
        (402, footer),
        (403, f" {footer}\n{two_doc_line}\n{two_doc_line}"),
        (9999, f"{footer}\n{two_doc_line}\n{footer}"),
        *(
            (n, f"{min_length_line}\n{min_length_line[1:]}")
            for n in (500, 501, 501, 502)
        ),
        (503, min_length_line.upper()),
        (None, footer),
        *make_edge_case_rows(),
    ]


def test_perfect_hash_is_minimal_and_uses_under_four_bits_per_key():
    sizes = [1, 2, 65, 20_000]
    keys = np.random.default_rng(0).integers(0, 2**64, (sum(sizes), 2), np.uint64)
    keys[-500:, 0] = 7
    shards = np.repeat(np.arange(len(sizes)), sizes)
    levels, words = zip(
        *(build_shard(keys[shards == shard]) for shard in range(len(sizes)))
    )
    slots = PerfectHash(levels, np.concatenate(words)).slots(shards, keys)
    assert sorted(slots) == list(range(len(keys)))
    assert words[-1].nbytes * 8 < 4 * sizes[-1]


@PARAMETRIZE_LOAD_LIMIT
def test_index_lookup_matches_exact_line_counts(
    spark, as_if_large, monkeypatch, rows, limit
):
    monkeypatch.setattr(line_dedup, "PROBES_PER_TASK", 100)
    docs = documents(spark, rows)
    index = build_line_index(docs, keys_per_shard=200)
    assert index.shard_count > 8
    assert_same_rows(
        drop_repeated_lines(docs, index, max_loaded_bytes=limit),
        expected_deduplicated_rows(rows),
    )


@PARAMETRIZE_LOAD_LIMIT
def test_fingerprints_prevent_false_matches_on_unindexed_lines(spark, rows, limit):
    indexed_rows = [(n, "All rights are reserved here.") for n in range(3)]
    index = build_line_index(documents(spark, indexed_rows))
    actual = drop_repeated_lines(documents(spark, rows), index, max_loaded_bytes=limit)
    assert_same_rows(actual, expected_deduplicated_rows(rows, counted=indexed_rows))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_empty_index_drops_no_lines(spark, rows):
    assert_same_rows(
        drop_repeated_lines(documents(spark, rows)), expected_deduplicated_rows(rows)
    )


def test_sample_corpus_matches_sql_without_joins(spark, sample_folder, stored_plans):
    actual = queries.repeated_lines(spark, sample_folder)
    assert_matches_sql(actual, sql.REPEATED_LINES_SQL, sample_folder)
    assert "Join" not in "".join([*stored_plans, get_physical_plan(actual)])
