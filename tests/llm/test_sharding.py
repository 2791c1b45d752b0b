"""Test that shards are evenly balanced and label propagation co-locates linked documents."""

import random
import re
import zlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedwarden.llm import queries
from feedwarden.llm.corpus import DOCUMENTS
from feedwarden.llm.sharding import assign_shards, allocate_moves, write_shards
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_same_rows, make_dataframe, get_physical_plan, to_tuples


def collect_balanced_shards(assignments, num_shards: int) -> dict:
    """Assert that shards are balanced and slots are contiguous, then return each document's shard."""
    rows = to_tuples(assignments.select("doc_id", "shard", "slot"))
    slots = [
        sorted(slot for _, row_shard, slot in rows if row_shard == shard)
        for shard in range(num_shards)
    ]
    sizes = [*map(len, slots)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert slots == [list(range(size)) for size in sizes]
    return {doc_id: shard for doc_id, shard, _ in rows}


def count_split_groups(rows, shard_by_doc_id) -> int:
    shards_by_text = defaultdict(set)
    for doc_id, text in rows:
        shards_by_text[text].add(shard_by_doc_id[doc_id])
    return sum(len(shards) > 1 for shards in shards_by_text.values())


SHARD_MOVES = st.sampled_from([(a, b) for a in range(4) for b in range(4) if a != b])


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(SHARD_MOVES, st.integers(1, 50)),
    st.tuples(*[st.integers(0, 30)] * 4),
)
def test_allocated_moves_never_exceed_requests_or_capacity(requested, capacity):
    allocated, remaining = allocate_moves(requested, capacity)
    assert all(0 <= allocated[move] <= count for move, count in requested.items())
    for shard in range(4):
        net_inflow = sum(
            count * ((dst == shard) - (src == shard))
            for (src, dst), count in allocated.items()
        )
        assert remaining[shard] == capacity[shard] - net_inflow >= 0


def test_detects_communities_when_all_shards_are_at_capacity(spark):
    rng = random.Random(0)
    edges = [
        (n, n // 20 * 20 + rng.randrange(20)) for n in range(400) for _ in range(4)
    ]
    links = make_dataframe(spark, "a BIGINT, b BIGINT", [*edges, (1, 5000), (None, 2)])
    docs = documents(spark, [(n, f"text {n}") for n in range(400)])
    shard_by_doc_id = collect_balanced_shards(assign_shards(docs, 4, links=links), 4)
    edge_cut_ratio = sum(
        shard_by_doc_id[a] != shard_by_doc_id[b] for a, b in edges
    ) / len(edges)
    assert edge_cut_ratio < 0.25, "dealing at random cuts 0.75"


def test_oversized_duplicate_group_fills_most_of_one_shard(spark, as_if_large):
    rows = [
        (n, "hot" if n % 3 == 0 else f"text {n // 3 if n < 150 else n}")
        for n in range(600)
    ]
    shard_by_doc_id = collect_balanced_shards(
        assign_shards(documents(spark, rows), 6), 6
    )
    hot_key_shards = [shard_by_doc_id[n] for n, text in rows if text == "hot"]
    assert (
        max(map(hot_key_shards.count, range(6))) >= 70
        and count_split_groups(rows, shard_by_doc_id) <= 2
    )


def test_edge_case_rows_are_preserved_and_written_by_shard(spark, tmp_path):
    docs = documents(spark, make_edge_case_rows())
    assignments = assign_shards(docs, 5, max_passes=2)
    collect_balanced_shards(assignments, 5)
    assert_same_rows(assignments.drop("shard", "slot"), docs.drop("shard", "slot"))
    output = assignments.select("doc_id", "text", "slot", "shard")
    write_shards(output, f"{tmp_path}/shards", rows_per_file=2)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/shards"), output)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_documents_than_shards(spark, count):
    docs = documents(spark, [(n, "same") for n in range(count)])
    assert len(collect_balanced_shards(assign_shards(docs, 24), 24)) == count


def test_shards_sample_corpus_without_split_groups_or_python_udfs(
    spark, sample_folder, stored_plans
):
    assignments = queries.shard_assignment(spark, sample_folder)
    rows = to_tuples(DOCUMENTS.load(spark, sample_folder).select("doc_id", "text"))
    assert count_split_groups(rows, collect_balanced_shards(assignments, 24)) == 0
    assert_same_rows(
        assignments.drop("shard", "slot"),
        [
            (n, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
            for n, text in rows
        ],
    )
    assert not re.search(
        "Python|Arrow", "".join([*stored_plans, get_physical_plan(assignments)])
    )
