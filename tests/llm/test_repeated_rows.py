"""Test skew handling: duplicates that dominate a corpus must not all land in one partition."""

from collections import Counter

import pytest

from feedwarden.llm import corpus, line_dedup
from feedwarden.llm.exact_dedup import drop_exact_copies, find_exact_duplicates
from feedwarden.llm.mixing import mix_sources
from feedwarden.llm.near_dedup import drop_near_copies
from tests.support import assert_same_rows, to_tuples

ROW_COUNT = 6400
SAMPLE_LINE = "a made-up line that is long enough to count"


def mostly(spark, text: str, named_copies: int = 0):
    """Build a skewed corpus where every tenth row is unique and the rest duplicate ``text``.

    Duplicates have a null ``doc_id`` unless their row index is at most ``named_copies``.
    """
    doc_id_expr = f"IF(id % 10 = 0 OR id <= {named_copies}, id, NULL) AS doc_id"
    docs = spark.range(ROW_COUNT).selectExpr(
        doc_id_expr, f"IF(id % 10 = 0, md5(hex(id)), '{text}') AS text"
    )
    return docs.repartition(32)


def max_partition_fraction(df) -> float:
    sizes = Counter(
        row[-1] for row in to_tuples(df.selectExpr("*", "spark_partition_id()"))
    )
    return max(sizes.values()) / sizes.total()


@pytest.fixture(autouse=True)
def nothing_is_broadcast(as_if_large, monkeypatch):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_KEYS", -1)


def test_find_exact_duplicates_avoids_partition_skew(spark):
    result = find_exact_duplicates(mostly(spark, SAMPLE_LINE))
    assert max_partition_fraction(result) < 0.4
    duplicate_counts = Counter(
        to_tuples(result.filter("doc_id IS NULL").select("group_size", "kept"))
    )
    assert duplicate_counts == {(5760, True): 1, (5760, False): 5759}


def test_join_by_key_avoids_partition_skew(spark):
    keyed = mostly(spark, SAMPLE_LINE).selectExpr("*", f"{corpus.DOCUMENT_KEY} AS key")
    joined = corpus.join_by_key(keyed, keyed.select("key").distinct(), "inner", keyed)
    assert joined.count() == ROW_COUNT and max_partition_fraction(joined) < 0.4


@pytest.mark.parametrize("drop", [drop_exact_copies, drop_near_copies])
def test_deduplication_keeps_one_row_per_group(spark, drop):
    docs = mostly(spark, SAMPLE_LINE)
    assert_same_rows(drop(docs), docs.distinct())


def test_duplicates_are_sampled_independently_with_unique_shuffle_keys(spark):
    mixed = mix_sources(
        mostly(spark, SAMPLE_LINE).selectExpr("*", "'web' AS source"), epochs=1.5
    )
    assert mixed.count() == pytest.approx(1.5 * ROW_COUNT, rel=0.04)
    assert max_partition_fraction(mixed) < 0.2
    assert mixed.select("shuffle_key").distinct().count() == mixed.count()


def test_duplicate_sampling_is_independent_of_partitioning(spark):
    extra_columns = ["string(id % 3) AS source", "map('page', id % 7) AS details"]
    docs = spark.range(600).selectExpr(
        "id % 2 AS doc_id", f"'{SAMPLE_LINE}' AS text", *extra_columns
    )
    repartitioned = docs.repartition(5)
    assert to_tuples(mix_sources(docs)) == to_tuples(mix_sources(repartitioned))


@pytest.mark.parametrize(("text", "dropped"), [(SAMPLE_LINE, 5759), ("short", 0)])
def test_line_deduplication_avoids_partition_skew(spark, text, dropped):
    docs = mostly(spark, text, named_copies=2)
    cleaned = line_dedup.drop_repeated_lines(docs, max_loaded_bytes=0)
    assert max_partition_fraction(cleaned) < 0.4
    assert to_tuples(cleaned.selectExpr("count(*)", "sum(n_dropped)")) == [
        (ROW_COUNT, dropped)
    ]
