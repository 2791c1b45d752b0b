"""Test near-duplicate groups against all-pairs comparison, and min-max signature statistics."""

from itertools import combinations

import numpy as np
import pytest

from feedwarden.llm import near_dedup, queries
from feedwarden.llm.corpus import DOCUMENTS
from feedwarden.llm.minmax import LshBanding
from feedwarden.llm.near_dedup import (
    SimilarityConfig,
    drop_near_copies,
    find_near_duplicates,
)
from tests.llm.corpora import (
    WORD_PATTERN,
    ascii_lower,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    prose,
)
from tests.support import assert_same_rows, to_tuples


def expected_components(rows, width, threshold_pct):
    def make_shingles(words):
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }

    ids, texts = zip(*sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)))
    shingle_sets = [
        make_shingles(WORD_PATTERN.findall(ascii_lower(text or ""))) for text in texts
    ]
    labels = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted([labels[i], labels[j]])
            labels = (
                [low if label == high else label for label in labels]
                if low < high
                else labels
            )
    return [
        (ids[i], len(shingle_sets[i]), ids[root], root == i)
        for i, root in enumerate(labels)
    ]


def make_text_variants(num_variants: int) -> list[str]:
    """Generate variants of one text, many of which have few or no near duplicates."""
    return [
        apply_random_edits(prose("crowd", 150), n, 1 + n % 6)
        for n in range(num_variants)
    ]


def test_minmax_estimate_is_unbiased_with_lower_variance_than_minhash():
    rng = np.random.default_rng(0)
    pools = [rng.integers(0, 2**64, 4, np.uint64) for _ in range(4000)]
    hash_sets = [pool[:3] for pool in pools], [pool[1:] for pool in pools]
    (left_min, left_max), (right_min, right_max) = map(
        LshBanding(bands=16, permutations=1).signatures, hash_sets
    )
    minmax_estimates = np.hstack([left_min == right_min, left_max == right_max])[
        :, ::2
    ].mean(axis=1)
    minhash_estimates = (left_min == right_min).mean(axis=1)
    assert minmax_estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert minmax_estimates.var() < 0.8 * minhash_estimates.var()


def test_pairs_at_threshold_share_an_lsh_bucket():
    rng = np.random.default_rng(1)
    pools = [rng.integers(0, 2**64, 200, np.uint64) for _ in range(3000)]
    banding = LshBanding.finding(0.85)
    collisions = banding.buckets([p[:185] for p in pools]) == banding.buckets(
        [p[15:] for p in pools]
    )
    assert collisions.any(axis=1).all() and collisions.mean() == pytest.approx(
        0.85**6, abs=0.01
    )


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_duplicate_groups_match_all_pairs_comparison(
    spark, as_if_large, width, percent
):
    numbered_words = [f"w{n}" for n in range(400)]
    texts = [
        *make_text_variants(250),
        *(" ".join(numbered_words[start : start + 100]) for start in range(0, 300, 7)),
        *(f"{prose('shared', 120)} {prose(n, 5 + n % 30)}" for n in range(80)),
        *(
            " ".join(f"t{n}" for n in range(size + width - 1))
            for size in (100, percent)
        ),
        *(
            " ".join(f"u{n}" for n in range(size + width - 1))
            for size in (100, percent - 1)
        ),
        *[prose("copied")] * 150,
        *["Two words", "two\n WORDS", "words two", "two", "É", "é"],
    ]
    rows = [
        *zip(np.random.default_rng(2).permutation(len(texts)).tolist(), texts),
        *make_edge_case_rows(),
    ]
    actual = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(width, percent / 100)
    )
    assert_same_rows(actual.drop("key"), expected_components(rows, width, percent))


def test_comparison_count_is_linear_in_cluster_size(spark, monkeypatch):
    pair_counts = []
    original_confirm = near_dedup._confirmed

    def count_and_confirm(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", count_and_confirm)
    find_near_duplicates(
        documents(spark, enumerate(make_text_variants(3000))), SimilarityConfig(3, 0.85)
    )
    assert sum(pair_counts) < 20 * 3000


def test_keeps_one_unmodified_row_per_group(spark):
    rows = [*enumerate(make_text_variants(30)), *make_edge_case_rows()]
    docs = documents(spark, rows)
    deduped = drop_near_copies(docs)
    assert deduped.columns == docs.columns and set(to_tuples(deduped)) <= set(
        to_tuples(docs)
    )
    assert_same_rows(
        deduped.select("doc_id"),
        [r[:1] for r in expected_components(rows, 5, 80) if r[3]],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_copies(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_all_pairs_comparison(spark, sample_folder):
    rows = to_tuples(DOCUMENTS.load(spark, sample_folder).select("doc_id", "text"))
    assert_same_rows(
        queries.near_copies(spark, sample_folder), expected_components(rows, 3, 85)
    )
