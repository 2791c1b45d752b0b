"""Test text statistics against a reference, and boosted trees for monotonicity and accuracy."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedwarden.llm.boosting import BoostingConfig, fit_forest
from feedwarden.llm.corpus import DOCUMENTS, LABELS
from feedwarden.llm.quality import drop_low_quality, fit_quality_model, score_quality
from feedwarden.llm.text_statistics import text_counts
from tests.llm.corpora import WORD_PATTERN, documents, make_edge_case_rows, prose
from tests.support import assert_same_rows, make_dataframe, to_tuples


def expected_quality_counts(text: str | None) -> dict[str, int]:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_distinct_words": len(set(words)),
        "n_top_word": max(Counter(words).values(), default=0),
    }


def fails_quality_filter(text: str | None) -> bool:
    counts = expected_quality_counts(text)
    return (
        counts["n_words"] < 10
        or 100 * counts["n_repeat_words"] > 20 * counts["n_words"]
    )


TEXT_FRAGMENTS = st.lists(
    st.sampled_from(["a ", "a ", "b ", "é#\n", "\n", " \t", " "]), max_size=60
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXT_FRAGMENTS.map("".join) | st.text(), min_size=1, max_size=6))
def test_text_counts_match_reference(texts):
    actual = text_counts(pa.array(["skipped", *texts])[1:])
    for row, text in enumerate(texts):
        expected = expected_quality_counts(text)
        assert {name: actual[name][row] for name in expected} == expected


@pytest.mark.parametrize("direction", [1, -1])
def test_score_is_monotonic_in_constrained_feature(direction):
    rng = np.random.default_rng(0)
    features = rng.random((2000, 2))
    trend = direction * (features[:, 0] - 0.5) + 0.4 * np.sin(20 * features[:, 0])
    labels = (trend + features[:, 1] > 0.5).astype(int)
    grid = np.stack(np.meshgrid(np.linspace(-1, 2, 300), np.linspace(0, 1, 20)), -1)

    def compute_score_deltas(constraints):
        scores = fit_forest(features, labels, constraints).probability(
            grid.reshape(-1, 2)
        )
        return direction * np.diff(scores.reshape(20, 300))

    assert compute_score_deltas([0, 0]).min() < -0.05
    assert (
        compute_score_deltas([direction, 0]).min() >= -1e-12
        and compute_score_deltas([direction, 0]).max() > 0.05
    )


def test_vectorised_scoring_matches_tree_traversal():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 6, (400, 3)).astype(float)
    labels = (features[:, 0] > 1) ^ (features[:, 1] > 3)
    forest = fit_forest(
        features, labels.astype(int), [0, 0, 0], BoostingConfig(trees=15)
    )

    def get_leaf_value(row, node):
        while forest.children[node, 0] != node:
            node = forest.children[
                node, int(row[forest.feature[node]] > forest.threshold[node])
            ]
        return forest.value[node]

    margins = np.array(
        [
            forest.bias + sum(get_leaf_value(row, r) for r in forest.roots)
            for row in features
        ]
    )
    assert forest.probability(features) == pytest.approx(1 / (1 + np.exp(-margins)))
    assert ((margins > 0) == labels).all()


def test_model_rejects_low_quality_documents_that_pass_heuristics(spark):
    def make_noisy_text(seed):
        rng = random.Random(seed)
        return " ".join(word + rng.choice("#$%") * 3 for word in prose(seed).split())

    rows = [(n, make_noisy_text(n) if n % 4 == 0 else prose(n)) for n in range(200)]
    label_rows = [(n, int(n % 4 > 0), 0) for n in range(120)]
    labels = make_dataframe(
        spark,
        LABELS.schema,
        [*label_rows, *label_rows[:9], (None, 0, 0), (130, None, None)],
    )
    docs = documents(spark, rows)
    assert not any(fails_quality_filter(text) for _, text in rows)
    filtered = drop_low_quality(
        docs, fit_quality_model(docs, labels, max_training_rows=80)
    )
    assert_same_rows(filtered, docs.filter("doc_id % 4 > 0"))


@pytest.mark.parametrize("labels", [[], [(9005, 0, 0), (9006, 0, 0), (77, 1, 0)]])
def test_falls_back_to_heuristics_without_both_label_classes(spark, labels):
    rows = [
        *make_edge_case_rows(),
        (1, "a b c d e " * 2 + prose(1, 40)),
        (2, "a b c d e " * 2 + prose(1, 39)),
    ]
    docs = documents(spark, rows)
    scored = score_quality(
        docs, fit_quality_model(docs, make_dataframe(spark, LABELS.schema, labels))
    )
    assert_same_rows(
        scored.select("doc_id", *expected_quality_counts(""), "base_failed", "kept"),
        [
            (
                n,
                *expected_quality_counts(text).values(),
                fails_quality_filter(text),
                not fails_quality_filter(text),
            )
            for n, text in rows
        ],
    )
    assert [fails_quality_filter(text) for _, text in rows[-2:]] == [False, True]


def test_empty_corpus_returns_no_rows(spark):
    docs = documents(spark, [])
    model = fit_quality_model(docs, make_dataframe(spark, LABELS.schema, [(1, 1, 0)]))
    assert (
        score_quality(docs, model).isEmpty() and drop_low_quality(docs, model).isEmpty()
    )


def test_held_out_accuracy_on_the_sample_corpus(spark, test_data):
    docs, labels = (
        table.load(spark, f"{test_data}/sf0.1") for table in (DOCUMENTS, LABELS)
    )
    model = fit_quality_model(docs, labels.filter("crc32(string(doc_id)) % 5 > 0"))
    scored = score_quality(docs, model).join(labels, "doc_id").filter("NOT base_failed")
    is_correct = [
        predicted == label
        for doc_id, predicted, label in to_tuples(
            scored.select("doc_id", "kept", "quality")
        )
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    assert len(is_correct) > 500 and sum(is_correct) / len(is_correct) >= 0.99
