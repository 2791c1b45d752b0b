"""Test language identification on held-out texts, unknown scripts and edge-case rows."""

import numpy as np
import pytest

from feedwarden.llm import queries
from feedwarden.llm.corpus import DOCUMENTS
from feedwarden.llm.language import fit_language_model, identify_languages
from tests.llm.corpora import documents, make_edge_case_rows, prose
from tests.support import assert_same_rows, to_tuples

# Two synthetic languages; the second is written in two scripts.
LANGUAGE_SYLLABLES = [
    ("aa", "ta ren mo li sun"),
    ("bb", "sch ei gut zw ach"),
    ("bb", "жи ло пра ст ву"),
]


def make_documents(doc_ids):
    specs = ((n, *LANGUAGE_SYLLABLES[n % 3]) for n in doc_ids)
    return [
        (n, prose(n, 10 + n % 60, syllables), lang, None)
        for n, lang, syllables in specs
    ]


@pytest.fixture(scope="module")
def training(spark):
    unusable_rows = [
        (900, None, "cc", None),
        (901, "12 34", "dd", None),
        (902, "σπίτι", None, None),
    ]
    return documents(
        spark, [*make_documents(range(300)), *make_documents([7] * 5), *unusable_rows]
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, examples_per_language=80)


def test_fits_separate_centroids_per_script(spark, model):
    assert set(model.languages) == {"aa", "bb"} and model.languages.count("bb") > 1
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-3)
    rows = make_documents(range(1000, 1090))
    predictions = identify_languages(documents(spark, rows), model)
    assert_same_rows(
        predictions.select("doc_id", "language"), [(row[0], row[2]) for row in rows]
    )
    assert predictions.selectExpr("avg(score)").first()[0] > 0.85


def test_rejects_unknown_language(spark, model):
    texts = [prose(1, 50, "αλ φα βη τα"), prose(2, 50, "qu xy bo fj kp")]
    predictions = identify_languages(documents(spark, enumerate(texts)), model)
    assert (
        to_tuples(predictions.selectExpr("nearest != 'und' AS a", "language"))
        == [(True, "und")] * 2
    )


def test_model_is_independent_of_partitioning(training, model):
    refitted_model = fit_language_model(
        training.repartition(5), examples_per_language=80
    )
    assert np.array_equal(refitted_model.centroids, model.centroids)


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [
        *make_edge_case_rows(),
        (1, "123 !? 😀 ² _ ́"),
        (2, "x"),
        (3, "1 " * 50_000 + "日"),
    ]
    predictions = identify_languages(documents(spark, rows), model)
    assert_same_rows(
        predictions.selectExpr(
            "doc_id", "nearest != 'und' AS known", "score BETWEEN 0 AND 1 AS valid"
        ),
        [(n, any(map(str.isalpha, text or "")), True) for n, text in rows],
    )


def test_empty_model_predicts_undetermined(spark):
    empty_docs = documents(spark, [])
    empty_model = fit_language_model(empty_docs)
    assert identify_languages(empty_docs, empty_model).isEmpty()
    predictions = identify_languages(documents(spark, [(1, "words")]), empty_model)
    assert to_tuples(predictions) == [(1, "und", 0.0, True, "und")]


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="centroids"):
        fit_language_model(
            documents(spark, [(n, "text", f"l{n}", None) for n in range(300)])
        )


def test_holdout_accuracy_on_sample_corpus(spark, sample_folder):
    predictions = queries.language_predictions(spark, sample_folder).filter("held_out")
    labelled = predictions.join(DOCUMENTS.load(spark, sample_folder), "doc_id")
    count, accuracy = labelled.selectExpr(
        "count(*)", "avg(int(lang_pred = lang))"
    ).first()
    assert count > 150 and accuracy >= 0.98
