"""Tests for the ML models: holdout performance, label leakage and model persistence."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from feedwarden.jobs import marts
from feedwarden.learning import decisions
from feedwarden.learning.drift_risk import predict_drift_risk
from feedwarden.learning.logistic import Classifier
from feedwarden.plans import history
from feedwarden.sources.tables import DRIFT_LOG, RUN_AUDIT
from tests.expectations import load_tables
from tests.support import make_dataframe, to_tuples, write_rows

OPPOSITE_STATUS = {"APPROVED": "REJECTED", "REJECTED": "APPROVED"}


@pytest.fixture(scope="module")
def folder(test_data):
    return str(test_data / "sf0.1")


def area_under_curve(labeled_scores):
    negatives = sorted(score for label, score in labeled_scores if not label)
    positives = [score for label, score in labeled_scores if label]
    doubled_u_statistic = sum(
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in positives
    )
    return doubled_u_statistic / 2 / len(positives) / len(negatives)


def held_out(folder):
    log = load_tables(folder).log
    return {
        e.event_id: e
        for e in log
        if e.detected_at >= log[-1].detected_at - timedelta(days=21)
    }


def write_log_with_statuses(folder, tmp_path, overrides):
    """Write a copy of the drift log with per-event status overrides and return its folder."""
    rows = [
        (
            vars(e)
            | {"resolution_status": overrides.get(e.event_id, e.resolution_status)}
        ).values()
        for e in load_tables(folder).log
    ]
    write_rows(DRIFT_LOG, rows, DRIFT_LOG.inside(tmp_path))
    return str(tmp_path)


def test_approval_model_predicts_holdout_without_leakage(spark, folder, tmp_path):
    holdout_statuses = {
        k: e.resolution_status
        for k, e in held_out(folder).items()
        if e.resolution_status in OPPOSITE_STATUS
    }
    pending_ids = {
        e.event_id
        for e in load_tables(folder).log
        if e.resolution_status == "PENDING_APPROVAL"
    }
    rows = sorted(to_tuples(history.approval_likelihood(spark, folder)))
    splits = dict.fromkeys(holdout_statuses, "test") | dict.fromkeys(
        pending_ids, "pending"
    )
    assert [row[:2] for row in rows] == sorted(splits.items())
    labeled_scores = [
        (holdout_statuses[key] == "APPROVED", score)
        for key, _, score in rows
        if key in holdout_statuses
    ]
    assert area_under_curve(labeled_scores) > 0.75

    flipped_folder = write_log_with_statuses(
        folder,
        tmp_path,
        {key: OPPOSITE_STATUS[status] for key, status in holdout_statuses.items()},
    )
    assert sorted(to_tuples(history.approval_likelihood(spark, flipped_folder))) == rows


def test_auto_heal_model_predicts_holdout_without_leakage(spark, folder, tmp_path):
    rows = sorted(to_tuples(history.auto_heal_classifier(spark, folder)))
    labels = {
        (key, e.resolution_status == "AUTO_HEALED")
        for key, e in held_out(folder).items()
    }
    assert {row[:2] for row in rows} == labels
    assert area_under_curve([row[1:] for row in rows]) > 0.9

    masked_folder = write_log_with_statuses(
        folder, tmp_path, dict.fromkeys(held_out(folder), "REJECTED")
    )
    rescored_rows = sorted(
        to_tuples(history.auto_heal_classifier(spark, masked_folder))
    )
    assert [row[2] for row in rescored_rows] == [row[2] for row in rows]


def test_drift_risk_model_predicts_holdout_week_without_leakage(spark, folder):
    runs = [
        run
        for run in load_tables(folder).rows("run_audit")
        if run.vendor_id and run.run_at
    ]
    holdout_start = max(run.run_at for run in runs).date() - timedelta(days=6)
    holdout_runs = [run for run in runs if run.run_at.date() >= holdout_start]
    drifted_vendors = {run.vendor_id for run in holdout_runs if run.drift_detected}
    known_vendors = {run.vendor_id for run in runs if run.run_at.date() < holdout_start}

    rows = sorted(to_tuples(history.vendor_drift_risk(spark, folder)))
    assert {row[:2] for row in rows} == {
        (vendor, vendor in drifted_vendors) for vendor in known_vendors
    }
    assert area_under_curve([row[1:] for row in rows]) > 0.65

    for run in holdout_runs:
        run.drift_detected, run.records_processed = not run.drift_detected, 0
    rescored_df = predict_drift_risk(
        make_dataframe(spark, RUN_AUDIT.schema, [vars(run).values() for run in runs])
    )
    assert [row[2] for row in sorted(to_tuples(rescored_df))] == [
        row[2] for row in rows
    ]


@pytest.mark.parametrize(
    "query", [history.approval_likelihood, history.auto_heal_classifier]
)
def test_scores_default_to_half_for_single_class_data(
    spark, sample_folder, tmp_path, query
):
    all_approved = dict.fromkeys(
        (e.event_id for e in load_tables(sample_folder).log), "APPROVED"
    )
    single_class_folder = write_log_with_statuses(sample_folder, tmp_path, all_approved)
    assert {row[2] for row in to_tuples(query(spark, single_class_folder))} == {0.5}


@pytest.mark.parametrize(
    "query",
    [
        history.approval_likelihood,
        history.auto_heal_classifier,
        history.vendor_drift_risk,
    ],
)
def test_edge_case_rows_get_valid_probabilities(spark, awkward_folder, query):
    scores = [row[2] for row in to_tuples(query(spark, awkward_folder))]
    assert scores and all(0 <= score <= 1 for score in scores)


def test_reloaded_model_scores_match_trained_model(spark, sample_folder, tmp_path):
    expected_df = marts.train_auto_heal_model(
        spark, DRIFT_LOG.inside(sample_folder), str(tmp_path)
    )
    loaded_model = Classifier.load(
        decisions.AUTO_HEAL_FEATURES, f"{tmp_path}/auto_heal_model"
    )
    examples_df = decisions.build_auto_heal_examples(
        DRIFT_LOG.load(spark, sample_folder)
    )
    assert sorted(
        to_tuples(decisions.score_auto_heal(examples_df, loaded_model))
    ) == sorted(to_tuples(expected_df))


def test_saved_model_scores_pending_events(spark, sample_folder, tmp_path):
    log_path = DRIFT_LOG.inside(sample_folder)
    model_path = f"{tmp_path}/trained/approval_model"
    original_df = marts.train_approval_model(spark, log_path, f"{tmp_path}/trained")
    rescored_df = marts.score_pending_approvals(
        spark, log_path, model_path, f"{tmp_path}/scored"
    )
    assert sorted(to_tuples(rescored_df)) == sorted(
        to_tuples(original_df.filter("split = 'pending'").drop("split"))
    )
