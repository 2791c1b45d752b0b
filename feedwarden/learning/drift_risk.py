"""A model trained on the run history to predict which vendors will drift in the coming week."""

from pyspark.sql import DataFrame

from feedwarden.functions.times import utc_day
from feedwarden.learning.logistic import Classifier
from feedwarden.operators.frames import (
    project,
    aggregate_by,
    with_columns,
    with_global_aggregates,
)
from feedwarden.operators.run_audit import get_vendor_runs
from feedwarden.scratch import materialize

FEATURES = {
    "drift_log_odds": "floor(10 * ln((past_drifts + 0.5) / (past_runs - past_drifts + 5))) / 10",
    "recent_drifts": "least(recent_drifts, 3)",
    "recent_runs": "least(recent_runs, 7)",
}


def predict_drift_risk(run_audit: DataFrame) -> DataFrame:
    """Return each vendor's predicted ``risk`` and actual ``drifted`` label for the latest week.

    Weeks are numbered backwards from the latest, week 0. Each earlier week is a training example
    with features computed from the weeks before it. Week 0 is held out and contributes neither
    features nor training labels.
    """
    examples = materialize(_build_weekly_examples(run_audit))
    classifier = Classifier.fit(examples.filter("target_week > 0"), FEATURES, "drifted")
    holdout_df = examples.filter("target_week = 0")
    return project(holdout_df, "vendor_id", "drifted", risk=classifier.probability)


def _build_weekly_examples(run_audit: DataFrame) -> DataFrame:
    runs_with_vendor = run_audit.filter("vendor_id IS NOT NULL")
    runs = with_global_aggregates(
        get_vendor_runs(run_audit), runs_with_vendor, last_day=utc_day("max(run_at)")
    )
    weekly_counts = aggregate_by(
        with_columns(runs, week="datediff(last_day, day) DIV 7"),
        ["vendor_id", "week"],
        runs="count(*)",
        drifts="count_if(drift_detected)",
    )
    return aggregate_by(
        with_columns(weekly_counts, target_week="explode(sequence(0, week))"),
        ["vendor_id", "target_week"],
        drifted="sum(IF(week = target_week, drifts, 0)) > 0",
        past_runs="sum(IF(week > target_week, runs, 0))",
        past_drifts="sum(IF(week > target_week, drifts, 0))",
        recent_runs="sum(IF(week = target_week + 1, runs, 0))",
        recent_drifts="sum(IF(week = target_week + 1, drifts, 0))",
    ).filter("past_runs > 0")
