"""Models trained on the drift log to predict resolver and reviewer decisions.

Both models use a time-based train/test split: they train on events before a cutoff and are scored
on the following weeks, so accuracy can be evaluated on unseen decisions.
"""

from pyspark.sql import DataFrame

from feedwarden.learning.logistic import Classifier
from feedwarden.operators.frames import (
    project,
    aggregate_by,
    with_columns,
    with_global_aggregates,
)
from feedwarden.operators.ordering import with_preceding
from feedwarden.operators.rename_meaning import (
    tokenize_name,
    split_rename,
    word_overlap,
)
from feedwarden.operators.skew import skew_aware_join
from feedwarden.vocabulary import DRIFT_TYPES, HISTORY_LENGTH, SEVERITIES

HOLDOUT_DAYS = 21

# Number of decisions at which a vendor's approval rate has the same weight as the 0.5 prior.
_PRIOR_WEIGHT = 10

_DRIFT_ONE_HOT_FEATURES = {
    **{drift_type: f"drift_type = '{drift_type}'" for drift_type in DRIFT_TYPES},
    **{severity: f"upper(severity) = '{severity}'" for severity in SEVERITIES},
}

AUTO_HEAL_FEATURES = {
    **_DRIFT_ONE_HOT_FEATURES,
    "is_repeat": "is_repeat",
    "is_low_and_new": "upper(severity) = 'LOW' AND NOT is_repeat",
}

APPROVAL_FEATURES = {
    **_DRIFT_ONE_HOT_FEATURES,
    "is_respelling": "is_respelling",
    "vendor_goodwill": "floor(vendor_goodwill * 50) / 50",
}


def build_auto_heal_examples(drift_log: DataFrame) -> DataFrame:
    """Build labeled examples with the features available to the resolver at decision time."""
    events = drift_log.select(
        "event_id",
        "vendor_id",
        "detected_at",
        "drift_type",
        "field_name",
        "severity",
        "resolution_status",
    )
    order_by = ["detected_at", "event_id"]
    events_with_history = with_preceding(
        events, ["vendor_id"], order_by, "field_name", HISTORY_LENGTH, "recent"
    )
    return with_columns(
        _with_train_test_split(events_with_history, drift_log),
        is_repeat="array_contains(recent, field_name)",
        was_auto_healed="resolution_status = 'AUTO_HEALED'",
    )


def fit_auto_heal(examples: DataFrame) -> Classifier:
    """Fit a lightweight surrogate model for the resolver's decision to heal or escalate."""
    return Classifier.fit(
        examples.filter("is_training"), AUTO_HEAL_FEATURES, "was_auto_healed"
    )


def score_auto_heal(examples: DataFrame, classifier: Classifier) -> DataFrame:
    """Return the holdout events with their label and ``heal_probability``."""
    holdout_df = examples.filter("NOT is_training")
    return project(
        holdout_df,
        "event_id",
        "was_auto_healed",
        heal_probability=classifier.probability,
    )


def build_approval_examples(drift_log: DataFrame) -> DataFrame:
    """Build examples from escalated events with the features available before manual review.

    ``vendor_goodwill`` is a leave-one-out target encoding: the smoothed approval rate over the
    vendor's other training events. The event's own outcome is excluded to avoid label leakage.
    """
    events = with_columns(
        _with_train_test_split(drift_log, drift_log).filter(
            "resolution_status IN ('PENDING_APPROVAL', 'APPROVED', 'REJECTED')"
        ),
        is_training="is_training AND resolution_status != 'PENDING_APPROVAL'",
        was_approved="resolution_status = 'APPROVED'",
    )
    vendor_stats = aggregate_by(
        events.filter("is_training"),
        ["vendor_id"],
        decisions="count(*)",
        approvals="count_if(was_approved)",
    )
    approval_count = (
        "coalesce(approvals, 0) - CAST(is_training AND was_approved AS INT)"
    )
    decision_count = "coalesce(decisions, 0) - CAST(is_training AS INT)"
    approval_rate = f"({approval_count} + {_PRIOR_WEIGHT / 2}D) / ({decision_count} + {_PRIOR_WEIGHT})"
    name_tokens = [
        tokenize_name(f"{split_rename('field_name')}[{side}]") for side in (0, 1)
    ]
    return with_columns(
        skew_aware_join(
            events, vendor_stats, ["vendor_id"], "left", spread_by="event_id"
        ),
        vendor_goodwill=approval_rate,
        is_respelling=f"drift_type = 'column_rename' AND {word_overlap(*name_tokens)} <=> 1",
    )


def fit_approval(examples: DataFrame) -> Classifier:
    """Fit a classifier that predicts whether reviewers will approve an escalated event."""
    return Classifier.fit(
        examples.filter("is_training"), APPROVAL_FEATURES, "was_approved"
    )


def score_approval(examples: DataFrame, classifier: Classifier) -> DataFrame:
    """Return the ``pending`` and reviewed ``test`` events with their ``approval_probability``."""
    return project(
        examples.filter("NOT is_training"),
        "event_id",
        split="IF(resolution_status = 'PENDING_APPROVAL', 'pending', 'test')",
        approval_probability=classifier.probability,
    )


def _with_train_test_split(events: DataFrame, drift_log: DataFrame) -> DataFrame:
    cutoff = f"unix_micros(max(detected_at)) - {HOLDOUT_DAYS * 86_400_000_000}"
    events_with_cutoff = with_global_aggregates(events, drift_log, cutoff=cutoff)
    return with_columns(
        events_with_cutoff, is_training="unix_micros(detected_at) < cutoff"
    ).drop("cutoff")
