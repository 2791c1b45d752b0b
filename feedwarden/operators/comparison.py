"""Classify the differences between two schemas as drift events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedwarden.functions import drift
from feedwarden.functions.text import first_matching_label
from feedwarden.operators.frames import with_columns
from feedwarden.operators.ordering import with_position
from feedwarden.operators.skew import with_group_aggregates

EVENT_COLUMNS = [
    "event_seq",
    "drift_type",
    "field_name",
    "old_type",
    "new_type",
    "severity",
    "is_safe_to_auto_heal",
]

_IS_DROPPED = "old_type IS NOT NULL AND new_type IS NULL"
_IS_ADDED = "old_type IS NULL AND new_type IS NOT NULL"


def classify_drift(differences: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add :data:`EVENT_COLUMNS` to the fields that differ between each key's two schemas.

    Each input row has a ``field_name``, an ``old_type`` and a ``new_type``; the type is null on the
    side that lacks the field. A row with a null field name represents the whole comparison and
    passes through unclassified. ``subject`` and ``new_name`` are the field's old and new names.

    A dropped field and an added field form a rename if they are the only two of their type.
    Ambiguous cases stay separate drops and additions, because a false match would hide a dropped
    column. The number of differing fields is unbounded, e.g. when a vendor uses IDs as keys.
    """
    counted = with_group_aggregates(
        differences,
        [*keys, "coalesce(old_type, new_type)"],
        spread_by="field_name",
        dropped=f"count_if({_IS_DROPPED})",
        added=f"count_if({_IS_ADDED})",
        new_name=f"max(IF({_IS_ADDED}, field_name, NULL))",
    )
    paired = with_columns(counted, is_paired="dropped = 1 AND added = 1").drop(
        "dropped", "added"
    )
    drift_type = first_matching_label(
        {
            "type_change": "old_type != new_type",
            "new_column": _IS_ADDED,
            "column_rename": "is_paired",
            "dropped_column": _IS_DROPPED,
        }
    )
    classified = with_columns(
        paired.filter(f"NOT (is_paired AND {_IS_ADDED})"), drift_type=drift_type
    )
    is_rename = "drift_type = 'column_rename'"
    order_by = ["field_name IS NULL", drift.drift_type_rank("drift_type"), "field_name"]
    events = with_columns(
        with_position(classified, keys, order_by, "event_seq"),
        event_seq="IF(field_name IS NULL, NULL, event_seq)",
        subject="field_name",
        new_name=f"IF({is_rename}, new_name, field_name)",
        field_name=f"IF({is_rename}, {drift.format_rename_label('field_name', 'new_name')}, field_name)",
        new_type=f"IF({is_rename}, old_type, new_type)",
        severity=drift.severity("drift_type", "old_type", "new_type"),
    )
    return with_columns(events, is_safe_to_auto_heal="severity = 'LOW'").drop(
        "is_paired"
    )
