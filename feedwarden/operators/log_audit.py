"""Audit the drift log against the registry."""

from pyspark.sql import DataFrame

from feedwarden.functions.drift import affected_field, split_rename_label
from feedwarden.functions.field_lists import types_by_name
from feedwarden.functions.text import first_matching_label, is_in
from feedwarden.operators.frames import (
    get_last_per_key,
    project,
    union_by_name,
    aggregate_by,
)
from feedwarden.operators.ordering import with_previous
from feedwarden.operators.registry import (
    get_active_contracts,
    get_latest_rows,
    with_fields,
)
from feedwarden.operators.skew import skew_aware_join
from feedwarden.vocabulary import DRIFT_TYPES


def join_contract_as_of(drift_log: DataFrame, registry: DataFrame) -> DataFrame:
    """Join each event to the contract version in effect when it was detected.

    This as-of join unions events and version timestamps into one timeline per vendor, so its cost
    scales with the sum of their row counts rather than the product.
    """
    released = registry.filter(
        "status IN ('ACTIVE', 'DEPRECATED') AND created_at IS NOT NULL"
    )
    release_times = released.selectExpr("vendor_id", "created_at AS at").distinct()
    events = drift_log.selectExpr(
        "event_id", "vendor_id", "drift_type", "field_name", "detected_at AS at"
    )
    timeline = with_previous(
        union_by_name([events, release_times]),
        ["vendor_id"],
        ["at", "event_id"],
        "IF(event_id IS NULL, at, NULL)",
        "created_at",
    )
    version_keys = ["vendor_id", "created_at"]
    contracts = with_fields(get_latest_rows(released, version_keys))
    return project(
        skew_aware_join(
            timeline.filter("event_id IS NOT NULL"),
            project(contracts, *version_keys, "version", types=types_by_name("fields")),
            version_keys,
            "left",
            spread_by="event_id",
        ),
        "event_id",
        "vendor_id",
        "field_name",
        contract_version="version",
        contract_created_at="created_at",
        declared_type=f"try_element_at(types, {affected_field('drift_type', 'field_name')})",
    )


def find_unapplied_heals(drift_log: DataFrame, registry: DataFrame) -> DataFrame:
    """Return accepted changes not reflected in the active contract, excluding superseded ones."""
    output_columns = [
        "event_id",
        "vendor_id",
        "drift_type",
        "field_name",
        "resolution_status",
    ]
    accepted = drift_log.filter(
        f"resolution_status IN ('AUTO_HEALED', 'APPROVED') AND {is_in('drift_type', DRIFT_TYPES)}"
    )
    names_expr = f"IF(drift_type = 'column_rename', {split_rename_label('field_name')}, array(field_name))"
    changes = project(
        accepted, *output_columns, "detected_at", "new_type", names=names_expr
    )
    field_changes = changes.selectExpr("*", "explode(array_distinct(names)) AS name")
    latest_field_changes = get_last_per_key(
        field_changes, ["vendor_id", "name"], ["detected_at", "event_id"]
    )
    effective_changes = aggregate_by(
        latest_field_changes, changes.columns, names_won="count(*)"
    ).filter("names_won = size(array_distinct(names))")

    contracts = project(
        get_active_contracts(registry), "vendor_id", types=types_by_name("fields")
    )
    current_type = "try_element_at(types, element_at(names, -1))"
    problem = first_matching_label(
        {
            "no_contract": "types IS NULL",
            "still_present": (
                "drift_type IN ('dropped_column', 'column_rename')"
                " AND map_contains_key(types, names[0])"
            ),
            "field_missing": f"drift_type != 'dropped_column' AND {current_type} IS NULL",
            "type_differs": (
                f"drift_type IN ('type_change', 'new_column') AND upper(new_type) != {current_type}"
            ),
        }
    )
    joined = skew_aware_join(
        effective_changes, contracts, ["vendor_id"], "left", spread_by="event_id"
    )
    return project(joined, *output_columns, problem=problem).filter(
        "problem IS NOT NULL"
    )
