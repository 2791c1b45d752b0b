"""Schema evolution across contract versions, and type conflicts between vendors."""

from pyspark.sql import DataFrame

from feedwarden.functions.field_lists import types_by_name
from feedwarden.functions.text import first_matching_label, is_in, quoted
from feedwarden.functions.versions import (
    is_valid_version,
    version_sort_key,
    version_part,
)
from feedwarden.operators.comparison import classify_drift
from feedwarden.operators.frames import project, aggregate_by, with_columns
from feedwarden.operators.ordering import with_previous, with_rank
from feedwarden.operators.registry import get_latest_rows, with_fields
from feedwarden.operators.skew import skew_aware_join
from feedwarden.scratch import materialize
from feedwarden.vocabulary import NULLABLE_TO_REQUIRED, BREAKING_DRIFT_TYPES

_TRANSITION_KEYS = ["vendor_id", "old_version", "new_version"]
_VERSION_SORT_KEYS = [version_sort_key("version"), "version"]


def _filter_released(registry: DataFrame) -> DataFrame:
    return registry.filter(
        f"{is_valid_version('version')} AND status IS DISTINCT FROM 'DRAFT'"
    )


def with_highest_active(versions: DataFrame, is_active: str) -> DataFrame:
    """Add ``is_highest_active``, which flags each vendor's highest active version.

    Expects one row per vendor and version. Malformed versions sort lowest.
    """
    highest = aggregate_by(
        versions.filter(is_active),
        ["vendor_id"],
        highest=f"max_by(version, struct({', '.join(_VERSION_SORT_KEYS)}))",
    )
    joined = skew_aware_join(
        versions, highest, ["vendor_id"], "left", spread_by="version"
    )
    flagged = with_columns(
        joined, is_highest_active=f"{is_active} AND version <=> highest"
    )
    return flagged.drop("highest")


def build_version_history(registry: DataFrame) -> DataFrame:
    """Rank each vendor's versions numerically, with validity periods and at most one ACTIVE."""
    versions = aggregate_by(
        _filter_released(registry),
        ["vendor_id", "version"],
        valid_from="min(created_at)",
        was_active="bool_or(status <=> 'ACTIVE')",
    )
    flagged = with_highest_active(versions, "was_active")
    ranked = with_rank(flagged, ["vendor_id"], _VERSION_SORT_KEYS, "place")
    successors = project(ranked, "vendor_id", place="place - 1", valid_to="valid_from")
    return ranked.join(successors, ["vendor_id", "place"], "left").selectExpr(
        "vendor_id",
        "version",
        "CAST(place AS INT) AS version_rank",
        "IF(is_highest_active, 'ACTIVE', 'DEPRECATED') AS status",
        "valid_from",
        "valid_to",
    )


def get_version_transitions(registry: DataFrame) -> DataFrame:
    """Return pairs of consecutive versions whose field lists can both be parsed."""
    versions = _filter_released(registry).select("vendor_id", "version").distinct()
    transitions = with_previous(
        versions, ["vendor_id"], _VERSION_SORT_KEYS, "version", "old_version"
    )
    transitions = transitions.withColumnRenamed("version", "new_version")
    contracts = with_fields(
        get_latest_rows(_filter_released(registry), ["vendor_id", "version"])
    )
    parsed_contracts = materialize(
        project(
            contracts.filter("fields IS NOT NULL"),
            "vendor_id",
            "version",
            fields="transform(fields, f -> struct(f.name, f.field_type, f.nullable))",
        )
    )
    for side in ("old", "new"):
        renamed = parsed_contracts.toDF(
            "vendor_id", f"{side}_version", f"{side}_fields"
        )
        transitions = transitions.join(renamed, ["vendor_id", f"{side}_version"])
    return transitions


def diff_versions(transitions: DataFrame) -> DataFrame:
    """Return each transition's classified changes, including fields that became required."""
    changes = _classify_transitions(transitions).filter("field_name IS NOT NULL")
    return changes.select(
        *_TRANSITION_KEYS,
        "drift_type",
        "field_name",
        "old_type",
        "new_type",
        "severity",
    )


def _classify_transitions(transitions: DataFrame) -> DataFrame:
    """Return one row per schema change, plus one with a null ``field_name`` per transition."""

    def diff_struct(old_type: str, new_type: str) -> str:
        return f"struct(name AS field_name, {old_type} AS old_type, {new_type} AS new_type)"

    type_maps = f"{types_by_name('old_fields')}, {types_by_name('new_fields')}"
    matched = f"map_values(map_zip_with({type_maps}, (name, old, new) -> {diff_struct('old', 'new')}))"
    became_required = (
        "array_intersect(filter(old_fields, f -> f.nullable).name,"
        " filter(new_fields, f -> NOT f.nullable).name)"
    )
    differences = f"""concat(
        array(NULL),
        filter({matched}, f -> f.old_type IS DISTINCT FROM f.new_type),
        transform({became_required}, name -> {diff_struct(*map(quoted, NULLABLE_TO_REQUIRED))})
    )"""
    return classify_drift(
        transitions.selectExpr(*_TRANSITION_KEYS, f"inline({differences})").repartition(
            *_TRANSITION_KEYS
        ),
        _TRANSITION_KEYS,
    )


def audit_version_bumps(transitions: DataFrame) -> DataFrame:
    """Compare each transition's semantic version bump with the bump its changes require."""
    actual_bump_conditions = {
        part: f"{version_part('old_version', part)} != {version_part('new_version', part)}"
        for part in ("major", "minor")
    }
    required_bump_conditions = {
        "major": f"bool_or({is_in('drift_type', BREAKING_DRIFT_TYPES)})",
        "minor": "count(field_name) > 0",
    }
    bumps = aggregate_by(
        _classify_transitions(transitions),
        ["vendor_id", "new_version", "old_version"],
        change_count="count(field_name)",
        required_bump=first_matching_label(required_bump_conditions, otherwise="patch"),
        actual_bump=first_matching_label(actual_bump_conditions, otherwise="patch"),
    )
    verdict = first_matching_label(
        {
            "ok": "actual_bump = required_bump",
            "understated": "actual_bump = 'patch' OR required_bump = 'major'",
        },
        otherwise="overstated",
    )
    return with_columns(bumps, verdict=verdict)


def find_type_conflicts(fields: DataFrame) -> DataFrame:
    """Find fields that vendors declare with different types, and each type's share of vendors."""
    counts = aggregate_by(fields, ["field_name", "field_type"], vendor_count="count(*)")
    field_window = "PARTITION BY field_name"
    shares = with_columns(
        counts,
        share=f"vendor_count / sum(vendor_count) OVER ({field_window})",
        is_most_common=f"row_number() OVER ({field_window} ORDER BY vendor_count DESC, field_type) = 1",
        types=f"count(*) OVER ({field_window})",
    )
    return shares.filter("types > 1").drop("types")
