"""Field-level contract healing that avoids sending all of a vendor's requests to one task.

Requests depend on each other only through the field names they reference, so each name, or group of
names connected by renames, is processed independently. Versions are then derived from running
counts, and each version's field list from the version ranges over which each field is unchanged.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from feedwarden.functions.field_lists import has_duplicate_name, is_valid_field_name
from feedwarden.functions.text import first_matching_label, is_in, quoted
from feedwarden.functions.versions import bump_version, is_valid_version
from feedwarden.operators.contract_editor import ADDED_FIELD_DESCRIPTION, ContractEditor
from feedwarden.operators.folding import fold_in_order
from feedwarden.operators.frames import (
    project,
    union_by_name,
    aggregate_by,
    with_columns,
)
from feedwarden.operators.graphs import connected_components
from feedwarden.operators.ordering import with_rank, with_running_total
from feedwarden.operators.requests import (
    HEALED_FIELD,
    IS_WELL_FORMED,
    REQUEST_COLUMNS,
    REQUEST_ORDER,
    REQUEST_SCHEMA,
    get_target_contracts,
)
from feedwarden.operators.skew import skew_aware_join
from feedwarden.scratch import materialize
from feedwarden.vocabulary import BREAKING_DRIFT_TYPES, RENAME_SEPARATOR

VERSIONS_PER_BLOCK = 64

_IS_APPLIED = "outcome = 'applied'"
_IS_BREAKING = is_in("drift_type", BREAKING_DRIFT_TYPES)


def apply_additions(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Apply requests that only add fields or change their types, entirely in SQL.

    The result matches ``healing.apply_requests``. Fields are never dropped or renamed, so a new
    field exists from the first valid request to add it onward.
    """
    contracts = materialize(get_target_contracts(requests, registry))
    joined = project(
        skew_aware_join(
            requests, contracts, ["vendor_id"], "left", spread_by="request_key"
        ),
        *REQUEST_COLUMNS,
        "version",
        "base",
        is_corrupt="fields IS NULL",
        repeats=has_duplicate_name("fields"),
        stored="get(filter(fields, f -> f.name = field_name), 0)",
        slot="nullif(array_position(fields.name, field_name), 0) - size(fields)",
    )
    precondition_checks = {
        "invalid_request": f"NOT ({IS_WELL_FORMED}) OR {_IS_BREAKING}",
        "no_active_contract": "base IS NULL",
        "corrupt_contract": "is_corrupt",
    }
    edit_checks = {
        "missing_new_type": "new_type IS NULL",
        "malformed_version": f"NOT {is_valid_version('version')}",
        "bad_name": f"NOT {is_valid_field_name('field_name')}",
        "repeated_name": "repeats",
    }
    is_valid_addition = f"drift_type = 'new_column' AND {first_matching_label(precondition_checks | edit_checks)} IS NULL"
    field_window = (
        f"PARTITION BY vendor_id, field_name ORDER BY {', '.join(REQUEST_ORDER)}"
    )
    over_preceding = (
        f"OVER ({field_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    was_added = f"count_if({is_valid_addition}) {over_preceding} > 0"
    with_existence = with_columns(joined, is_there=f"slot IS NOT NULL OR {was_added}")
    existence_checks = {
        "field_not_found": "drift_type = 'type_change' AND NOT is_there",
        "field_exists": "drift_type = 'new_column' AND is_there",
    }
    outcomes = with_columns(
        with_existence,
        outcome=first_matching_label(
            precondition_checks | existence_checks | edit_checks, "applied"
        ),
    )
    outcomes = with_running_total(
        outcomes, ["vendor_id"], REQUEST_ORDER, f"int({_IS_APPLIED})", "number"
    )
    description = f"coalesce(stored.description, {quoted(ADDED_FIELD_DESCRIPTION)})"
    field_expr = f"struct(field_name, new_type, coalesce(stored.nullable, true), {description}, NULL)"
    applied = with_columns(
        outcomes.filter(_IS_APPLIED),
        version=bump_version("version", majors="0", minors="number"),
        field=f"CAST({field_expr} AS {HEALED_FIELD})",
        slot="coalesce(slot, min(number) OVER (PARTITION BY vendor_id, field_name))",
    )
    return _build_results(outcomes, applied, contracts)


def apply_by_name_groups(requests: DataFrame, contracts: DataFrame) -> DataFrame:
    """Apply well-formed requests with one fold per group of field names connected by renames.

    Two checks need the whole contract: whether the stored field list has duplicate names, and
    whether an edit would leave no fields. Vendors that fail either are excluded from the result.
    """
    eligible_contracts = contracts.filter(f"{has_duplicate_name('fields')} IS NOT TRUE")
    contract_metadata = project(
        eligible_contracts, "vendor_id", "version", "base", is_corrupt="fields IS NULL"
    )
    rename_parts = f"split(field_name, {quoted(RENAME_SEPARATOR)})"
    names_expr = f"IF(drift_type = 'column_rename', {rename_parts}, array(field_name))"
    edits = with_columns(
        skew_aware_join(
            requests, contract_metadata, ["vendor_id"], spread_by="request_key"
        ),
        name=f"{names_expr}[0]",
        new_name=f"element_at({names_expr}, -1)",
    )
    edits = with_rank(edits, ["vendor_id"], REQUEST_ORDER, "step")
    rename_edges = project(
        edits, a="struct(vendor_id, name)", b="struct(vendor_id, new_name AS name)"
    )
    stored_fields = with_columns(
        _explode_stored_fields(eligible_contracts), name="field.name"
    )
    fold_input = with_columns(
        union_by_name([stored_fields, edits]), node="struct(vendor_id, name)"
    )
    fold_input = skew_aware_join(
        fold_input,
        connected_components(rename_edges),
        ["node"],
        "left",
        spread_by="step",
    )
    fold_input = with_columns(
        fold_input, line="to_json(coalesce(component, node))"
    ).drop("node", "component")
    schema = f"""{REQUEST_SCHEMA}, version STRING, base BIGINT, step BIGINT, outcome STRING,
        slot BIGINT, field {HEALED_FIELD}"""
    outcomes = materialize(
        fold_in_order(fold_input, "line", ["step"], _apply_group_edits, schema)
    )

    applied = outcomes.filter(_IS_APPLIED)
    field_count_delta = (
        "int(drift_type = 'new_column') - int(drift_type = 'dropped_column')"
    )
    for output_column, partition_keys, increment in (
        ("number", ["vendor_id"], "1"),
        ("growth", ["vendor_id"], field_count_delta),
        ("majors", ["vendor_id"], f"int({_IS_BREAKING})"),
        ("minors", ["vendor_id", "majors"], f"int(NOT {_IS_BREAKING})"),
    ):
        applied = with_running_total(
            applied, partition_keys, ["step"], increment, output_column
        )
    min_growth = aggregate_by(applied, ["vendor_id"], growth="min(growth)").join(
        contracts, "vendor_id"
    )
    empty_contract_vendors = min_growth.filter("size(fields) + growth = 0").select(
        "vendor_id"
    )
    applied = with_columns(applied, version=bump_version("version", "majors", "minors"))
    results = _build_results(outcomes, applied, contracts)
    return skew_aware_join(
        results,
        empty_contract_vendors,
        ["vendor_id"],
        "left_anti",
        spread_by="request_key",
    )


def _apply_group_edits(rows: Iterator[dict]) -> Iterator[dict]:
    """Load a group's stored fields, then apply its requests in order.

    An unnamed placeholder field represents the contract's fields outside this group.
    """
    fields, editor = [{"name": None}], None
    for row in rows:
        if row["step"] is None:
            fields.append({**row["field"], "slot": row["slot"]})
            continue
        editor = editor or ContractEditor(
            row["version"], None if row["is_corrupt"] else fields
        )
        previous_field = editor.field(row["name"])
        row["outcome"] = editor.apply(
            row["drift_type"], row["field_name"], row["new_type"]
        )
        if row["outcome"] == "applied":
            row["field"] = editor.field(row["new_name"])
            row["slot"] = (row["field"] or previous_field).setdefault(
                "slot", row["step"]
            )
        yield row


def _explode_stored_fields(contracts: DataFrame) -> DataFrame:
    """Return one row per stored ``field`` with its ``slot``; slots above 0 are for added fields."""
    fields = contracts.selectExpr(
        "*", "size(fields) AS size", "posexplode(fields) AS (at, field)"
    )
    return project(fields, "vendor_id", "field", slot="bigint(at + 1 - size)")


def _build_results(
    outcomes: DataFrame, applied: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Union the rejected requests with the ``applied`` ones and their resulting field lists.

    Each applied request carries its per-vendor sequence ``number``, the ``slot`` it changed, and
    that slot's new ``field``. Field states are collected into every block of versions that their
    validity range overlaps, and each version filters its fields from its block's list.
    """
    edits = applied.select("vendor_id", "slot", "field", "number")
    field_states = union_by_name(
        [with_columns(_explode_stored_fields(contracts), number="0L"), edits]
    )
    valid_until = "lead(number) OVER (PARTITION BY vendor_id, slot ORDER BY number) - 1"
    field_states = with_columns(field_states, until=valid_until).filter(
        "field IS NOT NULL"
    )
    field_states = field_states.join(
        aggregate_by(applied, ["vendor_id"], last="max(number)"), "vendor_id"
    )
    field_states = with_columns(field_states, until="coalesce(until, last)")
    block_expr = f"explode(sequence(number DIV {VERSIONS_PER_BLOCK}, until DIV {VERSIONS_PER_BLOCK}))"
    states_by_block = aggregate_by(
        with_columns(field_states, block=block_expr),
        ["vendor_id", "block"],
        states="sort_array(collect_list(struct(slot, number AS since, until, field)))",
    )
    versions = with_columns(applied, block=f"number DIV {VERSIONS_PER_BLOCK}")
    accepted = project(
        versions.join(states_by_block, ["vendor_id", "block"]),
        *REQUEST_COLUMNS,
        "outcome",
        "version",
        fields="filter(states, state -> number BETWEEN state.since AND state.until).field",
        base="base",
    )
    rejected = outcomes.filter(f"NOT {_IS_APPLIED}").select(*REQUEST_COLUMNS, "outcome")
    return union_by_name([accepted, rejected])
