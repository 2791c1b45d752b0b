"""Contract healing: apply ordered change requests to contracts and build the updated registry."""

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame

from feedwarden.functions.field_lists import encode_fields
from feedwarden.functions.text import first_matching_label
from feedwarden.functions.versions import version_sort_key
from feedwarden.operators.contract_editor import ContractEditor
from feedwarden.operators.field_edits import apply_by_name_groups
from feedwarden.operators.folding import fold_in_order
from feedwarden.operators.frames import (
    get_last_per_key,
    project,
    union_by_name,
    aggregate_by,
    with_columns,
)
from feedwarden.operators.registry import active_rows, get_active_vendors
from feedwarden.operators.requests import (
    IS_WELL_FORMED,
    REQUEST_COLUMNS,
    REQUEST_ORDER,
    RESULT_SCHEMA,
    get_target_contracts,
    contract_digest,
    get_revisions,
)
from feedwarden.operators.skew import skew_aware_join
from feedwarden.scratch import materialize
from feedwarden.sources.tables import REGISTRY

# Vendors with more requests than this are split across multiple tasks.
REQUESTS_PER_TASK = 20_000

# Columns that a new version inherits from the vendor's active row.
VENDOR_DETAIL_COLUMNS = ["vendor_name", "description", "owner_email", "contact_email"]

# A function that takes requests and a registry and returns results, like :func:`apply_requests`.
Healer = Callable[[DataFrame, DataFrame], DataFrame]


def apply_requests(
    requests: DataFrame, registry: DataFrame, every_version: bool = True
) -> DataFrame:
    """Apply change requests and return the outcome of each.

    If ``every_version`` is false, ``fields`` is only guaranteed for each vendor's latest version.

    Requests that fail regardless of order are rejected first. The rest stream through one fold per
    vendor or, for high-volume vendors, one fold per group of field names connected by renames.
    """
    joined = skew_aware_join(
        requests,
        get_active_vendors(registry),
        ["vendor_id"],
        "left",
        spread_by="request_key",
    )
    validated = validate_requests(joined, is_active="is_active IS NOT NULL")
    pending = validated.filter("outcome IS NULL")
    contracts = get_target_contracts(requests, registry)
    results = [validated.filter("outcome IS NOT NULL")]

    request_counts = aggregate_by(requests, ["vendor_id"], requests="count(*)")
    hot_vendors = request_counts.filter(f"requests > {REQUESTS_PER_TASK}")
    if not hot_vendors.isEmpty():
        hot_contracts = materialize(
            contracts.join(hot_vendors, "vendor_id", "left_semi")
        )
        results.append(materialize(apply_by_name_groups(pending, hot_contracts)))
        processed_vendors = materialize(results[-1].select("vendor_id").distinct())
        pending = skew_aware_join(
            pending,
            processed_vendors,
            ["vendor_id"],
            "left_anti",
            spread_by="request_key",
        )

    heal_vendor = partial(_heal_vendor, every_version=every_version)
    fold_input = union_by_name([contracts, pending])
    fold_results = fold_in_order(
        fold_input, "vendor_id", REQUEST_ORDER, heal_vendor, RESULT_SCHEMA
    )
    return union_by_name([fold_results, *results])


def validate_requests(requests: DataFrame, is_active: str) -> DataFrame:
    """Set ``outcome`` for requests that are malformed or have no active vendor; otherwise null."""
    checks = {
        "invalid_request": f"NOT ({IS_WELL_FORMED})",
        "no_active_contract": f"NOT {is_active}",
    }
    return project(requests, *REQUEST_COLUMNS, outcome=first_matching_label(checks))


def _heal_vendor(rows: Iterator[dict], every_version: bool) -> Iterator[dict]:
    contract = next(rows)
    editor = ContractEditor(contract["version"], contract["fields"])
    last_applied = None
    for request in rows:
        outcome = editor.apply(
            request["drift_type"], request["field_name"], request["new_type"]
        )
        request["outcome"] = outcome
        if outcome == "applied":
            fields = editor.fields if every_version else None
            request.update(version=editor.version, fields=fields, base=contract["base"])
            request, last_applied = last_applied, request
        if request:
            yield request
    if last_applied:
        yield {**last_applied, "fields": editor.fields}


def get_final_contracts(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Apply the requests and return the latest revision for each healed vendor."""
    revisions = get_revisions(apply_requests(requests, registry, every_version=False))
    return get_last_per_key(revisions, ["vendor_id"], [version_sort_key("version")])


def explode_revised_fields(revisions: DataFrame) -> DataFrame:
    """Return one row per field of each revision, with consecutive positions starting at 1."""
    return revisions.selectExpr("*", "posexplode(fields) AS (place, field)").selectExpr(
        "vendor_id",
        "place + 1 AS position",
        "version",
        "updated_at",
        "field.name AS field_name",
        "field.field_type",
        "field.nullable",
        "field.description AS field_description",
    )


def build_revised_registry(registry: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the registry with one row appended per revision; other vendors are unchanged.

    A healed vendor's highest revision becomes its only ACTIVE row. Superseded rows, whether
    existing rows or earlier revisions, are kept as DEPRECATED.
    """
    vendors = _get_healed_vendors(registry, revisions)
    existing_rows = with_columns(
        skew_aware_join(
            registry, vendors, ["vendor_id"], "left", spread_by="version, updated_at"
        ),
        status="IF(newest IS NOT NULL AND status = 'ACTIVE', 'DEPRECATED', status)",
    )
    return union_by_name(
        [
            existing_rows.selectExpr(*REGISTRY.columns),
            _to_version_rows(revisions, vendors),
        ]
    )


def build_version_rows(registry: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return only the rows that :func:`build_revised_registry` appends."""
    return _to_version_rows(revisions, _get_healed_vendors(registry, revisions))


def _get_healed_vendors(registry: DataFrame, revisions: DataFrame) -> DataFrame:
    latest_versions = aggregate_by(
        revisions,
        ["vendor_id"],
        newest=f"max_by(version, {version_sort_key('version')})",
    )
    details = f"struct({', '.join(VENDOR_DETAIL_COLUMNS)})"
    return materialize(
        project(active_rows(registry), "vendor_id", details=details).join(
            latest_versions, "vendor_id"
        )
    )


def _to_version_rows(revisions: DataFrame, vendors: DataFrame) -> DataFrame:
    return with_columns(
        skew_aware_join(
            revisions, vendors, ["vendor_id"], spread_by="version"
        ).selectExpr("*", "details.*"),
        status="IF(version = newest, 'ACTIVE', 'DEPRECATED')",
        contract_json=encode_fields("fields"),
        created_at="updated_at",
    ).selectExpr(*REGISTRY.columns)


def find_unmerged_requests(results: DataFrame, registry: DataFrame) -> DataFrame:
    """Return requests applied in earlier runs whose versions are not yet merged into ``registry``.

    ``is_stale`` is true if the vendor's active row no longer matches the base of those versions.
    """
    applied = with_columns(
        results.filter("outcome = 'applied'"),
        digest=contract_digest(encode_fields("fields")),
    )
    version_keys = ["vendor_id", "digest"]
    registry_digests = project(registry, "vendor_id", digest=contract_digest())
    merged = applied.join(registry_digests, version_keys, "left_semi")
    latest_merged = aggregate_by(
        merged, ["vendor_id"], reached=f"max({version_sort_key('version')})"
    )
    unmerged = skew_aware_join(
        applied, latest_merged, ["vendor_id"], "left", spread_by="request_key"
    )
    unmerged = materialize(
        unmerged.filter(f"reached IS NULL OR {version_sort_key('version')} > reached")
    )
    active_digests = project(
        active_rows(registry), "vendor_id", digest=contract_digest()
    )
    valid_bases = project(
        union_by_name([active_digests, unmerged.select(version_keys)]),
        "vendor_id",
        base="digest",
    )
    stale = unmerged.join(valid_bases, ["vendor_id", "base"], "left_anti")
    stale = project(stale, "vendor_id", is_stale="true").distinct()
    flagged = skew_aware_join(
        unmerged, stale, ["vendor_id"], "left", spread_by="request_key"
    )
    return project(flagged, *results.columns, is_stale="is_stale IS NOT NULL")
