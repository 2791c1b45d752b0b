"""Query the contract registry for each vendor's active contract and its declared fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedwarden.functions import field_lists
from feedwarden.functions.text import is_in
from feedwarden.functions.versions import is_valid_version
from feedwarden.operators.documents import DOCUMENT, with_parsed_document
from feedwarden.operators.frames import (
    with_columns_no_pushdown,
    get_last_per_key,
    project,
    aggregate_by,
)
from feedwarden.operators.ordering import with_rank
from feedwarden.sources.tables import REGISTRY

STATUSES = ("ACTIVE", "DEPRECATED", "DRAFT")


def get_latest_rows(registry: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently updated row per key.

    Ties are broken by the greatest values of the remaining columns, in schema order.
    """
    tiebreakers = [
        column for column in REGISTRY.columns if column not in (*keys, "updated_at")
    ]
    return get_last_per_key(registry, keys, ["updated_at", *tiebreakers])


def active_rows(registry: DataFrame) -> DataFrame:
    """Return each vendor's latest ACTIVE row, whether or not its fields can be parsed."""
    return get_latest_rows(registry.filter("status = 'ACTIVE'"), ["vendor_id"])


def get_active_vendors(registry: DataFrame) -> DataFrame:
    """Return the vendors that have an active row, with ``is_active`` set to true."""
    return project(
        registry.filter("status = 'ACTIVE'"), "vendor_id", is_active="true"
    ).distinct()


def with_entries(df: DataFrame) -> DataFrame:
    """Add ``entries``, the raw field list from ``contract_json``, or null if it is unparseable."""
    parsed = with_parsed_document(df, "contract_json")
    decoded = with_columns_no_pushdown(
        parsed, written=field_lists.parse_field_entries(DOCUMENT)
    )
    entries_expr = f"IF({field_lists.has_names_and_types('written')}, written, NULL)"
    return with_columns_no_pushdown(decoded, entries=entries_expr).selectExpr(
        *df.columns, "entries"
    )


def with_fields(df: DataFrame) -> DataFrame:
    """Add ``entries`` and ``fields``, the entries deduplicated by name with upper-cased types."""
    return with_columns_no_pushdown(
        with_entries(df), fields=field_lists.effective_fields("entries")
    )


def get_active_contracts(registry: DataFrame) -> DataFrame:
    """Return parseable active rows with their ``fields``, with no fallback to older rows."""
    return with_fields(active_rows(registry)).filter("entries IS NOT NULL")


def explode_contract_fields(contracts: DataFrame) -> DataFrame:
    """Return one row per contract and declared field."""
    return project(
        contracts.selectExpr("vendor_id", "version", "inline_outer(fields)"),
        "vendor_id",
        "name AS field_name",
        "version",
        "position",
        "field_type",
        "nullable",
        field_description="description",
    )


def get_contract_documents(
    registry: DataFrame, vendor_id: str | None = None
) -> DataFrame:
    """Return one row per active contract with typed fields, optionally filtered by vendor."""
    if vendor_id is not None:
        registry = registry.filter(col("vendor_id") == vendor_id)
    return get_active_contracts(registry).selectExpr(
        "vendor_id",
        "vendor_name",
        "version",
        "status",
        f"{field_lists.to_registry_fields('fields')} AS fields",
        "coalesce(description, '') AS description",
        "owner_email",
        "created_at",
        "updated_at",
    )


def list_active_vendors(registry: DataFrame) -> DataFrame:
    """List vendors with an active row, ranked by registration time, newest first."""
    vendors = active_rows(registry).selectExpr(
        "vendor_id",
        "vendor_name",
        "version",
        "owner_email",
        "created_at AS registered_at",
    )
    newest_first = ["registered_at IS NULL", "-unix_micros(registered_at)", "vendor_id"]
    return with_rank(vendors, [], newest_first, "position").selectExpr(
        "vendor_id",
        "position",
        "vendor_name",
        "version",
        "owner_email",
        "registered_at",
    )


def find_integrity_issues(registry: DataFrame) -> DataFrame:
    """Return each vendor's registry integrity violations with the number of affected rows."""
    row_checks = {
        "unknown_status": f"NOT {is_in('status', STATUSES)}",
        "bad_version": f"NOT {is_valid_version('version')}",
        "unreadable_fields": "entries IS NULL",
        "invalid_field": field_lists.has_invalid_entry("entries"),
        "duplicate_field": field_lists.has_duplicate_name("entries"),
    }
    version_stats = aggregate_by(
        with_entries(registry),
        ["vendor_id", "version"],
        stored="count(*)",
        active="count_if(status = 'ACTIVE')",
        **{issue: f"count_if({condition})" for issue, condition in row_checks.items()},
    )
    count_exprs = {
        "several_active": "IF(sum(active) > 1, sum(active), 0)",
        "no_active": "IF(sum(active) = 0, sum(stored), 0)",
        "repeated_version": "sum(IF(version IS NOT NULL AND stored > 1, stored, 0))",
        **{issue: f"sum({issue})" for issue in row_checks},
    }
    vendor_stats = aggregate_by(version_stats, ["vendor_id"], **count_exprs)
    return vendor_stats.unpivot(
        "vendor_id", list(count_exprs), "issue", "row_count"
    ).filter("row_count > 0")
