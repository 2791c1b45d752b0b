"""Validate and load manually maintained contract files, and upsert them into the registry."""

from pyspark.sql import DataFrame

from feedwarden.functions import field_lists
from feedwarden.functions.text import (
    all_matching_labels,
    first_matching_label,
    full_match,
    is_in,
)
from feedwarden.functions.times import parse_timestamp
from feedwarden.functions.versions import is_valid_version
from feedwarden.operators.contract_history import with_highest_active
from feedwarden.operators.documents import DOCUMENT, with_parsed_document
from feedwarden.operators.frames import (
    with_columns_no_pushdown,
    get_last_per_key,
    project,
    with_columns,
)
from feedwarden.operators.registry import STATUSES, get_latest_rows, with_entries
from feedwarden.operators.skew import skew_aware_join
from feedwarden.scratch import materialize
from feedwarden.vocabulary import (
    MAX_CONTRACT_DESCRIPTION_LENGTH,
    MAX_VENDOR_ID_LENGTH,
    VENDOR_ID_PATTERN,
)

IS_VALID = "size(broken_rules) = 0"


def validate_files(files: DataFrame) -> DataFrame:
    """Parse each file, apply defaults, and list its violations in ``broken_rules``."""
    status, description, owner = (
        DOCUMENT[key] for key in ("status", "description", "owner_email")
    )
    parsed = with_columns_no_pushdown(
        with_parsed_document(files, "content"),
        vendor_id=DOCUMENT["vendor_id"].string,
        version=DOCUMENT["version"].string,
        status=f"coalesce(upper({status.string}), 'ACTIVE')",
        description=f"coalesce({description.string}, '')",
        owner_email=f"coalesce({owner.string}, '')",
        created_text=DOCUMENT["created_at"].string,
        entries=field_lists.parse_field_entries(DOCUMENT["fields"]),
    )
    rules = {
        "bad_vendor_id": (
            f"NOT {full_match('vendor_id', VENDOR_ID_PATTERN)}"
            f" OR length(vendor_id) > {MAX_VENDOR_ID_LENGTH}"
        ),
        "bad_version": f"NOT {is_valid_version('version')}",
        "bad_status": (
            f"{status.is_present} AND NOT {is_in(status.string, map(str.lower, STATUSES))}"
        ),
        "bad_description": (
            f"{description.is_other_than('STRING')}"
            f" OR length(description) > {MAX_CONTRACT_DESCRIPTION_LENGTH}"
        ),
        "bad_owner": owner.is_other_than("STRING"),
        "no_fields": f"NOT {field_lists.has_entries('entries')}",
        "bad_field": field_lists.has_invalid_entry("entries"),
        "duplicate_field": field_lists.has_duplicate_name("entries"),
    }
    violations = (
        f"IF({DOCUMENT.is_object}, {all_matching_labels(rules)}, array('unparseable'))"
    )
    return with_columns_no_pushdown(parsed, broken_rules=violations).drop(
        "json_text", "document"
    )


def get_file_violations(validated: DataFrame) -> DataFrame:
    """Return one row per file and violated rule."""
    return validated.selectExpr("path", "explode(broken_rules) AS rule")


def get_field_violations(validated: DataFrame) -> DataFrame:
    """Return one row per file, field entry and violated rule."""
    return validated.selectExpr("path", "explode(entries) AS entry").selectExpr(
        "path",
        "entry.position",
        f"explode({field_lists.field_rule_violations('entry')}) AS rule",
        "entry.name AS field_name",
    )


def extract_contract_fields(validated: DataFrame) -> DataFrame:
    """Return one typed row per field of each valid file."""
    entries = validated.filter(IS_VALID).selectExpr("*", "explode(entries) AS entry")
    return entries.selectExpr(
        "path",
        "entry.position",
        "vendor_id",
        "version",
        "status",
        "owner_email",
        "entry.name AS field_name",
        "entry.field_type",
        "entry.nullable",
        "entry.description AS field_description",
    )


def upsert_into_registry(validated: DataFrame, registry: DataFrame) -> DataFrame:
    """Upsert valid files by vendor and version, then deprecate superseded ACTIVE versions.

    The result has the registry's columns plus ``action``, ``path`` and ``field_count``. Files have
    no vendor name or contact, so these come from the replaced row, falling back to the vendor's
    latest row.
    """
    merge_keys = ["vendor_id", "version"]
    contract_key = "struct(vendor_id, version)"
    update_columns = (
        "status, contract_json, description, owner_email, updated_at, field_count"
    )
    valid_files = with_columns(
        validated.filter(IS_VALID),
        contract_json=field_lists.encode_fields("entries"),
        updated_at="modified_at",
        field_count="size(entries)",
    ).drop("content", "entries")
    incoming = project(
        get_last_per_key(valid_files, merge_keys, ["modified_at", "path"]),
        "path",
        contract=contract_key,
        from_file=f"struct({update_columns})",
        file_created_at=f"coalesce({parse_timestamp('created_text')}, modified_at)",
    )
    existing = project(
        with_columns(
            with_entries(get_latest_rows(registry, merge_keys)),
            field_count="array_size(entries)",
        ),
        "created_at",
        contract=contract_key,
        from_registry=f"struct({update_columns})",
        contact="struct(vendor_name, contact_email)",
    )
    joined = with_columns(
        existing.join(incoming, "contract", "full"), vendor_id="contract.vendor_id"
    )
    contacts = project(
        get_latest_rows(registry, ["vendor_id"]),
        "vendor_id",
        latest_contact="struct(vendor_name, contact_email)",
    )
    merged = project(
        skew_aware_join(joined, contacts, ["vendor_id"], "left", spread_by="contract"),
        "contract.*",
        "path",
        action=first_matching_label(
            {"kept": "path IS NULL", "inserted": "contact IS NULL"}, "replaced"
        ),
        created_at="coalesce(created_at, file_created_at)",
        supplied="coalesce(from_file, from_registry)",
        contact="coalesce(contact, latest_contact)",
    )
    flattened = merged.selectExpr(
        *merge_keys, "path", "action", "created_at", "supplied.*", "contact.*"
    )
    return with_columns(
        with_highest_active(materialize(flattened), "status <=> 'ACTIVE'"),
        status="IF(status = 'ACTIVE' AND NOT is_highest_active, 'DEPRECATED', status)",
    ).drop("is_highest_active")
