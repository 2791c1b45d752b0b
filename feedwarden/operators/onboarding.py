"""Create initial contracts from registration requests, or draft them from observed messages."""

from pyspark.sql import DataFrame

from feedwarden.functions import field_lists
from feedwarden.functions.text import first_matching_label, is_email, full_match, is_in
from feedwarden.operators.documents import DOCUMENT, with_parsed_document
from feedwarden.operators.frames import (
    with_columns_no_pushdown,
    project,
    aggregate_by,
    with_columns,
)
from feedwarden.operators.inference import Census, aggregate_field_stats
from feedwarden.operators.ordering import with_position
from feedwarden.operators.registry import get_active_vendors
from feedwarden.operators.skew import skew_aware_join
from feedwarden.scratch import materialize
from feedwarden.sources.tables import REGISTRY
from feedwarden.vocabulary import (
    CONTRACT_TYPES,
    FIELD_NAME_PATTERN,
    INITIAL_VERSION,
    VENDOR_ID_PATTERN,
)

_BODY_STRING_FIELDS = (
    "vendor_id",
    "vendor_name",
    "contact_email",
    "owner_email",
    "description",
)


def process_registrations(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each request with its decoded body, ``status_code`` and any rejection ``reason``.

    An invalid body gets 422. The earliest valid request for a vendor that is not yet active gets
    201; all other valid requests get 409.
    """
    validated = materialize(_validate_bodies(requests))
    earliest = aggregate_by(
        validated.filter("reason IS NULL"),
        ["vendor_id"],
        winner="min_by(request_id, struct(received_at, request_id))",
    )
    accepted = earliest.join(get_active_vendors(registry), "vendor_id", "left_anti")
    return with_columns(
        skew_aware_join(
            validated, accepted, ["vendor_id"], "left", spread_by="request_id"
        ),
        status_code="IF(reason IS NOT NULL, 422, IF(request_id = winner, 201, 409))",
        reason="IF(request_id = winner, NULL, coalesce(reason, 'already_registered'))",
    ).drop("winner")


def _validate_bodies(requests: DataFrame) -> DataFrame:
    decoded = with_columns_no_pushdown(
        with_parsed_document(requests, "body"),
        **{key: DOCUMENT[key].string for key in _BODY_STRING_FIELDS},
        entries=field_lists.parse_field_entries(DOCUMENT["fields"]),
    )
    # Registration is more lenient than the contract model: no length or duplicate name checks.
    is_valid_entry = (
        f"{full_match('entry.name', FIELD_NAME_PATTERN)}"
        f" AND {is_in('entry.field_type', CONTRACT_TYPES)}"
        " AND NOT entry.nullable_is_mistyped AND NOT entry.description_is_mistyped"
    )
    reason = first_matching_label(
        {
            "unparseable": f"NOT {DOCUMENT.is_object}",
            "bad_vendor_id": f"NOT {full_match('vendor_id', VENDOR_ID_PATTERN)}",
            "bad_vendor_name": "vendor_name IS NULL",
            "bad_contact_email": f"NOT {is_email('contact_email')}",
            "bad_owner_email": f"NOT {is_email('owner_email')}",
            "bad_description": DOCUMENT["description"].is_other_than("STRING"),
            "no_fields": f"NOT {field_lists.has_entries('entries')}",
            "bad_field": f"NOT forall(entries, entry -> {is_valid_entry})",
        }
    )
    return project(
        decoded,
        *requests.columns,
        *_BODY_STRING_FIELDS,
        contract_json=field_lists.encode_fields("entries"),
        field_count="size(entries)",
        reason=reason,
    )


def build_registered_contracts(responses: DataFrame) -> DataFrame:
    """Build registry rows for the accepted registration requests."""
    return _to_first_version_rows(
        responses.filter("status_code = 201"),
        status="'ACTIVE'",
        description="coalesce(description, '')",
        created_at="received_at",
        updated_at="received_at",
    )


def infer_draft_fields(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Infer fields for each unregistered vendor with a valid ID, using messages from all dates."""
    candidates = messages.filter(full_match("vendor_id", VENDOR_ID_PATTERN))
    registered = registry.select("vendor_id").distinct()
    field_stats = aggregate_field_stats(candidates, ["vendor_id"]).join(
        registered, "vendor_id", "left_anti"
    )
    profile = Census(materialize(field_stats), ["vendor_id"])
    fields = skew_aware_join(
        profile.fields, profile.batches, ["vendor_id"], spread_by="field_name"
    )
    return project(
        with_position(fields, ["vendor_id"], ["field_name"], "position"),
        "vendor_id",
        "field_name",
        "position",
        "field_type",
        nullable="non_null_count < message_count",
        name_is_valid=field_lists.is_valid_field_name("field_name"),
        drafted_at="last_seen",
    )


def draft_contracts(fields: DataFrame) -> DataFrame:
    """Build one DRAFT registry row per vendor from its fields with valid names."""
    entry = "struct(field_name AS name, field_type, nullable, '' AS description)"
    drafts = aggregate_by(
        fields.filter("name_is_valid"),
        ["vendor_id", "drafted_at"],
        contract_json=f"to_json(sort_array(collect_list({entry})))",
    )
    null_columns = dict.fromkeys(
        ["vendor_name", "owner_email", "contact_email"], "CAST(NULL AS STRING)"
    )
    return _to_first_version_rows(
        drafts,
        **null_columns,
        status="'DRAFT'",
        description="'Drafted from the messages that the vendor has sent.'",
        created_at="drafted_at",
        updated_at="drafted_at",
    )


def _to_first_version_rows(df: DataFrame, **columns: str) -> DataFrame:
    return with_columns(df, version=f"'{INITIAL_VERSION}'", **columns).selectExpr(
        *REGISTRY.columns
    )
