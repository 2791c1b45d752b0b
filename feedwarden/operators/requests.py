"""Contract change requests and their results.

A request has a ``source``, a ``request_key`` that is unique within that source, a ``vendor_id``,
and the change: ``drift_type``, ``field_name``, ``old_type``, ``new_type``. Requests are ordered by
``requested_at``, then source priority, then ``request_seq``.
"""

from pyspark.sql import DataFrame

from feedwarden.functions import field_lists
from feedwarden.functions.text import is_in, quoted
from feedwarden.operators.contract_editor import STATUS_BY_OUTCOME
from feedwarden.operators.frames import project, with_columns
from feedwarden.operators.registry import active_rows, with_entries
from feedwarden.vocabulary import CONTRACT_TYPES, DRIFT_TYPES

# Sources of registry changes, in priority order for requests with the same timestamp.
SOURCES = ("register", "heal", "auto_heal", "approval")

REQUEST_KEY = ["source", "request_key"]
REQUEST_SCHEMA = (
    "vendor_id STRING, source STRING, request_key STRING, requested_at TIMESTAMP,"
    " request_seq BIGINT, drift_type STRING, field_name STRING, old_type STRING, new_type STRING"
)
REQUEST_COLUMNS = [column.split()[0] for column in REQUEST_SCHEMA.split(",")]
REQUEST_ORDER = [
    "requested_at",
    f"array_position(array({', '.join(map(quoted, SOURCES))}), source)",
    "request_seq",
]

# A stored field plus its former names from renames in the current run, most recent first.
HEALED_FIELD = (
    "STRUCT<name: STRING, field_type: STRING, nullable: BOOLEAN, description: STRING,"
    " former_names: ARRAY<STRING>>"
)

# For an applied request, ``version`` and ``fields`` describe the resulting contract, and ``base``
# is the digest of the contract at the start of the run.
RESULT_SCHEMA = f"{REQUEST_SCHEMA}, outcome STRING, version STRING, fields ARRAY<{HEALED_FIELD}>, base BIGINT"

IS_WELL_FORMED = " AND ".join(
    [
        is_in("drift_type", DRIFT_TYPES),
        "field_name IS NOT NULL",
        f"(old_type IS NULL OR {is_in('old_type', CONTRACT_TYPES)})",
        f"(new_type IS NULL OR {is_in('new_type', CONTRACT_TYPES)})",
    ]
)

# Stored entries in the contract editor's input format; null if unparseable or invalid.
EDITABLE_FIELDS = f"""IF({field_lists.has_invalid_entry("entries")}, NULL, transform(
    entries,
    entry -> CAST(
        struct(entry.name, entry.field_type, entry.nullable, entry.description, NULL)
        AS {HEALED_FIELD}
    )
))"""


def change_requests(
    changes: DataFrame, source: str, key: str, at: str, seq: str
) -> DataFrame:
    """Convert drift rows to change requests, keyed by ``key`` and ordered by ``at`` and ``seq``."""
    return with_columns(
        changes,
        source=quoted(source),
        request_key=f"CAST({key} AS STRING)",
        requested_at=at,
        request_seq=f"CAST({seq} AS BIGINT)",
    ).selectExpr(*REQUEST_COLUMNS)


def convert_heal_requests(heal_requests: DataFrame) -> DataFrame:
    """Convert heal request rows to change requests, sequenced in the order received."""
    return change_requests(
        heal_requests, "heal", key="request_id", at="received_at", seq="request_id"
    )


def contract_digest(contract_json: str = "contract_json") -> str:
    """Build a SQL expression that hashes a contract's ``version`` and field list."""
    return f"xxhash64(version, {contract_json})"


def get_target_contracts(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each targeted active contract's ``version``, editable ``fields`` and digest (``base``)."""
    vendors = requests.select("vendor_id").distinct()
    targets = with_entries(
        active_rows(registry).join(vendors, "vendor_id", "left_semi")
    )
    return project(
        targets, "vendor_id", "version", fields=EDITABLE_FIELDS, base=contract_digest()
    )


def get_request_outcomes(results: DataFrame) -> DataFrame:
    """Return requests with their ``outcome``, ``status_code`` and, if accepted, new ``version``."""
    when_clauses = " ".join(
        f"WHEN '{outcome}' THEN {code}" for outcome, code in STATUS_BY_OUTCOME.items()
    )
    return with_columns(results, status_code=f"CASE outcome {when_clauses} END")


def get_rejected_requests(results: DataFrame) -> DataFrame:
    """Return the rejected requests with their ``status_code`` and ``reason``."""
    rejected = get_request_outcomes(results).filter("version IS NULL")
    return project(rejected, *REQUEST_COLUMNS, "status_code", reason="outcome")


def get_revisions(results: DataFrame) -> DataFrame:
    """Return ``vendor_id``, ``version``, ``updated_at`` and ``fields`` for each new version."""
    accepted = results.filter("fields IS NOT NULL")
    return accepted.selectExpr(
        "vendor_id", "version", "requested_at AS updated_at", "fields"
    )
