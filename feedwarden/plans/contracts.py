"""Queries that inspect, populate and update the contract registry."""

from pyspark.sql import DataFrame, SparkSession

from feedwarden.jobs import heal, onboard, shared_registry
from feedwarden.operators import (
    contract_files,
    contract_history,
    healing,
    registry,
    similarity,
)
from feedwarden.operators.frames import project
from feedwarden.operators.requests import convert_heal_requests
from feedwarden.scratch import new_scratch_folder
from feedwarden.sources.tables import (
    AGENT_REPLIES,
    APPROVAL_REQUESTS,
    CONTRACT_FILES,
    DRIFT_LOG,
    DRIFT_MESSAGES,
    FEED,
    HEAL_REQUESTS,
    REGISTRATION_REQUESTS,
    REGISTRY,
    get_table_locations,
)
from feedwarden.vocabulary import INITIAL_VERSION


def list_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """List vendors with an active contract row, most recently registered first."""
    return registry.list_active_vendors(REGISTRY.load(spark, folder))


def get_contracts(
    spark: SparkSession, folder: str, vendor_id: str | None = None
) -> DataFrame:
    """Return full active contracts with their typed field lists, optionally filtered by vendor."""
    return registry.get_contract_documents(REGISTRY.load(spark, folder), vendor_id)


def active_contract_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per field of each vendor's active contract."""
    return registry.explode_contract_fields(_load_active_contracts(spark, folder))


def registry_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the registry integrity violations for each vendor."""
    return registry.find_integrity_issues(REGISTRY.load(spark, folder))


def field_type_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return field names declared with conflicting types across vendors."""
    return contract_history.find_type_conflicts(active_contract_fields(spark, folder))


def contract_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vendor's version history with validity periods and at most one active version."""
    return contract_history.build_version_history(REGISTRY.load(spark, folder))


def contract_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the changes between consecutive versions of each contract."""
    transitions = contract_history.get_version_transitions(REGISTRY.load(spark, folder))
    return contract_history.diff_versions(transitions)


def version_bump_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each version bump understates or overstates its schema change."""
    transitions = contract_history.get_version_transitions(REGISTRY.load(spark, folder))
    return contract_history.audit_version_bumps(transitions)


def similar_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of vendors with similar sets of field names."""
    return similarity.find_similar_pairs(_load_active_contracts(spark, folder))


def contract_families(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster vendors into connected components by contract similarity."""
    return similarity.cluster_contract_families(_load_active_contracts(spark, folder))


def validate_contract_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return field definitions in contract files that violate a naming, type or length rule."""
    validated = contract_files.validate_files(CONTRACT_FILES.load(spark, folder))
    return contract_files.get_field_violations(validated)


def validate_contract_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contract model violations in each contract file."""
    validated = contract_files.validate_files(CONTRACT_FILES.load(spark, folder))
    return contract_files.get_file_violations(validated)


def load_contract_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid contract files as typed field rows with defaults applied."""
    files = CONTRACT_FILES.inside(folder)
    return onboard.load_contract_files(spark, files, new_scratch_folder(spark, "load"))


def sync_contract_files(spark: SparkSession, folder: str) -> DataFrame:
    """Merge contract files into the registry and return the result with each row's provenance."""
    inputs = get_table_locations(folder, CONTRACT_FILES, REGISTRY)
    merged = onboard.sync_contract_files(
        spark, *inputs, new_scratch_folder(spark, "sync")
    )
    return merged.select(
        "vendor_id",
        "version",
        "status",
        "action",
        "path",
        "owner_email",
        "updated_at",
        "field_count",
    )


def register_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the response to each registration request, with the initial contract if accepted."""
    inputs = get_table_locations(folder, REGISTRATION_REQUESTS, REGISTRY)
    responses = onboard.register_vendors(
        spark, *inputs, new_scratch_folder(spark, "register")
    )
    contract_columns = {
        "version": f"'{INITIAL_VERSION}'",
        "status": "'ACTIVE'",
        "created_at": "received_at",
        "field_count": "field_count",
    }
    accepted_columns = {
        name: f"IF(status_code = 201, {sql}, NULL)"
        for name, sql in contract_columns.items()
    }
    return project(
        responses, "request_id", "vendor_id", "status_code", **accepted_columns
    )


def draft_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the proposed fields of an initial contract for each unregistered vendor."""
    inputs = get_table_locations(folder, FEED, REGISTRY)
    return onboard.draft_contracts(spark, *inputs, new_scratch_folder(spark, "draft"))


def heal_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome and resulting version of each change request."""
    inputs = get_table_locations(folder, HEAL_REQUESTS, REGISTRY)
    outcomes = heal.heal_contracts(spark, *inputs, new_scratch_folder(spark, "heal"))
    return outcomes.selectExpr(
        "request_seq AS request_id", "vendor_id", "status_code", "version"
    )


def healed_contract_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contract fields after applying all change requests."""
    requests = convert_heal_requests(HEAL_REQUESTS.load(spark, folder))
    return healing.explode_revised_fields(
        healing.get_final_contracts(requests, REGISTRY.load(spark, folder))
    )


def maintain_shared_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Return responses to all registrations, heals, auto-heals and approvals on a shared registry."""
    request_inputs = get_table_locations(
        folder, REGISTRY, REGISTRATION_REQUESTS, HEAL_REQUESTS
    )
    drift_inputs = get_table_locations(
        folder, DRIFT_MESSAGES, AGENT_REPLIES, APPROVAL_REQUESTS, DRIFT_LOG
    )
    registry_folder = new_scratch_folder(spark, "registry")
    return shared_registry.maintain_registry(
        spark, registry_folder, *request_inputs, *drift_inputs
    ).selectExpr(
        "source",
        "request_seq AS source_id",
        "requested_at",
        "vendor_id",
        "status_code",
        "version",
        "fields.name AS field_names",
        "fields.field_type AS field_types",
        "final_status",
    )


def _load_active_contracts(spark: SparkSession, folder: str) -> DataFrame:
    return registry.get_active_contracts(REGISTRY.load(spark, folder))
