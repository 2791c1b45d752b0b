"""Jobs that onboard vendor contracts into the registry."""

from pyspark.sql import DataFrame, SparkSession

from feedwarden.operators import contract_files, onboarding
from feedwarden.operators.envelopes import get_valid_messages
from feedwarden.scratch import materialize
from feedwarden.session import run_concurrently
from feedwarden.sources.contract_folder import read_contract_files
from feedwarden.sources.sinks import replace_table, require_disjoint_paths
from feedwarden.sources.tables import FEED, REGISTRATION_REQUESTS, REGISTRY


def register_vendors(
    spark: SparkSession, requests: str, registry: str, output: str
) -> DataFrame:
    """Validate registration requests and add an initial contract for each vendor not yet active.

    Writes ``registry`` and ``refused_requests``, and returns every request with its result. Reruns
    never register a vendor twice, whether they start from the input or the output registry.
    """
    require_disjoint_paths(spark, output, requests, registry)
    registry_df = REGISTRY.read(spark, registry)
    results = onboarding.process_registrations(
        REGISTRATION_REQUESTS.read(spark, requests), registry_df
    )
    results = materialize(results)
    updated_registry = registry_df.unionByName(
        onboarding.build_registered_contracts(results)
    )
    rejected_df = results.filter("status_code != 201").select(
        *REGISTRATION_REQUESTS.columns, "vendor_id", "status_code", "reason"
    )
    run_concurrently(
        spark,
        lambda: replace_table(updated_registry, f"{output}/registry"),
        lambda: replace_table(rejected_df, f"{output}/refused_requests"),
    )
    return results


def load_contract_files(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Load a directory or table of contract files and return their typed field rows.

    Writes ``contract_fields``, and ``invalid_files`` with each file's rule violations.
    """
    require_disjoint_paths(spark, output, files)
    fields = contract_files.extract_contract_fields(
        _validate_contract_files(spark, files, output)
    )
    return replace_table(fields, f"{output}/contract_fields")


def sync_contract_files(
    spark: SparkSession, files: str, registry: str, output: str
) -> DataFrame:
    """Upsert a directory or table of contract files into the registry, keeping one active version.

    Writes ``registry`` and ``invalid_files``. Returns the merged rows with their merge outcomes.
    """
    require_disjoint_paths(spark, output, files, registry)
    validated_df = _validate_contract_files(spark, files, output)
    merged_df = contract_files.upsert_into_registry(
        validated_df, REGISTRY.read(spark, registry)
    )
    replace_table(merged_df.select(*REGISTRY.columns), f"{output}/registry")
    return merged_df


def draft_contracts(
    spark: SparkSession, feed: str, registry: str, output: str
) -> DataFrame:
    """Infer a draft contract for each unregistered vendor from all of its valid messages.

    Writes DRAFT rows with the registry schema to ``draft_contracts`` and returns the inferred
    fields.
    """
    require_disjoint_paths(spark, output, feed, registry)
    messages = get_valid_messages(FEED.read(spark, feed))
    fields = materialize(
        onboarding.infer_draft_fields(messages, REGISTRY.read(spark, registry))
    )
    replace_table(onboarding.draft_contracts(fields), f"{output}/draft_contracts")
    return fields.drop("drafted_at")


def _validate_contract_files(spark: SparkSession, files: str, output: str) -> DataFrame:
    validated_df = materialize(
        contract_files.validate_files(read_contract_files(spark, files))
    )
    invalid_df = validated_df.filter(f"NOT {contract_files.IS_VALID}")
    columns = ["path", "modified_at", "content", "broken_rules"]
    replace_table(invalid_df.select(*columns), f"{output}/invalid_files")
    return validated_df
