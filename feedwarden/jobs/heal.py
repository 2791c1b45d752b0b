"""Contract healing job. Every contract change is applied exactly once through a ledger."""

from pyspark.sql import DataFrame, SparkSession

from feedwarden.operators import healing
from feedwarden.operators.frames import union_by_name
from feedwarden.operators.requests import (
    REQUEST_COLUMNS,
    REQUEST_KEY,
    RESULT_SCHEMA,
    get_request_outcomes,
    convert_heal_requests,
    get_rejected_requests,
    get_revisions,
)
from feedwarden.scratch import materialize
from feedwarden.session import run_concurrently
from feedwarden.sources.journal import Journal
from feedwarden.sources.sinks import (
    get_rejected_changes_journal,
    replace_table,
    require_disjoint_paths,
)
from feedwarden.sources.tables import HEAL_REQUESTS, REGISTRY


def heal_contracts(
    spark: SparkSession, requests: str, registry: str, output: str
) -> DataFrame:
    """Validate and apply contract change requests in the order received, bumping versions.

    Writes ``registry``, ``refused_changes`` and ``heal_ledger``. Returns every request's outcome.
    """
    require_disjoint_paths(spark, output, requests, registry)
    changes_df = convert_heal_requests(HEAL_REQUESTS.read(spark, requests))
    return heal_once(changes_df, REGISTRY.read(spark, registry), output)


def heal_once(
    requests: DataFrame,
    registry: DataFrame,
    output: str,
    heal: healing.Healer = healing.apply_requests,
) -> DataFrame:
    """Process the change requests not yet recorded in ``output`` and return all outcomes so far.

    A run's outcomes and resulting versions are committed to the ledger atomically, so a request is
    either both recorded and applied or neither. The output registry is ``registry`` plus every
    version in the ledger, so a run can be safely retried after a failure at any point.

    If a contract in ``registry`` has changed without merging earlier heals, those are reapplied on
    top of it. Any that no longer apply are recorded as rejected rather than silently dropped.
    """
    spark = requests.sparkSession
    ledger = Journal(spark, f"{output}/heal_ledger", RESULT_SCHEMA, REQUEST_KEY)
    if next_commit_id := ledger.size():
        unmerged_df = materialize(
            healing.find_unmerged_requests(ledger.current(), registry)
        )
        registry = materialize(
            healing.build_revised_registry(
                registry, get_revisions(unmerged_df.filter("NOT is_stale"))
            )
        )
        unprocessed_df = requests.join(ledger.history(), REQUEST_KEY, "left_anti")
        stale_df = unmerged_df.filter("is_stale").select(REQUEST_COLUMNS)
        requests = materialize(union_by_name([unprocessed_df, stale_df]))
    should_commit = not next_commit_id or not requests.isEmpty()
    if should_commit:
        ledger.commit(heal(requests, registry), next_commit_id)

    def write_registry() -> None:
        output_df = registry
        if should_commit:
            output_df = healing.build_revised_registry(
                registry, get_revisions(ledger.rows_of(next_commit_id))
            )
        replace_table(output_df, f"{output}/registry")

    def sync_rejected_changes() -> None:
        rejected_journal = get_rejected_changes_journal(spark, output)
        for commit_id in range(rejected_journal.size(), ledger.size()):
            rejected_journal.commit(
                get_rejected_requests(ledger.rows_of(commit_id)), commit_id
            )

    run_concurrently(spark, write_registry, sync_rejected_changes)
    return get_request_outcomes(ledger.current())
