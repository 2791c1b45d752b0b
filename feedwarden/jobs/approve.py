"""Jobs that apply manual approvals and rejections."""

from pyspark.sql import DataFrame, SparkSession

from feedwarden.jobs.heal import heal_once
from feedwarden.operators import approvals
from feedwarden.scratch import materialize
from feedwarden.session import run_concurrently
from feedwarden.sources.sinks import (
    overwrite_log_partitions,
    replace_table,
    require_disjoint_paths,
)
from feedwarden.sources.tables import APPROVAL_REQUESTS, DRIFT_LOG, REGISTRY


def apply_approvals(
    spark: SparkSession, requests: str, log: str, output: str
) -> DataFrame:
    """Merge approvals and rejections into a copy of the drift log and return the merged log.

    Writes ``drift_log``, partitioned by day, and ``refused_requests``. The input log is never
    modified, so a failure mid-write loses no events and reruns are idempotent.
    """
    require_disjoint_paths(spark, output, requests, log)
    requests_df = APPROVAL_REQUESTS.read(spark, requests)
    events_df = DRIFT_LOG.read(spark, log)

    def write_log() -> DataFrame:
        decisions_df = approvals.get_earliest_decisions(requests_df)
        merged_df = materialize(approvals.merge_decisions(decisions_df, events_df))
        overwrite_log_partitions(merged_df, output)
        return merged_df

    def write_rejected_requests() -> None:
        rejected_df = approvals.build_approval_responses(requests_df, events_df).filter(
            "status_code != 200"
        )
        replace_table(rejected_df.drop("new_status"), f"{output}/refused_requests")

    return run_concurrently(spark, write_log, write_rejected_requests)[0]


def apply_approved_drift(
    spark: SparkSession, requests: str, log: str, registry: str, output: str
) -> DataFrame:
    """Create new contract versions from newly approved drift events.

    Writes ``settled_events`` and then the ``heal-contracts`` tables. An event whose change is
    rejected stays APPROVED. Returns the outcomes, with the event id as ``request_key``.
    """
    require_disjoint_paths(spark, output, requests, log, registry)
    decisions_df = approvals.get_earliest_decisions(
        APPROVAL_REQUESTS.read(spark, requests)
    )
    decided_df = approvals.settled_events(decisions_df, DRIFT_LOG.read(spark, log))
    changes_df = approvals.to_change_requests(
        replace_table(decided_df, f"{output}/settled_events")
    )
    return heal_once(changes_df, REGISTRY.read(spark, registry), output)
