"""Build run summaries and derive vendor health metrics and anomalies from them."""

from pyspark.sql import DataFrame

from feedwarden.functions.text import first_matching_label, deterministic_id
from feedwarden.functions.times import utc_day
from feedwarden.operators.detection import Detection
from feedwarden.operators.frames import (
    project,
    union_by_name,
    aggregate_by,
    with_columns,
)
from feedwarden.operators.inference import BATCH_KEY


def summarize_runs(
    detection: Detection, dead_letters: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Summarize each daily run per vendor; dead letters from unknown senders have a null vendor."""
    run_columns = [*BATCH_KEY, "contract_version"]
    inputs = [
        project(
            detection.batches, *run_columns, at="first_seen", processed="message_count"
        ),
        project(
            dead_letters,
            *run_columns,
            at="published_at",
            processed="deliveries",
            rejected="deliveries",
        ),
        decisions.select(*BATCH_KEY, "resolution_status"),
    ]
    runs = aggregate_by(
        union_by_name(inputs),
        BATCH_KEY,
        run_id=deterministic_id("run", "batch_date"),
        run_at="min(at)",
        records_processed="sum(processed)",
        records_rejected="coalesce(sum(rejected), 0)",
        schema_version="max(contract_version)",
        drift_detected="count(resolution_status) > 0",
        auto_healed="bool_or(resolution_status <=> 'AUTO_HEALED')",
        human_approval_required="bool_or(resolution_status <=> 'PENDING_APPROVAL')",
    )
    return runs.withColumnRenamed("batch_date", "run_date")


def get_vendor_runs(audit: DataFrame) -> DataFrame:
    """Return deduplicated summaries with a non-null vendor and run time, adding the UTC ``day``."""
    runs = audit.filter("vendor_id IS NOT NULL AND run_at IS NOT NULL").distinct()
    return with_columns(runs, day=utc_day("run_at"))


def vendor_health(audit: DataFrame) -> DataFrame:
    """Return run, drift and rejection metrics and the current contract version per vendor."""
    processed = "coalesce(sum(records_processed), 0)"
    rejected = "coalesce(sum(records_rejected), 0)"
    return aggregate_by(
        get_vendor_runs(audit),
        ["vendor_id"],
        runs="count(*)",
        drift_runs="count_if(drift_detected)",
        healed_runs="count_if(auto_healed)",
        approval_runs="count_if(human_approval_required)",
        records_processed=processed,
        records_rejected=rejected,
        reject_rate=f"try_divide({rejected}, {processed})",
        last_run_at="max(run_at)",
        last_drift_at="max(run_at) FILTER (WHERE drift_detected)",
        schema_version=(
            "max_by(schema_version, struct(schema_version IS NOT NULL, run_at, schema_version))"
        ),
    )


def reconcile_audit_with_log(audit: DataFrame, log: DataFrame) -> DataFrame:
    """Return mismatches between the run summaries and the drift log, by vendor and day."""
    events = project(log, "vendor_id", "resolution_status", day=utc_day("detected_at"))
    daily_stats = aggregate_by(
        union_by_name([get_vendor_runs(audit), events]),
        ["vendor_id", "day"],
        run_count="count(run_at)",
        event_count="count(resolution_status)",
        says_drift="count_if(drift_detected) > 0",
        says_healed="count_if(auto_healed) > 0",
        says_escalated="count_if(human_approval_required) > 0",
        logged_healed="count_if(resolution_status = 'AUTO_HEALED') > 0",
        logged_escalated="count_if(resolution_status != 'AUTO_HEALED') > 0",
    )
    mismatch = first_matching_label(
        {
            "no_run": "run_count = 0",
            "unlogged_drift": "says_drift AND event_count = 0",
            "unreported_drift": "NOT says_drift AND event_count > 0",
            "heal_flag": "says_healed != logged_healed",
            "approval_flag": "says_escalated != logged_escalated",
        }
    )
    return daily_stats.selectExpr(
        "vendor_id", "day", f"{mismatch} AS mismatch", "run_count", "event_count"
    ).filter("mismatch IS NOT NULL")


def detect_volume_anomalies(
    audit: DataFrame, window_days: int = 14, min_days: int = 5, factor: int = 3
) -> DataFrame:
    """Find days when a vendor's volume is over ``factor`` times above or below its rolling median."""
    daily_volumes = aggregate_by(
        get_vendor_runs(audit).filter("records_processed IS NOT NULL"),
        ["vendor_id", "day"],
        records="sum(records_processed)",
    )
    prior_volumes = (
        "sort_array(collect_list(records) OVER (PARTITION BY vendor_id ORDER BY unix_date(day)"
        f" RANGE BETWEEN {window_days} PRECEDING AND 1 PRECEDING))"
    )
    median = (
        "get(before, (size(before) - 1) >> 1) / 2 + get(before, size(before) >> 1) / 2"
    )
    with_baseline = project(
        with_columns(daily_volumes, before=prior_volumes),
        *daily_volumes.columns,
        baseline=median,
        baseline_days="size(before)",
    )
    direction = first_matching_label(
        {
            "spike": f"records > baseline * {factor}",
            "drop": f"records * {factor}D < baseline",
        }
    )
    flagged = with_columns(with_baseline, direction=direction)
    return flagged.filter(
        f"baseline_days >= {min_days} AND baseline > 0 AND direction IS NOT NULL"
    )
