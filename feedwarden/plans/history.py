"""Historical analysis and predictions based on the drift log and run audit tables."""

from pyspark.sql import DataFrame, SparkSession

from feedwarden.jobs import marts
from feedwarden.learning.drift_risk import predict_drift_risk
from feedwarden.operators import drift_log, lineage, log_audit, run_audit
from feedwarden.scratch import new_scratch_folder
from feedwarden.sources.tables import CONSUMER_FIELDS, DRIFT_LOG, REGISTRY, RUN_AUDIT


def drift_log_latest(
    spark: SparkSession,
    folder: str,
    vendor_id: str | None = None,
    severity: str | None = "high",
    limit: int = 50,
) -> DataFrame:
    """Return the latest logged events, by default the last 50 with high severity."""
    return drift_log.get_latest_events(
        DRIFT_LOG.load(spark, folder), vendor_id, severity, limit
    )


def recent_drift_history(
    spark: SparkSession, folder: str, limit: int = 10
) -> DataFrame:
    """Return the most recent logged events for each vendor."""
    return drift_log.get_recent_history(DRIFT_LOG.load(spark, folder), limit)


def repeat_drift_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag logged events whose field had also drifted shortly before."""
    return drift_log.flag_repeat_drift(DRIFT_LOG.load(spark, folder))


def drift_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count logged events by vendor, drift type and severity."""
    return drift_log.summarize_drift(DRIFT_LOG.load(spark, folder))


def resolution_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute heal and escalation rates, with subtotals."""
    return drift_log.compute_resolution_rates(DRIFT_LOG.load(spark, folder))


def time_to_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how long reviewers take to resolve escalated drift."""
    return drift_log.compute_time_to_resolution(DRIFT_LOG.load(spark, folder))


def approval_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily approval backlog size by severity."""
    return drift_log.compute_daily_backlog(DRIFT_LOG.load(spark, folder))


def cross_vendor_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Find identical drift affecting three or more vendors on the same day."""
    return drift_log.find_cross_vendor_incidents(DRIFT_LOG.load(spark, folder))


def drift_contract_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each logged event to the contract version active as of its detection time."""
    return log_audit.join_contract_as_of(
        DRIFT_LOG.load(spark, folder), REGISTRY.load(spark, folder)
    )


def unapplied_heals(spark: SparkSession, folder: str) -> DataFrame:
    """Find changes logged as healed or approved but missing from the active contract."""
    return log_audit.find_unapplied_heals(
        DRIFT_LOG.load(spark, folder), REGISTRY.load(spark, folder)
    )


def rename_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each accepted rename to the field's current name."""
    return lineage.build_rename_lineage(DRIFT_LOG.load(spark, folder))


def downstream_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Find consumers affected directly or transitively by a pending breaking change."""
    log = DRIFT_LOG.load(spark, folder)
    consumer_fields = CONSUMER_FIELDS.load(spark, folder)
    return lineage.compute_downstream_impact(log, consumer_fields)


def vendor_health(spark: SparkSession, folder: str) -> DataFrame:
    """Build the vendor health mart."""
    return marts.build_vendor_health(
        spark, RUN_AUDIT.inside(folder), new_scratch_folder(spark, "mart")
    )


def audit_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return mismatches between the run audit and the drift log by vendor and day."""
    return run_audit.reconcile_audit_with_log(
        RUN_AUDIT.load(spark, folder), DRIFT_LOG.load(spark, folder)
    )


def feed_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect days on which a vendor's record count dropped sharply or spiked."""
    return run_audit.detect_volume_anomalies(RUN_AUDIT.load(spark, folder))


def approval_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Train on past decisions and predict each escalated event's approval probability."""
    output_path = new_scratch_folder(spark, "model")
    return marts.train_approval_model(spark, DRIFT_LOG.inside(folder), output_path)


def auto_heal_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on earlier events and predict each recent event's auto-heal probability."""
    output_path = new_scratch_folder(spark, "model")
    return marts.train_auto_heal_model(spark, DRIFT_LOG.inside(folder), output_path)


def vendor_drift_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each vendor's probability of drift within a week from its earlier runs."""
    return predict_drift_risk(RUN_AUDIT.load(spark, folder))
