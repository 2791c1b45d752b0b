"""Queries that validate the feed against contracts: drift detection, triage and ingestion."""

from pyspark.sql import DataFrame, SparkSession

from feedwarden.jobs import detect, ingest, loop
from feedwarden.operators import conformance, triage
from feedwarden.operators.detection import (
    Detection,
    build_events_with_nullability,
    find_tightened_nullability,
    find_unchecked_vendors,
)
from feedwarden.operators.envelopes import get_valid_messages
from feedwarden.operators.inference import Census
from feedwarden.operators.monitoring import summarize_sender_activity
from feedwarden.operators.registry import get_active_contracts
from feedwarden.scratch import new_scratch_folder
from feedwarden.sources.tables import (
    CONSUMER_FIELDS,
    DRIFT_LOG,
    FEED,
    HEAL_REQUESTS,
    PLANNED_MIGRATIONS,
    REGISTRY,
    get_table_locations,
)


def detect_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect and classify drift between each vendor's daily schema and its contract."""
    input_paths = get_table_locations(folder, FEED, REGISTRY)
    return detect.detect_drift(
        spark, *input_paths, new_scratch_folder(spark, "detect")
    ).drop("detected_at")


def detect_drift_per_pull(
    spark: SparkSession, folder: str, pull_size: int = 1000
) -> DataFrame:
    """Return the drift a subscriber would report by checking each micro-batch independently."""
    feed = FEED.load(spark, folder)
    registry = REGISTRY.load(spark, folder)
    return Detection.per_pull(feed, registry, pull_size).events()


def drift_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return one report per compared batch, including batches with no drift."""
    return _build_daily_detection(spark, folder).reports()


def nullability_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find fields that are nullable in the contract but always populated in a batch."""
    field_stats = Census.take(get_valid_messages(FEED.load(spark, folder)))
    return find_tightened_nullability(
        field_stats, get_active_contracts(REGISTRY.load(spark, folder))
    )


def detect_drift_with_nullability(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily drift events and newly required fields, numbered together within each batch."""
    field_stats = Census.take(get_valid_messages(FEED.load(spark, folder))).stored()
    return build_events_with_nullability(field_stats, REGISTRY.load(spark, folder))


def publish_drift_events(spark: SparkSession, folder: str) -> DataFrame:
    """Publish drift events as JSON messages with routing attributes and read the topic back."""
    detection = _build_daily_detection(spark, folder).stored()
    output_path = new_scratch_folder(spark, "publish")
    return detect.publish(
        detection.events("detected_at"), output_path, detection.batches
    ).selectExpr(
        "batch_date",
        "attributes.vendor_id",
        "event_seq",
        "attributes.drift_type",
        "attributes.severity",
        "attributes.is_safe_to_auto_heal",
        "published_at AS detected_at",
        "CAST(data AS STRING) AS data",
    )


def unknown_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Find vendors whose messages are not validated because they have no usable contract."""
    registry = REGISTRY.load(spark, folder)
    activity = summarize_sender_activity(get_valid_messages(FEED.load(spark, folder)))
    unmatched_vendors = activity.join(
        get_active_contracts(registry), "vendor_id", "left_anti"
    )
    return find_unchecked_vendors(unmatched_vendors, registry)


def drift_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group consecutive daily reports of the same drift into episodes."""
    return triage.build_drift_episodes(_build_daily_detection(spark, folder).stored())


def drift_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the message count and first message for each type change or new field."""
    return triage.compute_drift_evidence(
        get_valid_messages(FEED.load(spark, folder)), REGISTRY.load(spark, folder)
    )


def consumer_aware_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute drift severity based on each field's downstream consumers."""
    consumer_fields = CONSUMER_FIELDS.load(spark, folder)
    return triage.compute_consumer_aware_severity(
        _build_daily_detection(spark, folder), consumer_fields
    )


def planned_migration_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match drift events to migration plans to separate planned from unplanned changes."""
    events = _build_daily_detection(spark, folder).events()
    return triage.match_migration_plans(events, PLANNED_MIGRATIONS.load(spark, folder))


def rename_candidates_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Find candidates for ambiguous renames by value overlap between dropped and new fields."""
    events = _build_daily_detection(spark, folder).events()
    return triage.find_rename_candidates(
        events, get_valid_messages(FEED.load(spark, folder))
    )


def contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count records that violate their contract by day, field and rule."""
    contracts = get_active_contracts(REGISTRY.load(spark, folder))
    return conformance.summarize_violations(FEED.load(spark, folder), contracts)


def ingest_conformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's ingestion outcome: accepted, or quarantined with a reason."""
    input_paths = get_table_locations(folder, FEED, REGISTRY)
    return ingest.ingest_records(
        spark, *input_paths, new_scratch_folder(spark, "ingest")
    ).select(
        "message_id",
        "vendor_id",
        "disposition",
        "contract_version",
        "bad_fields",
        "extra_fields",
    )


def replay_after_heal(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records recovered and newly rejected after applying the requested heals."""
    input_paths = get_table_locations(folder, FEED, REGISTRY, HEAL_REQUESTS)
    return ingest.replay_after_heal(
        spark, *input_paths, new_scratch_folder(spark, "release")
    )


def backfill_healed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill healed vendors' historical records to conform to their latest contracts."""
    input_paths = get_table_locations(folder, FEED, REGISTRY, HEAL_REQUESTS)
    records = ingest.backfill_records(
        spark, *input_paths, new_scratch_folder(spark, "backfill")
    )
    return records.drop("batch_date", "published_at", "set_aside")


def detect_resolve_heal(spark: SparkSession, folder: str) -> DataFrame:
    """Return each detected event with its rule-based decision and heal outcome."""
    input_paths = get_table_locations(folder, FEED, REGISTRY, DRIFT_LOG)
    return loop.detect_resolve_heal(
        spark, *input_paths, new_scratch_folder(spark, "loop")
    )


def self_healing_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Return the drift that remains when each heal updates the contract for subsequent days."""
    input_paths = get_table_locations(folder, FEED, REGISTRY, DRIFT_LOG)
    return loop.replay_self_healing(
        spark, *input_paths, new_scratch_folder(spark, "replay")
    )


def build_run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Build one audit summary per daily run and vendor."""
    input_paths = get_table_locations(folder, FEED, REGISTRY, DRIFT_LOG)
    return loop.build_run_audit(spark, *input_paths, new_scratch_folder(spark, "audit"))


def _build_daily_detection(spark: SparkSession, folder: str) -> Detection:
    return Detection.daily(FEED.load(spark, folder), REGISTRY.load(spark, folder))
