"""Streaming queries that run a subscriber over all available input and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from feedwarden.scratch import new_scratch_folder
from feedwarden.sources.tables import (
    AGENT_REPLIES,
    APPROVAL_REQUESTS,
    DRIFT_LOG,
    DRIFT_MESSAGES,
    FEED,
    REGISTRY,
    Table,
    get_table_locations,
)
from feedwarden.streaming.archiver import FeedArchiver
from feedwarden.streaming.detector import DriftDetector
from feedwarden.streaming.feed_watchers import (
    DeadLetterRates,
    SchemaCatalog,
    WindowedSchema,
)
from feedwarden.streaming.heal_loop import HealLoop
from feedwarden.streaming.live_log import ApprovalApplier, SharedDriftLog
from feedwarden.streaming.resolvers import DriftResolver, RuleResolver
from feedwarden.streaming.subscriber import Pacing, Subscriber
from feedwarden.streaming.topic_watchers import DriftAlertSubscriber, ReplyTimeouts


def stream_detect_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each daily batch's drift events from the feed stream."""
    return _catch_up(DriftDetector, spark, folder, FEED, REGISTRY)


def stream_schema_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Build a catalog of all fields observed for each vendor."""
    return _catch_up(SchemaCatalog, spark, folder, FEED, REGISTRY)


def stream_windowed_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer vendor schemas over hourly event-time windows."""
    return _catch_up(WindowedSchema, spark, folder, FEED)


def stream_dead_letter_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hourly dead-letter rate for each sender."""
    return _catch_up(DeadLetterRates, spark, folder, FEED)


def stream_dedup_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the feed, deduplicating redeliveries and producer retries."""
    return _catch_up(FeedArchiver, spark, folder, FEED)


def stream_resolve_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve messages from the drift topic, writing one log row per message."""
    return _catch_up(
        DriftResolver, spark, folder, DRIFT_MESSAGES, AGENT_REPLIES, REGISTRY
    )


def stream_decide_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the decision rules to each drift message, retaining history across micro-batches."""
    return _catch_up(RuleResolver, spark, folder, DRIFT_MESSAGES, DRIFT_LOG)


def stream_apply_approvals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the logged events resolved by the approval stream."""
    return _catch_up(ApprovalApplier, spark, folder, APPROVAL_REQUESTS, DRIFT_LOG)


def stream_heal_loop(spark: SparkSession, folder: str) -> DataFrame:
    """Detect drift per batch of 1000 deliveries against contracts healed by earlier batches."""
    return _catch_up(HealLoop, spark, folder, FEED, REGISTRY, DRIFT_LOG)


def stream_shared_drift_log(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the drift message and approval streams into a shared drift log."""
    tables = (DRIFT_MESSAGES, APPROVAL_REQUESTS, AGENT_REPLIES, DRIFT_LOG)
    return _catch_up(SharedDriftLog, spark, folder, *tables)


def stream_drift_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each burst of identical drift messages into a single alert."""
    return _catch_up(DriftAlertSubscriber, spark, folder, DRIFT_MESSAGES)


def stream_reply_timeouts(spark: SparkSession, folder: str) -> DataFrame:
    """Join each drift message to the earliest model reply within the timeout, if any."""
    return _catch_up(ReplyTimeouts, spark, folder, DRIFT_MESSAGES, AGENT_REPLIES)


def _catch_up(
    kind: type[Subscriber], spark: SparkSession, folder: str, *tables: Table
) -> DataFrame:
    subscriber = kind(
        spark,
        *get_table_locations(folder, *tables),
        new_scratch_folder(spark, "stream")
    )
    return subscriber.run(Pacing(until_caught_up=True))
