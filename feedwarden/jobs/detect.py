"""Batch job for schema drift detection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedwarden.operators.detection import (
    detect_with_dead_letters,
    find_unchecked_vendors,
)
from feedwarden.operators.drift_topic import to_messages
from feedwarden.operators.envelopes import days_of, filter_by_date_range
from feedwarden.scratch import materialize
from feedwarden.session import run_concurrently
from feedwarden.sources import filesystem
from feedwarden.sources.sinks import DailyTable, require_disjoint_paths
from feedwarden.sources.tables import FEED, REGISTRY


def detect_drift(
    spark: SparkSession,
    feed: str,
    registry: str,
    output: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Compare each vendor's daily schema with its contract and publish drift events.

    Writes ``events``, ``drift_topic``, ``dead_letters`` and ``skipped_vendors``, all partitioned by
    day. Rerunning a day overwrites only that day's partitions. Returns this run's events.
    """
    require_disjoint_paths(spark, output, feed, registry)
    registry_df = REGISTRY.read(spark, registry)
    feed_df = filter_by_date_range(FEED.read(spark, feed), first_day, last_day)
    detection, dead_letters_df = detect_with_dead_letters(feed_df, registry_df)
    events_df, days_df = detection.events("detected_at"), days_of(feed_df)
    if filesystem.exists(spark, output):
        # The days are only evaluated on a rerun, where every table needs them, so compute once.
        days_df = materialize(days_df.distinct())
    skipped_df = detection.batches.filter("NOT has_contract").select(
        *detection.keys, "message_count", "first_seen", "last_seen"
    )

    def write_table(name: str, df: DataFrame) -> None:
        DailyTable(f"{output}/{name}").replace_days(df, days_df)

    run_concurrently(
        spark,
        lambda: write_table("events", events_df),
        lambda: write_table("dead_letters", dead_letters_df),
        lambda: write_table(
            "skipped_vendors", find_unchecked_vendors(skipped_df, registry_df)
        ),
        lambda: publish(events_df, output, days_df),
    )
    return events_df


def publish(events_df: DataFrame, output: str, days_df: DataFrame) -> DataFrame:
    """Publish the events for the days in ``days_df`` to the file-backed drift topic.

    Overwrites messages previously published for those days. Returns all messages in the topic.
    """
    topic = get_drift_topic(output)
    messages_df = to_messages(events_df)
    topic.replace_days(messages_df, days_df)
    return topic.read_like(messages_df)


def get_drift_topic(output: str) -> DailyTable:
    """Return the outbound drift topic under ``output``, which the resolver can read directly."""
    return DailyTable(f"{output}/drift_topic")
