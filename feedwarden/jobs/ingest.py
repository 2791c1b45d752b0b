"""Jobs that ingest or quarantine the feed's records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedwarden.operators import conformance, healing
from feedwarden.operators.backfill import reshape_records
from feedwarden.operators.envelopes import (
    days_of,
    dead_letters,
    decode,
    filter_by_date_range,
)
from feedwarden.operators.frames import with_columns
from feedwarden.operators.registry import get_active_contracts
from feedwarden.operators.requests import convert_heal_requests
from feedwarden.scratch import materialize
from feedwarden.sources.sinks import DailyTable, replace_table, require_disjoint_paths
from feedwarden.sources.tables import FEED, HEAL_REQUESTS, REGISTRY


def ingest_records(
    spark: SparkSession,
    feed: str,
    registry: str,
    output: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Ingest the records that conform to their contract and quarantine all other messages.

    A single write stores each message under ``records/zone=accepted`` or
    ``records/zone=quarantine``, partitioned by day. A rerun overwrites its date partitions in both
    zones. Returns the stored records.
    """
    require_disjoint_paths(spark, output, feed, registry)
    feed_df = filter_by_date_range(FEED.read(spark, feed), first_day, last_day)
    batch_dates = materialize(days_of(feed_df).distinct())
    contracts = get_active_contracts(REGISTRY.read(spark, registry))
    classified_df = conformance.classify_records(
        feed_df, contracts, batch_dates.count()
    )
    records = with_columns(
        classified_df, zone="IF(disposition = 'accepted', 'accepted', 'quarantine')"
    )
    table = DailyTable(f"{output}/records", sections=("zone",))
    table.replace_laid_out(records, batch_dates)
    return table.read_like(records)


def quarantine_dead_letters(spark: SparkSession, feed: str, output: str) -> DataFrame:
    """Write invalid messages with their raw bytes to ``dead_letters`` by day, and return them."""
    require_disjoint_paths(spark, output, feed)
    feed_df = FEED.read(spark, feed)
    dead_letters_df = materialize(dead_letters(decode(feed_df)))
    DailyTable(f"{output}/dead_letters").replace_days(dead_letters_df, days_of(feed_df))
    return dead_letters_df


def replay_after_heal(
    spark: SparkSession, feed: str, registry: str, requests: str, output: str
) -> DataFrame:
    """Revalidate the healed vendors' records against their new contracts.

    Writes the newly valid records to ``recovered_records`` and returns counts per vendor.
    """
    require_disjoint_paths(spark, output, feed, registry, requests)
    registry_df = REGISTRY.read(spark, registry)
    healed_contracts = healing.get_final_contracts(
        convert_heal_requests(HEAL_REQUESTS.read(spark, requests)), registry_df
    )
    changes = materialize(
        conformance.get_contract_changes(
            get_active_contracts(registry_df), healed_contracts
        )
    )
    validated_df = materialize(
        conformance.validate_before_and_after(FEED.read(spark, feed), changes)
    )
    recovered_df = validated_df.filter("passes_now AND NOT passed_before").drop(
        "passes_now", "passed_before"
    )
    replace_table(recovered_df, f"{output}/recovered_records")
    return conformance.summarize_heal_impact(validated_df, changes)


def backfill_records(
    spark: SparkSession, feed: str, registry: str, requests: str, output: str
) -> DataFrame:
    """Backfill the healed vendors' historical records to match their latest contract schemas.

    Column renames are applied, so readers see one schema across the change. Writes deduplicated
    messages to ``records``, partitioned by day; a rerun overwrites its date partitions. Returns
    the stored records.
    """
    require_disjoint_paths(spark, output, feed, registry, requests)
    change_requests = convert_heal_requests(HEAL_REQUESTS.read(spark, requests))
    contracts = materialize(
        healing.get_final_contracts(change_requests, REGISTRY.read(spark, registry))
    )
    feed_df = FEED.read(spark, feed)
    batch_dates = materialize(days_of(feed_df).distinct())
    records = reshape_records(feed_df, contracts, batch_dates.count())
    table = DailyTable(f"{output}/records")
    table.replace_laid_out(records, batch_dates)
    return table.read_like(records)
