"""Decode and validate the message envelopes of feed deliveries, and identify dead letters."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from feedwarden.functions.json_text import extract_raw_members, to_variant_map
from feedwarden.functions.text import first_matching_label
from feedwarden.functions.times import day_start, parse_timestamp, utc_day
from feedwarden.functions.variants import extract_number_literal, decode_utf8
from feedwarden.operators.documents import DOCUMENT, with_parsed_document
from feedwarden.operators.frames import (
    with_columns_no_pushdown,
    project,
    aggregate_by,
    with_columns,
)
from feedwarden.operators.ordering import with_running_total
from feedwarden.operators.skew import get_shuffle_partitions

DEAD_LETTER_COLUMNS = [
    "batch_date",
    "message_id",
    "published_at",
    "reason",
    "vendor_id",
    "data",
]
PREVIEW_BYTES = 100

# Several buckets can hash to one partition, so keep each smaller than a partition to limit skew.
_BUCKETS_PER_PARTITION = 4

# A valid vendor ID is a non-empty string, or the JSON text of true or of a non-zero number.
_VENDOR_ID = f"""CASE
    WHEN vendor_kind = 'STRING' THEN nullif(vendor_text, '')
    WHEN vendor_kind = 'BOOLEAN' THEN nullif(vendor_text, 'false')
    WHEN try_cast(vendor_text AS DOUBLE) != 0
        THEN coalesce(exact_vendor, {extract_number_literal("json_text", "vendor_id")})
END"""


def decode(feed: DataFrame) -> DataFrame:
    """Add ``batch_date``, ``vendor_id``, ``payload``, ``payload_keys`` and ``reason``.

    ``payload`` maps each top-level key to its VARIANT value; a missing payload is null and treated
    as empty. ``reason`` is null for a valid message and holds the validation error for a dead
    letter. The vendor is read only from the envelope, because message attributes may be wrong.
    """
    payload = DOCUMENT["payload"]
    parsed = with_parsed_document(
        feed,
        decode_utf8("data"),
        exact_vendor="try_element_at(written, 'vendor_id')",
        exact_payload=to_variant_map(
            extract_raw_members("try_element_at(written, 'payload')")
        ),
    )
    vendor = DOCUMENT["vendor_id"]
    with_raw_vendor = with_columns(
        parsed, vendor_kind=vendor.kind, vendor_text=vendor.text
    )
    with_vendor_id = with_columns_no_pushdown(
        with_raw_vendor, vendor_id=_VENDOR_ID
    ).drop("vendor_kind", "vendor_text")
    reason = first_matching_label(
        {
            "not_utf8": "json_text IS NULL",
            "unparseable": "document IS NULL",
            "not_object": f"vendor_id IS NULL AND NOT {DOCUMENT.is_object}",
            "no_vendor": "vendor_id IS NULL",
            "bad_payload": f"NOT {payload.is_object} AND {payload.is_present}",
        }
    )
    validated = with_columns_no_pushdown(with_vendor_id, reason=reason)
    return with_columns(
        validated,
        batch_date=utc_day("published_at"),
        payload=f"IF(reason IS NULL, coalesce(exact_payload, {payload.members}), NULL)",
        payload_keys=f"coalesce(map_keys(exact_payload), {payload.keys}, array())",
    )


def get_valid_messages(feed: DataFrame) -> DataFrame:
    """Decode the feed and filter out dead letters, keeping redeliveries."""
    return decode(feed).filter("reason IS NULL")


def with_header(decoded: DataFrame) -> DataFrame:
    """Add the envelope's ``schema_version``, ``sequence`` and ``emitted_at``, null if mistyped."""
    with_raw_timestamp = with_columns(decoded, vendor_clock=DOCUMENT["emitted_at"].text)
    return with_columns(
        with_raw_timestamp,
        schema_version=DOCUMENT["schema_version"].string,
        sequence=DOCUMENT["sequence"].integer,
        emitted_at=parse_timestamp("vendor_clock"),
    ).drop("vendor_clock")


def envelopes(feed: DataFrame) -> DataFrame:
    """Return one row of typed envelope fields per valid delivery."""
    return project(
        with_header(get_valid_messages(feed)),
        "message_id",
        "published_at",
        "vendor_id",
        "schema_version",
        "sequence",
        "emitted_at",
        field_count="size(payload_keys)",
    )


def deduplicate_and_partition_by_day(feed: DataFrame, num_days: int) -> DataFrame:
    """Deduplicate messages and repartition by day and hash bucket, given a feed of ``num_days``.

    A single shuffle co-locates duplicates and leaves few days in each partition, so the result can
    be written directly to a table partitioned by day.
    """
    num_partitions = get_shuffle_partitions(feed)
    buckets_per_day = -(-_BUCKETS_PER_PARTITION * num_partitions // max(num_days, 1))
    bucket_key = f"struct({utc_day('published_at')}, pmod(xxhash64(message_id), {buckets_per_day}))"
    bucketed = project(feed, "message_id", "published_at", "data", share=bucket_key)
    bucket_window = "PARTITION BY share ORDER BY message_id"
    with_previous_id = with_columns(
        bucketed.repartition(num_partitions, "share"),
        previous=f"lag(message_id) OVER ({bucket_window})",
    )
    return with_previous_id.filter("NOT previous <=> message_id").drop(
        "share", "previous"
    )


def assign_pull_numbers(feed: DataFrame, pull_size: int) -> DataFrame:
    """Map each ``message_id`` to the ``pull_numbers`` in which a subscriber would receive it.

    Every delivery counts toward the pull size, in publish order. Only IDs are ranked, not message
    bodies. Duplicates are adjacent in that order, so they span a contiguous range of pulls.
    """
    if pull_size < 1:
        raise ValueError(f"pull_size must be at least 1, not {pull_size}")
    sort_keys = ["published_at", "message_id"]
    delivery_counts = aggregate_by(feed, sort_keys, copies="count(*)")
    first_pull = f"(last_place - copies) DIV {pull_size} + 1"
    last_pull = f"(last_place - 1) DIV {pull_size} + 1"
    return project(
        with_running_total(delivery_counts, [], sort_keys, "copies", "last_place"),
        "message_id",
        pull_numbers=f"sequence({first_pull}, {last_pull})",
    )


def filter_by_date_range(
    feed: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Filter deliveries to an inclusive UTC date range; ``None`` leaves that end unbounded."""
    if start_date:
        feed = feed.filter(f"published_at >= {day_start(start_date)}")
    if end_date:
        feed = feed.filter(f"published_at < {day_start(end_date + timedelta(days=1))}")
    return feed


def days_of(feed: DataFrame) -> DataFrame:
    """Return the ``batch_date`` of every delivery without parsing its data."""
    return project(feed, batch_date=utc_day("published_at"))


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Return one row per invalid message, with its raw bytes and ``deliveries`` count."""
    invalid_messages = decoded.filter("reason IS NOT NULL")
    return aggregate_by(invalid_messages, DEAD_LETTER_COLUMNS, deliveries="count(*)")


def format_dead_letters(invalid_messages: DataFrame) -> DataFrame:
    """Format dead letters for display, replacing the raw data with its size and a hex preview."""
    return project(
        invalid_messages,
        "message_id",
        "published_at",
        "reason",
        "vendor_id",
        byte_count="length(data)",
        preview_hex=f"hex(substring(data, 1, {PREVIEW_BYTES}))",
        deliveries="deliveries",
    )
