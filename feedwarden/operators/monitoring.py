"""Detect issues that schema comparison misses: sequence gaps, silent vendors and fill rate drops."""

from pyspark.sql import DataFrame

from feedwarden.functions.text import first_matching_label
from feedwarden.functions.times import utc_day
from feedwarden.operators.envelopes import get_valid_messages, with_header
from feedwarden.operators.frames import (
    project,
    aggregate_by,
    with_columns,
    with_global_aggregates,
)
from feedwarden.operators.inference import BATCH_KEY, Census
from feedwarden.operators.ordering import with_previous
from feedwarden.operators.registry import active_rows


def summarize_sender_activity(messages: DataFrame) -> DataFrame:
    """Return each vendor's valid delivery count and its first and last publish timestamps."""
    return aggregate_by(
        messages,
        ["vendor_id"],
        message_count="count(*)",
        first_seen="min(published_at)",
        last_seen="max(published_at)",
    )


def find_silent_vendors(
    feed: DataFrame, registry: DataFrame, min_days: int = 7
) -> DataFrame:
    """Return active vendors with no valid messages in the feed's last ``min_days`` days, or ever."""
    vendors = active_rows(registry).select("vendor_id", "version", "contact_email")
    vendor_activity = vendors.join(
        summarize_sender_activity(get_valid_messages(feed)), "vendor_id", "left"
    )
    freshness = project(
        with_global_aggregates(vendor_activity, feed, feed_end="max(published_at)"),
        *vendors.columns,
        "last_seen",
        days_silent=f"datediff({utc_day('feed_end')}, {utc_day('last_seen')})",
    )
    return freshness.filter(f"last_seen IS NULL OR days_silent >= {min_days}")


def find_sequence_gaps(messages: DataFrame) -> DataFrame:
    """Return each vendor's ranges of missing sequence numbers and when the sequence resumed."""
    sequence_numbers = aggregate_by(
        with_header(messages).filter("sequence IS NOT NULL"),
        ["vendor_id", "sequence"],
        resumed_at="min(published_at)",
    )
    lagged = with_previous(
        sequence_numbers, ["vendor_id"], ["sequence"], "sequence", "previous"
    )
    return project(
        lagged.filter("previous + 1 < sequence"),
        "vendor_id",
        gap_start="previous + 1",
        gap_end="sequence - 1",
        missing_count="CAST(sequence - 1 AS DECIMAL(19)) - CAST(previous AS DECIMAL(19))",
        resumed_at="resumed_at",
    )


def detect_masked_field_loss(
    census: Census, baseline_days: int = 7, min_messages: int = 5
) -> DataFrame:
    """Return fields that are still present but whose fill rate is under half the trailing baseline."""

    def trailing_sum(count_column: str, *keys: str) -> str:
        return (
            f"sum({count_column}) OVER (PARTITION BY {', '.join(keys)} ORDER BY unix_date(batch_date)"
            f" RANGE BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING)"
        )

    batches = with_columns(
        census.batches, messages_before=trailing_sum("message_count", "vendor_id")
    )
    eligible_batches = batches.filter(
        f"message_count >= {min_messages} AND messages_before >= {min_messages}"
    )
    fields = with_columns(
        census.fields,
        filled_before=trailing_sum("non_null_count", "vendor_id", "field_name"),
    )
    is_below_half_baseline = (
        "CAST(2 * non_null_count AS DECIMAL(19)) * messages_before"
        " < CAST(filled_before AS DECIMAL(19)) * message_count"
    )
    return project(
        fields.join(eligible_batches, list(BATCH_KEY)).filter(is_below_half_baseline),
        *BATCH_KEY,
        "field_name",
        "message_count",
        fill_rate="non_null_count / message_count",
        baseline_rate="filled_before / messages_before",
    )


def build_schema_history(census: Census) -> DataFrame:
    """Return the validity periods of each field's observed type and the reason each one ended."""
    field_keys = ["vendor_id", "field_name"]
    batches = census.batches.filter("field_count > 0")
    periods = collapse_consecutive_runs(
        census.fields, batches, ["field_name", "field_type"]
    )
    next_start = f"lead(first_date) OVER (PARTITION BY {', '.join(field_keys)} ORDER BY first_date)"
    return project(
        periods,
        *field_keys,
        "first_date AS valid_from",
        "next_date AS valid_to",
        "field_type",
        "batch_count",
        ended_by=first_matching_label(
            {
                "type_change": f"{next_start} = next_date",
                "absent": "next_date IS NOT NULL",
            }
        ),
    )


def collapse_consecutive_runs(
    findings: DataFrame, batches: DataFrame, keys: list[str]
) -> DataFrame:
    """Collapse findings that recur in a vendor's consecutive ``batches`` into runs (gaps and islands).

    Returns one row per vendor, ``keys`` and run, with ``first_date``, ``last_date``, ``batch_count``
    and ``next_date``, the date of the vendor's next batch. Each window has at most one row per day.
    """
    date_window = "OVER (PARTITION BY vendor_id ORDER BY batch_date)"
    numbered_batches = project(
        batches,
        *BATCH_KEY,
        number=f"row_number() {date_window}",
        next_date=f"lead(batch_date) {date_window}",
    )
    partition_keys = ["vendor_id", *keys]
    runs = with_columns(
        findings.join(numbered_batches, list(BATCH_KEY)),
        run=f"number - row_number() OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY batch_date)",
    )
    return aggregate_by(
        runs,
        [*partition_keys, "run"],
        first_date="min(batch_date)",
        last_date="max(batch_date)",
        next_date="max_by(next_date, batch_date)",
        batch_count="count(*)",
    ).drop("run")
