"""Drift log queries: event history, drift frequency and resolution metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from feedwarden.functions.text import first_matching_label
from feedwarden.functions.times import micros_between, seconds_between, utc_day
from feedwarden.operators.frames import (
    project,
    union_by_name,
    aggregate_by,
    with_columns,
    with_global_aggregates,
)
from feedwarden.operators.ordering import with_preceding, with_previous, with_rank
from feedwarden.operators.registry import active_rows
from feedwarden.operators.skew import skew_aware_join
from feedwarden.scratch import materialize
from feedwarden.session import run_concurrently
from feedwarden.sources.tables import DRIFT_LOG
from feedwarden.vocabulary import HISTORY_LENGTH

# These columns stay null until a reviewer approves or rejects the event.
APPROVAL_COLUMNS = ("approved_by", "approval_notes", "healed_at")

MAX_LOG_LIMIT = 500
MAX_HISTORY_LIMIT = 50

_NEWEST_FIRST = "ORDER BY detected_at DESC, event_id DESC"
_IS_RESOLVED = "resolution_status IN ('APPROVED', 'REJECTED')"
_LISTED_COLUMNS = [
    "event_id",
    "position",
    "vendor_id",
    "drift_type",
    "detected_at",
    "field_name",
    "old_type",
    "new_type",
    "severity",
    "resolution_status",
    "agent_verdict",
]


def to_log_rows(events: DataFrame, **columns: str) -> DataFrame:
    """Add the given columns and initialize :data:`APPROVAL_COLUMNS` to null."""
    null_columns = {
        name: f"CAST(NULL AS {DRIFT_LOG.columns[name]})" for name in APPROVAL_COLUMNS
    }
    return with_columns(events, **columns, **null_columns)


def get_latest_events(
    log: DataFrame,
    vendor_id: str | None = None,
    severity: str | None = None,
    limit: int = 50,
) -> DataFrame:
    """Return the latest events, optionally filtered by vendor and upper-cased ``severity``."""
    if not 1 <= limit <= MAX_LOG_LIMIT:
        raise ValueError(f"limit must be from 1 to {MAX_LOG_LIMIT}, not {limit}")
    if vendor_id:
        log = log.filter(col("vendor_id") == vendor_id)
    if severity:
        log = log.filter(col("severity") == severity.upper())
    latest_events = log.orderBy(desc("detected_at"), desc("event_id")).limit(limit)
    ranked = with_columns(
        latest_events, position=f"row_number() OVER ({_NEWEST_FIRST})"
    )
    return ranked.selectExpr(*_LISTED_COLUMNS)


def get_recent_history(log: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest ``limit`` events for each vendor, capped at 50.

    Spark also applies the ``row_number`` limit before the shuffle, so no task receives more than
    ``limit`` rows per vendor from each scan task.
    """
    if limit < 1:
        raise ValueError(f"limit must be at least 1, not {limit}")
    position = f"row_number() OVER (PARTITION BY vendor_id {_NEWEST_FIRST})"
    ranked = with_columns(log, position=position)
    latest_events = ranked.filter(f"position <= {min(limit, MAX_HISTORY_LIMIT)}")
    return latest_events.selectExpr(*_LISTED_COLUMNS)


def flag_repeat_drift(log: DataFrame) -> DataFrame:
    """Flag events whose field appears in the vendor's previous five events.

    Also returns the number of those occurrences and the ID of the field's previous drift event.
    """
    events = log.selectExpr("event_id", "vendor_id", "field_name", "detected_at")
    sort_keys = ["detected_at", "event_id"]
    recent_fields, previous_events = run_concurrently(
        log.sparkSession,
        lambda: with_preceding(
            events, ["vendor_id"], sort_keys, "field_name", HISTORY_LENGTH, "names"
        ),
        lambda: with_previous(
            events, ["vendor_id", "field_name"], sort_keys, "event_id", "previous"
        ),
    )
    return project(
        recent_fields.join(previous_events.select("event_id", "previous"), "event_id"),
        "event_id",
        "vendor_id",
        "field_name",
        prior_hits="size(filter(names, name -> name = field_name))",
        is_repeat="array_contains(names, field_name)",
        previous_event_id="previous",
    )


def summarize_drift(log: DataFrame) -> DataFrame:
    """Count events and distinct fields per vendor, drift type and upper-cased severity."""
    return aggregate_by(
        log,
        ["vendor_id", "drift_type", "upper(severity) AS severity"],
        event_count="count(*)",
        field_count="count(DISTINCT field_name)",
        first_detected_at="min(detected_at)",
        last_detected_at="max(detected_at)",
    )


def compute_resolution_rates(log: DataFrame) -> DataFrame:
    """Compute auto-heal and escalation rates per vendor and drift type, per vendor, and overall."""
    level = first_matching_label(
        {"vendor_type": "grouping_id() = 0", "vendor": "grouping_id() = 1"}, "total"
    )
    count_exprs = {
        "event_count": "count(*)",
        "auto_healed": "count_if(resolution_status = 'AUTO_HEALED')",
        "pending": "count_if(resolution_status = 'PENDING_APPROVAL')",
        "approved": "count_if(resolution_status = 'APPROVED')",
        "rejected": "count_if(resolution_status = 'REJECTED')",
    }
    totals = log.rollup("vendor_id", "drift_type").agg(
        *(
            expr(f"{sql} AS {name}")
            for name, sql in {"level": level, **count_exprs}.items()
        )
    )
    return project(
        totals,
        "level",
        "vendor_id",
        "drift_type",
        *count_exprs,
        auto_heal_rate="auto_healed / event_count",
        escalation_rate="(pending + approved + rejected) / event_count",
    )


def compute_time_to_resolution(log: DataFrame) -> DataFrame:
    """Compute the mean, exact median, exact 90th percentile and maximum time to manual resolution.

    There are only a few groups, each covering much of the log, so the quantiles come from a
    distributed ranking instead of collecting each group's durations.
    """
    group_keys = ["drift_type", "severity", "resolution_status"]
    durations = project(
        log.filter(f"{_IS_RESOLVED} AND healed_at >= detected_at"),
        "event_id",
        "drift_type",
        "resolution_status",
        severity="upper(severity)",
        seconds=seconds_between("detected_at", "healed_at"),
    )
    group_sizes = aggregate_by(durations, group_keys, size="count(*)")
    ranked = with_rank(durations, group_keys, ["seconds", "event_id"], "place")
    return aggregate_by(
        skew_aware_join(ranked, group_sizes, group_keys, spread_by="event_id"),
        group_keys,
        event_count="count(*)",
        mean_seconds="avg(seconds)",
        median_seconds="max(seconds) FILTER (WHERE place = (size + 1) DIV 2)",
        p90_seconds="max(seconds) FILTER (WHERE place = (9 * size + 9) DIV 10)",
        max_seconds="max(seconds)",
    )


def compute_daily_backlog(log: DataFrame) -> DataFrame:
    """Count opened, closed and pending escalations per day and severity, filling date gaps."""
    escalated = with_columns(
        log.filter(f"{_IS_RESOLVED} OR resolution_status = 'PENDING_APPROVAL'"),
        severity="upper(severity)",
    )
    closing_day = utc_day("greatest(healed_at, detected_at)")
    opened_events = project(
        escalated, "severity", day=utc_day("detected_at"), opened="1"
    )
    closed_events = project(
        escalated.filter(_IS_RESOLVED), "severity", day=closing_day, closed="1"
    )
    daily_counts = materialize(
        aggregate_by(
            union_by_name([opened_events, closed_events]),
            ["day", "severity"],
            opened="count(opened)",
            closed="count(closed)",
        )
    )
    severities = daily_counts.select("severity").distinct()
    date_ranges = with_global_aggregates(
        severities, daily_counts, days="sequence(min(day), max(day))"
    )
    date_spine = date_ranges.selectExpr("explode(days) AS day", "severity")
    filled = date_spine.join(daily_counts, ["day", "severity"], "left").fillna(0)
    return with_columns(
        filled, backlog="sum(opened - closed) OVER (PARTITION BY severity ORDER BY day)"
    )


def find_cross_vendor_incidents(log: DataFrame, min_vendors: int = 3) -> DataFrame:
    """Find the same drift across vendors on one day, which suggests a shared upstream cause."""
    incident_keys = ["day", "drift_type", "field_name"]
    per_vendor = aggregate_by(
        with_columns(log, day=utc_day("detected_at")),
        [*incident_keys, "vendor_id"],
        events="count(*)",
        first_at="min(detected_at)",
        last_at="max(detected_at)",
    )
    return aggregate_by(
        per_vendor,
        incident_keys,
        vendor_count="count(*)",
        event_count="sum(events)",
        first_vendor_id="min_by(vendor_id, struct(first_at, vendor_id))",
        first_detected_at="min(first_at)",
        last_detected_at="max(last_at)",
    ).filter(f"vendor_count >= {min_vendors}")


def build_approval_queues(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Rank pending events per contract owner, oldest first; events with no owner share a queue.

    Age is measured relative to the log's latest event, so the output is deterministic.
    """
    detail_columns = [
        "vendor_id",
        "drift_type",
        "field_name",
        "severity",
        "detected_at",
    ]
    pending = log.filter("resolution_status = 'PENDING_APPROVAL'").select(
        "event_id", *detail_columns
    )
    owners = active_rows(registry).select("vendor_id", "owner_email")
    pending_with_owner = skew_aware_join(
        pending, owners, ["vendor_id"], "left", spread_by="event_id"
    )
    ranked = with_rank(
        pending_with_owner,
        ["owner_email"],
        ["detected_at", "event_id"],
        "queue_position",
    )
    return project(
        with_global_aggregates(ranked, log, latest="max(detected_at)"),
        "event_id",
        "owner_email",
        "queue_position",
        *detail_columns,
        age_hours=f"{micros_between('detected_at', 'latest')} DIV 3600000000",
    )
