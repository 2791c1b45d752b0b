"""End-to-end jobs that run from the raw feed through drift resolution."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedwarden.jobs.heal import heal_once
from feedwarden.operators import closed_loop
from feedwarden.operators.detection import Detection, detect_with_dead_letters
from feedwarden.operators.drift_log import build_approval_queues
from feedwarden.operators.envelopes import days_of, filter_by_date_range
from feedwarden.operators.field_edits import apply_additions
from feedwarden.operators.frames import project, union_by_name
from feedwarden.operators.healing import build_revised_registry
from feedwarden.operators.resolution import get_auto_healed_changes
from feedwarden.operators.run_audit import summarize_runs
from feedwarden.scratch import materialize
from feedwarden.session import run_concurrently
from feedwarden.sources.sinks import (
    DailyTable,
    append_to_log,
    get_drift_log_table,
    overwrite_log_partitions,
    replace_table,
    require_disjoint_paths,
)
from feedwarden.sources.tables import DRIFT_LOG, FEED, REGISTRY, RUN_AUDIT


def detect_resolve_heal(
    spark: SparkSession, feed: str, registry: str, log: str, output: str
) -> DataFrame:
    """Detect drift in the feed, apply rule-based resolution, log it, and heal the contracts.

    Writes ``dead_letters``, ``drift_log``, ``pending_approvals`` and, only after the log, the
    ``heal-contracts`` tables. Event IDs are deterministic, so restarting after any stage does not
    duplicate log rows or version bumps. ``log`` is the existing drift history. Returns the
    resolved events.
    """
    require_disjoint_paths(spark, output, feed, registry, log)
    feed_df = FEED.read(spark, feed)
    registry_df = REGISTRY.read(spark, registry)
    detection, dead_letters = detect_with_dead_letters(feed_df, registry_df)
    resolved_df = closed_loop.decide_resolutions(
        detection.events("detected_at"), DRIFT_LOG.read(spark, log)
    )
    dead_letter_table = DailyTable(f"{output}/dead_letters")
    events, _ = run_concurrently(
        spark,
        lambda: materialize(closed_loop.with_log_columns(resolved_df)),
        lambda: dead_letter_table.replace_days(dead_letters, days_of(feed_df)),
    )
    append_to_log(events, output, are_final=False)
    changes = get_auto_healed_changes(events, seq="event_seq")
    full_log = get_drift_log_table(output).read(spark, DRIFT_LOG.schema)
    heal_outcomes, _ = run_concurrently(
        spark,
        lambda: heal_once(changes, registry_df, output, apply_additions),
        lambda: replace_table(
            build_approval_queues(full_log, registry_df), f"{output}/pending_approvals"
        ),
    )
    results = project(
        heal_outcomes, "version", event_id="request_key", heal_status="status_code"
    )
    return events.join(results, "event_id", "left").select(
        *closed_loop.DECISION_COLUMNS
    )


def replay_self_healing(
    spark: SparkSession, feed: str, registry: str, log: str, output: str
) -> DataFrame:
    """Replay the feed day by day, validating each day against the contracts as healed so far.

    Writes the replay's ``drift_log`` and final ``registry``, and returns the resolved events.
    """
    require_disjoint_paths(spark, output, feed, registry, log)
    feed_df = FEED.read(spark, feed)
    registry_df = REGISTRY.read(spark, registry)
    detection = Detection.daily(feed_df, registry_df)
    recent_fields = closed_loop.collect_recent_fields(
        DRIFT_LOG.read(spark, log), "detected_at", "event_id"
    )
    events = materialize(
        closed_loop.replay_batches(detection, registry_df, recent_fields)
    )
    healed_registry = build_revised_registry(
        registry_df, closed_loop.get_replayed_revisions(events)
    )
    partition_dates = project(days_of(feed_df), detected_date="batch_date")
    run_concurrently(
        spark,
        lambda: overwrite_log_partitions(
            closed_loop.with_log_columns(events), output, partition_dates
        ),
        lambda: replace_table(healed_registry, f"{output}/registry"),
    )
    return events.select(*closed_loop.DECISION_COLUMNS)


def build_run_audit(
    spark: SparkSession,
    feed: str,
    registry: str,
    log: str,
    output: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Summarize the messages and drift resolutions of each daily run per vendor.

    Writes ``run_audit`` partitioned by day, overwriting only the partitions in the date range.
    Detecting repeat drift requires earlier days, so each day's drift is cached in ``findings`` and
    an earlier day is parsed only if it is not cached yet. A day must be rerun if its messages or
    contracts have changed.
    """
    require_disjoint_paths(spark, output, feed, registry, log)
    findings_table = DailyTable(f"{output}/findings")
    feed_df = FEED.read(spark, feed)
    start_day = first_day and _first_day_to_parse(
        feed_df, findings_table.stored_days(spark), first_day
    )
    feed_df = filter_by_date_range(feed_df, start_day, last_day)
    detection, dead_letters = detect_with_dead_letters(
        feed_df, REGISTRY.read(spark, registry)
    )
    events = detection.events().select(
        *detection.keys, "event_seq", "field_name", "severity"
    )
    # Add a marker row per day so that days without drift are also recorded as parsed.
    findings_table.replace_days(union_by_name([events, days_of(feed_df).distinct()]))
    if start_day:
        prior_events = (
            findings_table.read_like(events)
            .filter(col("batch_date") < start_day)
            .dropna()
        )
        events = union_by_name(
            [
                closed_loop.get_recent_events(prior_events, "batch_date", "event_seq"),
                events,
            ]
        )
    resolved_df = closed_loop.decide_resolutions(events, DRIFT_LOG.read(spark, log))
    runs = summarize_runs(detection, dead_letters, resolved_df)
    runs = materialize(runs.filter(col("run_date") >= first_day) if first_day else runs)
    audit_table = DailyTable(f"{output}/run_audit", "run_date")
    audit_table.replace_days(runs.select(*RUN_AUDIT.columns, "run_date"))
    return runs


def _first_day_to_parse(feed: DataFrame, parsed: set[date], first_day: date) -> date:
    """Return the feed's earliest unparsed day or ``first_day``, whichever is earlier."""
    parsed_since = first_day
    while parsed_since - timedelta(days=1) in parsed:
        parsed_since -= timedelta(days=1)
    earlier_days = days_of(
        filter_by_date_range(feed, None, parsed_since - timedelta(days=1))
    ).distinct()
    return min({day for (day,) in earlier_days.collect()} - parsed, default=first_day)
