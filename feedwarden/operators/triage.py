"""Enrich detected drift with its duration, root cause, affected consumers and migration plans."""

from pyspark.sql import DataFrame

from feedwarden.functions.text import first_matching_label
from feedwarden.functions.times import utc_day
from feedwarden.functions.value_types import incompatible_type_bits
from feedwarden.operators.detection import Detection
from feedwarden.operators.frames import (
    get_last_per_key,
    project,
    aggregate_by,
    with_columns,
)
from feedwarden.operators.inference import (
    BATCH_KEY,
    extract_message_shapes,
    explode_shape_fields,
)
from feedwarden.operators.monitoring import collapse_consecutive_runs
from feedwarden.operators.profiles import extract_comparable_values
from feedwarden.operators.skew import skew_aware_join, with_group_aggregates
from feedwarden.scratch import materialize

_EVENT_KEY = [*BATCH_KEY, "event_seq"]
_CANDIDATE_GROUP_KEY = ["vendor_id", "offer"]


def build_drift_episodes(detection: Detection) -> DataFrame:
    """Collapse drift repeated in consecutive batches into one row with its first and last date."""
    drift_key = ["drift_type", "field_name", "old_type", "new_type", "severity"]
    return project(
        collapse_consecutive_runs(
            detection.events(), detection.batches.filter("is_compared"), drift_key
        ),
        "vendor_id",
        "drift_type",
        "field_name",
        "first_date",
        "last_date",
        "old_type",
        "new_type",
        "severity",
        "batch_count",
        is_ongoing="next_date IS NULL",
    )


def compute_consumer_aware_severity(
    detection: Detection, consumer_fields: DataFrame
) -> DataFrame:
    """Count each event's direct consumers and downgrade dropped fields that have none to LOW."""
    consumer_counts = aggregate_by(
        consumer_fields,
        ["source_id AS vendor_id", "source_field AS subject"],
        readers="count(DISTINCT consumer_id)",
    )
    is_unused_drop = "drift_type = 'dropped_column' AND readers IS NULL"
    return project(
        detection.events("subject").join(
            consumer_counts, ["vendor_id", "subject"], "left"
        ),
        *_EVENT_KEY,
        "drift_type",
        "field_name",
        "severity",
        consumer_count="coalesce(readers, 0)",
        effective_severity=f"IF({is_unused_drop}, 'LOW', severity)",
    )


def match_migration_plans(events: DataFrame, plans: DataFrame) -> DataFrame:
    """Label each event ``planned``, ``off_schedule`` or ``surprise``, with the latest such plan.

    A plan matches at most one event per day, so salting is applied to the plans side of the join.
    """
    join_keys = ["vendor_id", "drift_type", "field_name"]
    events = materialize(
        events.select(*join_keys, "batch_date", "event_seq", "new_type")
    )
    planned_changes = plans.withColumnRenamed("new_type", "planned_type")
    matched = skew_aware_join(
        planned_changes, events, join_keys, spread_by="plan_id"
    ).filter(
        "(planned_type IS NULL OR planned_type = new_type)"
        f" AND {utc_day('announced_at')} <= batch_date"
    )
    in_window = "batch_date BETWEEN coalesce(starts_on, batch_date) AND coalesce(ends_on, batch_date)"
    candidates = project(
        matched, *_EVENT_KEY, "announced_at", "plan_id", covers=in_window
    )
    best_plans = get_last_per_key(
        candidates, _EVENT_KEY, ["covers", "announced_at", "plan_id"]
    )
    return project(
        events.join(best_plans, _EVENT_KEY, "left"),
        *_EVENT_KEY,
        "drift_type",
        "field_name",
        verdict=first_matching_label(
            {"planned": "covers", "off_schedule": "NOT covers"}, "surprise"
        ),
        plan_id="plan_id",
    )


def compute_drift_evidence(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Count the messages that caused each type change or new field, and identify the earliest.

    A single pass over the feed counts distinct messages per batch, field and value type. Both the
    events and their offending messages are derived from those counts.
    """
    counts = materialize(_count_by_value_type(messages))
    field_key = [*BATCH_KEY, "field_name"]
    observations = with_columns(
        counts,
        type_mask="type_bit",
        first_seen="first.published_at",
        last_seen="first.published_at",
    )
    events = Detection.of(observations, registry).events()
    is_violation = f"drift_type = 'new_column' OR (type_bit & {incompatible_type_bits('old_type')}) != 0"
    violations = aggregate_by(
        events.filter("drift_type IN ('type_change', 'new_column')").join(
            counts, field_key
        ),
        [*field_key, "drift_type"],
        offending_messages=f"sum(IF({is_violation}, messages, 0))",
        first=f"min(first) FILTER (WHERE {is_violation})",
    )
    return project(
        violations.join(
            aggregate_by(counts, BATCH_KEY, batch_messages="sum(leading_count)"),
            list(BATCH_KEY),
        ),
        *field_key,
        "drift_type",
        "batch_messages",
        "offending_messages",
        first_message_id="first.message_id",
        first_seen="first.published_at",
        is_single_record="offending_messages = 1 AND batch_messages > 1",
    )


def _count_by_value_type(messages: DataFrame) -> DataFrame:
    """Count messages per batch, field and value type, pre-aggregating by shape before exploding."""
    shapes = aggregate_by(
        extract_message_shapes(messages),
        [*BATCH_KEY, "field_names", "type_bits"],
        messages="count(*)",
        first="min(struct(published_at, message_id))",
    )
    return aggregate_by(
        explode_shape_fields(shapes, *BATCH_KEY, "messages", "first"),
        [*BATCH_KEY, "field_name", "type_bit"],
        messages="sum(messages)",
        leading_count="sum(IF(is_leading, messages, 0))",
        first="min(first)",
    )


def find_rename_candidates(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Pair dropped and new fields of the same type and batch, scored by value overlap.

    These fields form a candidate group, identified by ``offer``. Joining on the group and the value
    distributes even the largest field across partitions and pairs only candidate fields.
    """
    candidate_fields = _get_candidate_fields(events)
    dropped = project(
        candidate_fields.filter("is_old"), *_CANDIDATE_GROUP_KEY, old_name="field_name"
    )
    added = project(
        candidate_fields.filter("NOT is_old"),
        *_CANDIDATE_GROUP_KEY,
        new_name="field_name",
    )
    pair_key = ["vendor_id", "old_name", "new_name"]
    candidates = (
        skew_aware_join(added, dropped, _CANDIDATE_GROUP_KEY, spread_by="new_name")
        .select(*pair_key)
        .distinct()
    )

    field_key = ["vendor_id", "field_name"]
    field_groups = aggregate_by(
        candidate_fields,
        [*field_key, "is_old"],
        offers="sort_array(collect_list(offer))",
    )
    values = materialize(
        skew_aware_join(
            extract_comparable_values(messages),
            field_groups,
            field_key,
            spread_by="text",
        ).distinct()
    )
    value_columns = ["vendor_id", "text", "offers"]
    old_values = project(values.filter("is_old"), *value_columns, old_name="field_name")
    new_values = project(
        values.filter("NOT is_old"), *value_columns, new_name="field_name"
    )
    old, new = (
        with_columns(side, offer="explode(offers)") for side in (old_values, new_values)
    )
    shared_values = old.join(new, [*_CANDIDATE_GROUP_KEY, "text"])
    shared_counts = (
        aggregate_by(shared_values, [*pair_key, "offer"], shared="count(*)")
        .drop("offer")
        .distinct()
    )

    scored = candidates.join(shared_counts, pair_key, "left")
    for side, side_values in (("old", old_values), ("new", new_values)):
        side_key = ["vendor_id", f"{side}_name"]
        scored = scored.join(
            aggregate_by(side_values, side_key, **{side: "count(*)"}), side_key, "left"
        )
    scored = project(
        scored.fillna(0),
        *pair_key,
        shared_values="shared",
        similarity="coalesce(try_divide(shared, old + new - shared), 0D)",
    )
    best_match = "min(struct(-similarity AS distance, new_name))"
    ranked = with_group_aggregates(
        scored, ["vendor_id", "old_name"], spread_by="new_name", best=best_match
    )
    return with_columns(
        ranked, is_best="similarity > 0 AND new_name = best.new_name"
    ).drop("best")


def _get_candidate_fields(events: DataFrame) -> DataFrame:
    """Return the fields of each group (``offer``) with both dropped (``is_old``) and new fields.

    The same drift is reported daily, so identical groups are deduplicated, keeping the earliest.
    They are compared by a 128-bit digest that aggregates map-side, regardless of group size.
    """
    fields = project(
        events.filter("drift_type IN ('dropped_column', 'new_column')"),
        "vendor_id",
        "field_name",
        offer="struct(batch_date, coalesce(old_type, new_type) AS kind)",
        is_old="drift_type = 'dropped_column'",
    )
    fields = materialize(fields)
    hashes = ", ".join(
        f"bit_xor(xxhash64({seed}, is_old, field_name))" for seed in range(2)
    )
    groups = aggregate_by(
        fields,
        _CANDIDATE_GROUP_KEY,
        digest=f"array({hashes})",
        mixed="min(is_old) < max(is_old)",
    )
    distinct_groups = aggregate_by(
        groups.filter("mixed"), ["vendor_id", "digest"], offer="min(offer)"
    )
    distinct_groups = materialize(distinct_groups.select(*_CANDIDATE_GROUP_KEY))
    return materialize(
        skew_aware_join(
            fields,
            distinct_groups,
            _CANDIDATE_GROUP_KEY,
            "left_semi",
            spread_by="field_name",
        )
    )
