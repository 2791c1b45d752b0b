"""Detect schema drift by comparing each feed batch with its vendor's active contract."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedwarden.functions.drift import drift_type_rank, severity_rank
from feedwarden.functions.field_lists import types_by_name
from feedwarden.functions.text import first_matching_label, quoted
from feedwarden.functions.value_types import merged_type
from feedwarden.operators.comparison import EVENT_COLUMNS, classify_drift
from feedwarden.operators.envelopes import (
    DEAD_LETTER_COLUMNS,
    decode,
    assign_pull_numbers,
    get_valid_messages,
)
from feedwarden.operators.frames import (
    project,
    union_by_name,
    aggregate_by,
    with_columns,
)
from feedwarden.operators.inference import (
    BATCH_KEY,
    Census,
    extract_message_shapes,
    aggregate_field_stats,
    aggregate_field_values,
    explode_shape_fields,
)
from feedwarden.operators.ordering import with_position
from feedwarden.operators.registry import get_active_contracts, explode_contract_fields
from feedwarden.operators.skew import (
    fits_broadcast,
    fits_one_task,
    skew_aware_join,
    with_group_aggregates,
)
from feedwarden.scratch import materialize
from feedwarden.vocabulary import NULLABLE_TO_REQUIRED, SEVERITY_BY_TYPE_CHANGE

# Target number of messages per field aggregation task, regardless of the size of the pull backlog.
MESSAGES_PER_TASK = 50_000


@dataclass(frozen=True)
class Detection:
    """Drift detection results: one summary row per batch and one row per drift event."""

    findings: DataFrame
    keys: Sequence[str] = BATCH_KEY

    @classmethod
    def daily(cls, feed: DataFrame, registry: DataFrame) -> "Detection":
        """Detect drift per vendor and UTC day."""
        return cls.of(
            aggregate_field_stats(get_valid_messages(feed), BATCH_KEY), registry
        )

    @classmethod
    def per_pull(
        cls, feed: DataFrame, registry: DataFrame, pull_size: int = 1000
    ) -> "Detection":
        """Detect drift per vendor in each pull of ``pull_size`` deliveries."""
        shapes = extract_message_shapes(get_valid_messages(feed))
        joined = shapes.join(assign_pull_numbers(feed, pull_size), "message_id")
        shapes_by_pull = with_columns(joined, pull_number="explode(pull_numbers)")
        return cls.of_pulls(shapes_by_pull, registry, feed.count())

    @classmethod
    def of_pulls(
        cls, shapes: DataFrame, registry: DataFrame, messages: int
    ) -> "Detection":
        """Detect drift from message shapes that have a ``pull_number``.

        The pull size bounds each batch, so a batch is joined to its contract as a single row and
        only the differing fields are exploded. ``messages`` is an upper bound on the message count.
        It sets the partition count, since shapes compress too well to size tasks by bytes.
        """
        keys = ("pull_number", "vendor_id")
        parallelism = shapes.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, -(-messages // MESSAGES_PER_TASK))
        field_values = explode_shape_fields(
            shapes.repartition(num_partitions, *keys), *keys, "published_at"
        )
        contract_schemas = project(
            get_active_contracts(registry),
            "vendor_id",
            contract_version="version",
            types=types_by_name("fields"),
        )
        batches = skew_aware_join(
            _aggregate_observed_types(aggregate_field_values(field_values, keys), keys),
            materialize(contract_schemas),
            ["vendor_id"],
            "left",
            spread_by="pull_number",
            key_sample=lambda: shapes,
        )
        findings = classify_drift(_diff_schemas(batches, keys), keys)
        return cls(with_columns(findings, detected_at="last_seen"), keys)

    @classmethod
    def of(
        cls,
        field_stats: DataFrame,
        registry: DataFrame,
        keys: Sequence[str] = BATCH_KEY,
    ) -> "Detection":
        """Detect drift from one row per batch and field, as returned by ``aggregate_field_stats``.

        For a small feed, field matching, rename detection and event numbering share one shuffle by
        batch. A large feed is shuffled by field, so a wide batch is distributed across many tasks.
        """
        combined = _combine_observed_and_declared(
            field_stats, get_active_contracts(registry), keys
        )
        matched = aggregate_by(
            combined.repartition(*keys) if fits_one_task(combined) else combined,
            [*keys, "has_contract", "contract_version", "field_name", "old_type"],
            new_type=f"IF(count(type_mask) = 0, NULL, {merged_type('bit_or(type_mask)')})",
            has_fields="bool_or(has_fields)",
            message_count="sum(leading_count)",
            first_seen="min(first_seen)",
            last_seen="max(last_seen)",
        )
        findings = classify_drift(
            matched.filter("field_name IS NULL OR old_type IS DISTINCT FROM new_type"),
            keys,
        )
        timestamped = with_group_aggregates(
            findings, keys, spread_by="subject", detected_at="max(last_seen)"
        )
        return cls(timestamped, keys)

    def stored(self) -> "Detection":
        """Return a copy with materialized findings, to avoid recomputing them on reuse."""
        return Detection(materialize(self.findings), self.keys)

    @property
    def batches(self) -> DataFrame:
        """One row per batch, with an ``is_compared`` flag.

        A comparison requires a contract and at least one observed field. Empty payloads carry no
        schema information, so a batch of them is not treated as a removal of all fields.
        """
        return self.findings.filter("event_seq IS NULL").selectExpr(
            *self.keys,
            "has_contract",
            "has_contract AND has_fields AS is_compared",
            "contract_version",
            "message_count",
            "first_seen",
            "last_seen",
        )

    def events(self, *extra_columns: str) -> DataFrame:
        """Return the drift events, numbered within each batch.

        ``extra_columns`` may include ``detected_at`` (the timestamp of the batch's last message),
        ``subject`` (the field's original name) and ``new_name`` (its name after the change).
        """
        events = self.findings.filter("event_seq IS NOT NULL")
        return events.selectExpr(*self.keys, *EVENT_COLUMNS, *extra_columns)

    def reports(self) -> DataFrame:
        """Return one report per compared batch, including batches without drift."""
        batch_row_filter = "FILTER (WHERE event_seq IS NULL)"
        event_fields = (
            "collect_list(struct(event_seq, field_name)) FILTER (WHERE event_seq > 0)"
        )
        return aggregate_by(
            self.findings.filter("has_contract AND has_fields"),
            [*self.keys, "contract_version"],
            message_count=f"max(message_count) {batch_row_filter}",
            has_drift="count(event_seq) > 0",
            event_count="count(event_seq)",
            safe_count="count_if(is_safe_to_auto_heal)",
            worst_severity=f"max_by(severity, {severity_rank('severity')})",
            field_names=f"sort_array({event_fields}).field_name",
        )


def _aggregate_observed_types(field_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to one row per batch, where ``sent`` maps each field name to its merged type."""
    map_entry = (
        f"IF(field_name IS NULL, NULL, struct(field_name, {merged_type('type_mask')}))"
    )
    return aggregate_by(
        field_stats,
        keys,
        sent=f"map_from_entries(collect_list({map_entry}))",
        message_count="sum(leading_count)",
        first_seen="min(first_seen)",
        last_seen="max(last_seen)",
    )


def _diff_schemas(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return fields that differ between ``types`` and ``sent``, plus a null-field row per batch."""
    diff_struct = "struct(name AS field_name, declared AS old_type, seen AS new_type)"
    fields = f"map_values(map_zip_with(types, sent, (name, declared, seen) -> {diff_struct}))"
    changed_fields = f"filter({fields}, f -> f.old_type IS DISTINCT FROM f.new_type)"
    is_compared = "types IS NOT NULL AND size(sent) > 0"
    return batches.selectExpr(
        *keys,
        "types IS NOT NULL AS has_contract",
        "size(sent) > 0 AS has_fields",
        "contract_version",
        "message_count",
        "first_seen",
        "last_seen",
        f"inline(concat(IF({is_compared}, {changed_fields}, array()), array(NULL)))",
    )


def _combine_observed_and_declared(
    field_stats: DataFrame, contracts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each batch's observed fields, contract fields and summary rows (null ``field_name``).

    Contract fields and summary rows are emitted from the few input rows that carry the batch's
    message count, which avoids an extra pass to find the distinct batches.
    """

    def field_struct(name: str, declared_type: str, type_mask: str) -> str:
        return f"struct({name} AS field_name, {declared_type} AS old_type, {type_mask} AS type_mask)"

    contract_schemas = project(
        contracts,
        "vendor_id",
        contract_version="version",
        types=types_by_name("fields"),
        expected=f"transform(fields, f -> {field_struct('f.name', 'f.field_type', 'CAST(NULL AS INT)')})",
    )
    if not fits_broadcast(contract_schemas):
        field_stats = materialize(field_stats)
    salt_columns = ", ".join([*keys, "field_name"])
    joined = skew_aware_join(
        field_stats, contract_schemas, ["vendor_id"], "left", spread_by=salt_columns
    )
    is_compared = "field_name IS NOT NULL AND types IS NOT NULL"
    observed_field = field_struct(
        "field_name", "try_element_at(types, field_name)", "type_mask"
    )
    rows = f"""concat(
        IF({is_compared}, array({observed_field}), array()),
        IF({is_compared} AND leading_count > 0, expected, array()),
        IF(leading_count > 0, array(NULL), array())
    )"""
    return joined.selectExpr(
        *keys,
        "types IS NOT NULL AS has_contract",
        "field_name IS NOT NULL AS has_fields",
        "contract_version",
        "leading_count",
        "first_seen",
        "last_seen",
        f"inline({rows})",
    )


def aggregate_deliveries(feed: DataFrame) -> DataFrame:
    """Aggregate daily field stats; each distinct dead letter is its own batch, keyed by ``letter``."""
    dead_letter_key = (
        "IF(reason IS NULL, NULL, struct(message_id, published_at, reason, data))"
    )
    return aggregate_field_stats(
        with_columns(decode(feed), letter=dead_letter_key), (*BATCH_KEY, "letter")
    )


def detect_with_dead_letters(
    feed: DataFrame, registry: DataFrame
) -> tuple[Detection, DataFrame]:
    """Return the materialized daily detection and distinct dead letters, parsing the feed once.

    A dead letter that identifies a vendor gets that vendor's ``contract_version``. For a small feed,
    it passes through detection as a batch without fields, which avoids a separate join. For a large
    feed, dead letters are split off first so that their raw bytes are shuffled only once.
    """
    field_stats = aggregate_deliveries(feed)
    is_dead_letter = "letter.reason IS NOT NULL"
    is_valid = "letter.reason IS NULL"
    if fits_one_task(feed):
        findings = (
            Detection.of(field_stats, registry, (*BATCH_KEY, "letter"))
            .stored()
            .findings
        )
        detection = Detection(findings.filter(is_valid).drop("letter"))
        dead_letters = project(
            findings.filter(is_dead_letter), "*", "letter.*", deliveries="message_count"
        )
    else:
        field_stats = materialize(field_stats)
        detection = Detection.of(
            field_stats.filter(is_valid).drop("letter"), registry
        ).stored()
        dead_letters = project(
            field_stats.filter(is_dead_letter),
            "*",
            "letter.*",
            deliveries="leading_count",
        )
        versions = project(
            get_active_contracts(registry), "vendor_id", contract_version="version"
        )
        dead_letters = skew_aware_join(
            dead_letters,
            materialize(versions),
            ["vendor_id"],
            "left",
            spread_by="message_id",
        )
    return detection, dead_letters.selectExpr(
        *DEAD_LETTER_COLUMNS, "deliveries", "contract_version"
    )


def find_tightened_nullability(profile: Census, contracts: DataFrame) -> DataFrame:
    """Find fields that are nullable in the contract but non-null in every message of a batch."""
    nullable_fields = explode_contract_fields(contracts).filter("nullable")
    non_null_fields = profile.live_schema.filter("NOT is_nullable")
    return project(
        non_null_fields.join(nullable_fields, ["vendor_id", "field_name"], "left_semi"),
        *profile.keys,
        "field_name",
        drift_type="'type_change'",
        old_type=quoted(NULLABLE_TO_REQUIRED[0]),
        new_type=quoted(NULLABLE_TO_REQUIRED[1]),
        severity=quoted(SEVERITY_BY_TYPE_CHANGE[NULLABLE_TO_REQUIRED]),
        is_safe_to_auto_heal="false",
        message_count="message_count",
    )


def build_events_with_nullability(profile: Census, registry: DataFrame) -> DataFrame:
    """Return all drift events, ordering a field's nullability change right after its type change."""
    events = Detection.of(profile.observations, registry, profile.keys).events(
        "subject"
    )
    nullability_events = find_tightened_nullability(
        profile, get_active_contracts(registry)
    )
    sort_keys = [drift_type_rank("drift_type"), "subject", "event_seq IS NULL"]
    all_events = union_by_name(
        [events, with_columns(nullability_events, subject="field_name")]
    )
    return with_position(all_events, profile.keys, sort_keys, "event_seq").select(
        *profile.keys, *EVENT_COLUMNS
    )


def find_unchecked_vendors(activity: DataFrame, registry: DataFrame) -> DataFrame:
    """Add a ``reason`` column to per-vendor or per-batch rows that have no active contract."""
    registered = aggregate_by(
        registry, ["vendor_id"], is_active="bool_or(status <=> 'ACTIVE')"
    )
    reason = first_matching_label(
        {"unregistered": "is_active IS NULL", "inactive": "NOT is_active"},
        otherwise="unreadable",
    )
    return activity.join(registered, "vendor_id", "left").selectExpr(
        "vendor_id", f"{reason} AS reason", *activity.drop("vendor_id").columns
    )
