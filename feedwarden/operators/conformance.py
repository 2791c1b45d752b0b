"""Validate individual records against their contract.

A record violates ``missing_required`` if a non-nullable field is missing or null, ``wrong_type``
if a value is incompatible with the declared type, and ``undeclared_field`` for every key that is
not in the contract. Only the first two cause the record to be rejected.
"""

from pyspark.sql import DataFrame

from feedwarden.functions.text import first_matching_label
from feedwarden.functions.value_types import TypeBit, incompatible_type_bits
from feedwarden.operators.envelopes import (
    decode,
    deduplicate_and_partition_by_day,
    get_valid_messages,
    with_header,
)
from feedwarden.operators.frames import (
    with_columns_no_pushdown,
    project,
    aggregate_by,
    with_columns,
)
from feedwarden.operators.inference import BATCH_KEY, with_field_types
from feedwarden.operators.payloads import decode_with_values
from feedwarden.operators.skew import skew_aware_join

# Parsing this fraction of the feed is enough to detect which vendors need salting.
_SKEW_SAMPLE_FRACTION = 0.01


def summarize_violations(feed: DataFrame, contracts: DataFrame) -> DataFrame:
    """Count distinct violating messages per batch, field and rule, with the time first seen."""
    rules = project(contracts, "vendor_id", rules=_compile_rules("fields"))
    messages = join_vendor_rules(
        with_field_types(get_valid_messages(feed)), rules, "inner", feed
    )
    fields_by_rule = (
        f"map('missing_required', {_missing_fields('rules')}, 'wrong_type', {_mistyped_fields('rules')},"
        f" 'undeclared_field', {_undeclared_fields('rules')})"
    )
    message_columns = [*BATCH_KEY, "message_id", "published_at"]
    rule_results = project(
        messages, *message_columns, f"explode({fields_by_rule}) AS (rule, field_names)"
    )
    violations = rule_results.filter("size(field_names) > 0").distinct()
    return aggregate_by(
        violations.selectExpr("*", "explode(field_names) AS field_name"),
        [*BATCH_KEY, "field_name", "rule"],
        message_count="count(*)",
        first_seen="min(published_at)",
    )


def classify_records(feed: DataFrame, contracts: DataFrame, num_days: int) -> DataFrame:
    """Deduplicate a feed spanning ``num_days`` days and assign each message a ``disposition``.

    Accepted records store their ``declared`` and ``undeclared`` fields as two maps of JSON text,
    which preserves numeric precision. All others keep their raw bytes in ``data`` and have a
    rejection ``reason``.
    """
    rules = project(contracts, "vendor_id", "version", rules=_compile_rules("fields"))
    decoded = with_header(
        decode_with_values(deduplicate_and_partition_by_day(feed, num_days))
    )
    messages = with_columns(decoded, vendor_id="IF(reason IS NULL, vendor_id, NULL)")
    validated = with_columns_no_pushdown(
        join_vendor_rules(messages, rules, "left", feed),
        bad_fields=f"sort_array({_invalid_fields('rules')})",
        extra_fields=f"sort_array({_undeclared_fields('rules')})",
    )
    disposition = first_matching_label(
        {
            "dead_letter": "reason IS NOT NULL",
            "no_contract": "rules IS NULL",
            "quarantined": "size(bad_fields) > 0",
        },
        otherwise="accepted",
    )

    def filter_fields_if_accepted(predicate: str, if_no_extra_fields: str) -> str:
        filtered = f"map_filter(texts, (name, value) -> {predicate})"
        field_map = f"IF(size(extra_fields) = 0, {if_no_extra_fields}, {filtered})"
        return f"IF(disposition = 'accepted', {field_map}, NULL)"

    return project(
        with_columns(validated, disposition=disposition),
        "batch_date",
        "message_id",
        "published_at",
        "vendor_id",
        "schema_version",
        "sequence",
        "emitted_at",
        "disposition",
        "version AS contract_version",
        "bad_fields",
        "extra_fields",
        declared=filter_fields_if_accepted(
            "NOT array_contains(extra_fields, name)", "texts"
        ),
        undeclared=filter_fields_if_accepted(
            "array_contains(extra_fields, name)", "map()"
        ),
        reason=(
            "CASE disposition WHEN 'no_contract' THEN 'no_contract'"
            " WHEN 'quarantined' THEN 'breaks_contract' ELSE reason END"
        ),
        data="IF(disposition != 'accepted', data, NULL)",
    )


def get_contract_changes(contracts: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the old and new contract version and rules for each healed vendor."""
    before = project(
        contracts,
        "vendor_id",
        old_version="version",
        old_rules=_compile_rules("fields"),
    )
    after = project(
        revisions,
        "vendor_id",
        new_version="version",
        new_rules=_compile_rules("fields"),
    )
    return before.join(after, "vendor_id")


def validate_before_and_after(feed: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the healed vendors' distinct messages with ``passed_before`` and ``passes_now``.

    Only records recovered by the heal keep their ``data``.
    """
    messages = join_vendor_rules(
        with_field_types(get_valid_messages(feed)), changes, "inner", feed
    )
    validated = with_columns_no_pushdown(
        messages,
        passed_before=f"size({_invalid_fields('old_rules')}) = 0",
        passes_now=f"size({_invalid_fields('new_rules')}) = 0",
    )
    return project(
        validated,
        *BATCH_KEY,
        "message_id",
        "published_at",
        "new_version AS contract_version",
        "passed_before",
        "passes_now",
        data="IF(passes_now AND NOT passed_before, data, NULL)",
    ).distinct()


def summarize_heal_impact(validated: DataFrame, changes: DataFrame) -> DataFrame:
    """Count each healed vendor's records that pass both contracts, only one, or neither."""
    counts = {
        "still_accepted": "count_if(passed_before AND passes_now)",
        "recovered": "count_if(NOT passed_before AND passes_now)",
        "newly_rejected": "count_if(passed_before AND NOT passes_now)",
        "still_rejected": "count_if(NOT passed_before AND NOT passes_now)",
    }
    versions = changes.select("vendor_id", "old_version", "new_version")
    totals = versions.join(
        aggregate_by(validated, ["vendor_id"], **counts), "vendor_id", "left"
    )
    return totals.fillna(0, list(counts))


def join_vendor_rules(
    messages: DataFrame, rules: DataFrame, how: str, feed: DataFrame
) -> DataFrame:
    """Join the messages decoded from ``feed`` to a table with one row per vendor."""
    return skew_aware_join(
        messages,
        rules,
        ["vendor_id"],
        how,
        spread_by="message_id",
        key_sample=lambda: decode(feed.sample(_SKEW_SAMPLE_FRACTION, seed=0)),
    )


def _compile_rules(fields: str) -> str:
    """Build SQL that compiles a field list into record validation rules, once per contract."""
    type_rules = f"transform({fields}, f -> struct(f.name, {incompatible_type_bits('f.field_type')} AS misfits))"
    return f"""struct(
        {fields}.name AS declared,
        filter({fields}, f -> NOT f.nullable).name AS required,
        filter({type_rules}, f -> f.misfits != 0) AS typed
    )"""


def field_type_bit(name: str) -> str:
    """Build SQL for the type bit of a record's field, treating a missing field as null."""
    index = f"CAST(array_position(field_names, {name}) AS INT) - 1"
    return f"coalesce(get(type_bits, {index}), {TypeBit.NULL})"


def _missing_fields(rules: str) -> str:
    return (
        f"filter({rules}.required, name -> {field_type_bit('name')} = {TypeBit.NULL})"
    )


def _mistyped_fields(rules: str) -> str:
    return f"filter({rules}.typed, f -> ({field_type_bit('f.name')} & f.misfits) != 0).name"


def _undeclared_fields(rules: str) -> str:
    return f"array_except(field_names, {rules}.declared)"


def _invalid_fields(rules: str) -> str:
    return f"concat({_missing_fields(rules)}, {_mistyped_fields(rules)})"
