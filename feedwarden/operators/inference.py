"""Schema inference: derive field names and types from message payloads.

Inference is flat: only top-level keys are fields, and nested values are treated as strings.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedwarden.functions.json_text import extract_raw_members, to_variant_map
from feedwarden.functions.text import first_matching_label
from feedwarden.functions.value_types import (
    NUMBER_BITS,
    TypeBit,
    merged_type,
    type_bit,
    type_name,
)
from feedwarden.functions.variants import may_parse_lossily
from feedwarden.operators.documents import DOCUMENT, with_parsed_document
from feedwarden.operators.frames import (
    with_columns_no_pushdown,
    project,
    aggregate_by,
    with_columns,
)
from feedwarden.operators.skew import with_group_aggregates
from feedwarden.scratch import materialize

# A batch is all messages from one vendor on one UTC day.
BATCH_KEY = ("batch_date", "vendor_id")

_IS_FIRST_FIELD = "coalesce(place, 0) = 0"


def explode_field_values(messages: DataFrame, *kept: str) -> DataFrame:
    """Explode payloads to one row per key, with ``field_name``, ``value``, ``kind``, ``type_bit``.

    A message with no keys yields one row with a null ``field_name``. ``is_leading`` flags exactly
    one row per message, so messages and fields can be counted in the same aggregation.
    """
    values = messages.selectExpr(
        *kept, "posexplode_outer(payload) AS (place, field_name, value)"
    )
    values = with_columns(values, kind="schema_of_variant(value)")
    return with_columns(
        values, type_bit=type_bit("value", "kind"), is_leading=_IS_FIRST_FIELD
    )


def with_field_types(messages: DataFrame) -> DataFrame:
    """Add ``field_names`` and the ``type_bits`` of their values as parallel arrays."""
    with_members = with_columns_no_pushdown(
        messages, members="coalesce(payload, map())"
    )
    variant_types_expr = (
        "transform(map_values(members), value -> schema_of_variant(value))"
    )
    type_bits_expr = f"zip_with(map_values(members), {variant_types_expr}, (value, kind) -> {type_bit('value', 'kind')})"
    return with_columns_no_pushdown(
        with_members, field_names="map_keys(members)", type_bits=type_bits_expr
    )


def with_value_texts(typed_messages: DataFrame) -> DataFrame:
    """Add ``texts``, a map of field name to JSON text, to the output of :func:`with_field_types`.

    Precision is preserved and fractional numbers never become integers, but formatting may change
    (e.g. 1.50 to 1.5).
    """
    string_value = "CAST(value AS STRING)"
    serialized_texts = f"""map_from_arrays(field_names, zip_with(map_values(members), type_bits,
        (value, bit) -> CASE
            WHEN bit = {TypeBit.DOUBLE} AND NOT contains({string_value}, '.') THEN {string_value} || '.0'
            WHEN (bit & {NUMBER_BITS | TypeBit.BOOLEAN}) != 0 THEN {string_value}
            ELSE to_json(value)
        END
    ))"""
    raw_texts = extract_raw_members(
        f"try_element_at({extract_raw_members('json_text')}, 'payload')"
    )
    needs_raw_text = f"exact_payload IS NOT NULL OR {may_parse_lossily('json_text')}"
    texts_expr = f"IF(size(field_names) > 0 AND ({needs_raw_text}), {raw_texts}, {serialized_texts})"
    return with_columns_no_pushdown(typed_messages, texts=texts_expr)


def extract_message_shapes(messages: DataFrame) -> DataFrame:
    """Deduplicate messages, reducing each to its field names and value types before the shuffle."""
    columns = [*BATCH_KEY, "message_id", "published_at", "field_names", "type_bits"]
    return with_field_types(messages).selectExpr(*columns).distinct()


def explode_shape_fields(shapes: DataFrame, *kept: str) -> DataFrame:
    """Explode message shapes like :func:`explode_field_values`, but without the field values."""
    explode_expr = (
        "posexplode_outer(arrays_zip(field_names, type_bits)) AS (place, field)"
    )
    return project(
        shapes.selectExpr(*kept, explode_expr),
        *kept,
        field_name="field.field_names",
        type_bit="field.type_bits",
        is_leading=_IS_FIRST_FIELD,
    )


def infer_value_types(messages: DataFrame) -> DataFrame:
    """Return the inferred value type for each distinct message and field."""
    values = explode_shape_fields(
        extract_message_shapes(messages), "message_id", "vendor_id"
    )
    return values.filter("field_name IS NOT NULL").selectExpr(
        "message_id",
        "field_name",
        "vendor_id",
        f"{type_name('type_bit')} AS value_type",
    )


def aggregate_field_stats(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute statistics per key and field; all are partially aggregated before the shuffle.

    Each message contributes to one row's ``leading_count``, so these sum to the key's message count.
    """
    return aggregate_field_values(
        explode_field_values(messages, *keys, "published_at"), keys
    )


def aggregate_field_values(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the statistics of :func:`aggregate_field_stats` from already exploded messages."""
    return aggregate_by(
        values,
        [*keys, "field_name"],
        type_mask="bit_or(type_bit)",
        present_count="count(*)",
        non_null_count=f"count_if(type_bit != {TypeBit.NULL})",
        leading_count="count_if(is_leading)",
        first_seen="min(published_at)",
        last_seen="max(published_at)",
    )


@dataclass(frozen=True)
class Census:
    """The feed statistics needed by downstream steps, computed in a single pass.

    Its size scales with the number of batches and fields rather than messages, so a high-volume
    vendor does not cause skew here.
    """

    observations: DataFrame
    keys: Sequence[str] = BATCH_KEY

    @classmethod
    def take(cls, messages: DataFrame, keys: Sequence[str] = BATCH_KEY) -> "Census":
        """Build a census from valid messages, grouped into batches by ``keys``."""
        return cls(aggregate_field_stats(messages, keys), keys)

    def stored(self) -> "Census":
        """Return a materialized copy, so callers that read several views compute it only once."""
        return Census(materialize(self.observations), self.keys)

    @property
    def fields(self) -> DataFrame:
        """One row per batch and field: ``field_type``, ``present_count``, ``non_null_count``."""
        return self._typed(self.observations)

    @property
    def batches(self) -> DataFrame:
        """One row per batch: ``message_count``, ``field_count``, ``first_seen``, ``last_seen``."""
        return aggregate_by(
            self.observations,
            self.keys,
            message_count="sum(leading_count)",
            field_count="count(field_name)",
            first_seen="min(first_seen)",
            last_seen="max(last_seen)",
        )

    @property
    def live_schema(self) -> DataFrame:
        """The fields with their batch's ``message_count`` and ``is_nullable`` (ever null or absent)."""
        with_counts = with_group_aggregates(
            self.observations,
            self.keys,
            spread_by="field_name",
            message_count="sum(leading_count)",
        )
        return self._typed(
            with_counts,
            "message_count",
            "non_null_count < message_count AS is_nullable",
        )

    def _typed(self, observations: DataFrame, *extra_columns: str) -> DataFrame:
        return observations.filter("field_name IS NOT NULL").selectExpr(
            *self.keys,
            "field_name",
            f"{merged_type('type_mask')} AS field_type",
            "present_count",
            "non_null_count",
            *extra_columns,
        )


def compute_batch_statistics(decoded: DataFrame, contracts: DataFrame) -> DataFrame:
    """Count parsed and skipped messages per batch, and report if it can be compared to a contract."""
    messages = aggregate_by(
        decoded.filter("vendor_id IS NOT NULL"),
        [
            *BATCH_KEY,
            "message_id",
            "reason IS NULL AS is_valid",
            "payload_keys AS field_names",
        ],
        deliveries="count(*)",
    )
    exploded = messages.selectExpr(
        "*", "posexplode_outer(field_names) AS (place, field_name)"
    )
    field_counts = aggregate_by(
        with_columns(exploded, deliveries=f"IF({_IS_FIRST_FIELD}, deliveries, 0)"),
        [*BATCH_KEY, "field_name"],
        parsed="sum(IF(is_valid, deliveries, 0))",
        skipped="sum(IF(is_valid, 0, deliveries))",
        redeliveries="sum(greatest(deliveries - 1, 0))",
    )
    batches = aggregate_by(
        field_counts,
        BATCH_KEY,
        total_messages="sum(parsed + skipped)",
        parsed="sum(parsed)",
        skipped="sum(skipped)",
        redeliveries="sum(redeliveries)",
        fields_inferred="count(field_name)",
    )
    vendors_with_contract = project(contracts, "vendor_id", has_contract="true")
    outcome = first_matching_label(
        {"no_contract": "has_contract IS NULL", "empty_schema": "fields_inferred = 0"},
        "compared",
    )
    return project(
        batches.join(vendors_with_contract, "vendor_id", "left"),
        *batches.columns,
        outcome=outcome,
    )


def infer_json_schema(
    records: DataFrame, producer_column: str, json_column: str
) -> DataFrame:
    """Infer a flat schema per producer from bare JSON objects; null producers form one group."""
    raw_json = records.selectExpr(producer_column, json_column)
    parsed = with_parsed_document(
        raw_json, json_column, exact=to_variant_map("written")
    )
    payloads = project(
        parsed,
        source=f"struct({producer_column})",
        payload=f"coalesce(exact, {DOCUMENT.members})",
        is_parsed=DOCUMENT.is_object,
    )
    field_stats = materialize(
        aggregate_by(
            explode_field_values(payloads, "source", "is_parsed"),
            ["source", "field_name"],
            type_mask="bit_or(type_bit)",
            present_count="count(*)",
            parsed="count_if(is_leading AND is_parsed)",
            skipped="count_if(NOT is_parsed)",
        )
    )
    totals = aggregate_by(
        field_stats,
        ["source"],
        parsed_records="sum(parsed)",
        skipped_records="sum(skipped)",
    )
    return (
        field_stats.filter("field_name IS NOT NULL")
        .join(totals, "source")
        .selectExpr(
            f"source.{producer_column}",
            "field_name",
            f"{merged_type('type_mask')} AS field_type",
            "present_count",
            "parsed_records",
            "skipped_records",
        )
    )
