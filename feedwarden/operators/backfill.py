"""Backfill historical records to the schema of their vendor's latest contract."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedwarden.functions.value_types import incompatible_type_bits
from feedwarden.operators.conformance import join_vendor_rules
from feedwarden.operators.envelopes import deduplicate_and_partition_by_day
from feedwarden.operators.folding import map_columns
from feedwarden.operators.frames import project
from feedwarden.operators.payloads import decode_with_values

_RESHAPED_SCHEMA = (
    "members STRING, renamed ARRAY<STRING>, unfit ARRAY<STRING>, unused ARRAY<STRING>,"
    " set_aside MAP<STRING, STRING>"
)


def reshape_records(feed: DataFrame, contracts: DataFrame, num_days: int) -> DataFrame:
    """Build a conforming ``record`` per distinct message of the vendors with healed ``contracts``.

    Each field is looked up in the payload by its current name, then by its former names, newest
    first. Values incompatible with the field's type become null. To avoid data loss, ``set_aside``
    preserves incompatible and unmapped values as JSON text, by payload key.
    """
    target_fields = f"""transform(fields, f -> struct(
        f.name,
        regexp_extract(to_json(array(f.name)), '".*"', 0) AS label,
        concat(array(f.name), coalesce(f.former_names, array())) AS names,
        {incompatible_type_bits("f.field_type")} AS misfits
    ))"""
    target_schemas = project(contracts, "vendor_id", "version", wanted=target_fields)
    valid_messages = decode_with_values(
        deduplicate_and_partition_by_day(feed, num_days)
    ).filter("reason IS NULL")
    messages = join_vendor_rules(valid_messages, target_schemas, "inner", feed)
    input_columns = ["wanted", "field_names", "type_bits", "map_values(texts)"]
    return project(
        messages.withColumn(
            "reshaped", map_columns(_reshape_batch, _RESHAPED_SCHEMA, *input_columns)
        ),
        "batch_date",
        "published_at",
        "message_id",
        "vendor_id",
        "version",
        record="'{' || reshaped.members || '}'",
        renamed_fields="sort_array(reshaped.renamed)",
        unfit_fields="sort_array(reshaped.unfit)",
        unused_keys="sort_array(reshaped.unused)",
        set_aside="reshaped.set_aside",
    )


def _reshape_batch(
    wanted: pa.Array, names: pa.Array, bits: pa.Array, texts: pa.Array
) -> pa.Array:
    """Map the payload values of a batch of messages to the target fields in ``wanted``."""
    fields = wanted.flatten()
    keys = names.flatten()
    values = texts.flatten()
    key_indices = _places(wanted, names)
    is_missing = key_indices < 0
    take_indices = pa.array(key_indices, mask=is_missing)
    incompatible_bits = fields.field("misfits").to_numpy()
    is_incompatible = (
        bits.flatten().take(take_indices).fill_null(0).to_numpy() & incompatible_bits
    ) != 0
    is_renamed = np.array(
        pc.not_equal(keys.take(take_indices), fields.field("name")).fill_null(False)
    )
    is_unmapped = np.ones(len(keys), bool)
    is_unmapped[key_indices[~is_missing]] = False
    is_rescued = is_unmapped.copy()
    is_rescued[key_indices[is_incompatible]] = True

    def compute_offsets(lists: pa.Array, keep_mask: np.ndarray) -> pa.Array:
        offsets = np.searchsorted(
            _list_parent_indices(lists)[keep_mask], np.arange(len(lists) + 1)
        )
        return pa.array(offsets, pa.int32())

    def build_list_array(
        lists: pa.Array, items: pa.Array, keep_mask: np.ndarray
    ) -> pa.Array:
        return pa.ListArray.from_arrays(
            compute_offsets(lists, keep_mask), items.filter(keep_mask)
        )

    valid_values = values.take(
        pa.array(key_indices, mask=is_missing | is_incompatible)
    ).fill_null("null")
    json_members = pc.binary_join_element_wise(fields.field("label"), valid_values, ":")
    columns = {
        "members": pc.binary_join(
            build_list_array(wanted, json_members, np.ones(len(fields), bool)), ","
        ),
        "renamed": build_list_array(wanted, fields.field("name"), is_renamed),
        "unfit": build_list_array(wanted, fields.field("name"), is_incompatible),
        "unused": build_list_array(names, keys, is_unmapped),
        "set_aside": pa.MapArray.from_arrays(
            compute_offsets(names, is_rescued),
            keys.filter(is_rescued),
            values.filter(is_rescued),
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _places(wanted: pa.Array, names: pa.Array) -> np.ndarray:
    """Return the flattened key index of each target field's first matching name, or -1 if none."""
    aliases = wanted.flatten().field("names")
    keys = names.flatten().dictionary_encode()
    missing_code = len(keys.dictionary)
    field_indices = _list_parent_indices(aliases)
    alias_codes = (
        pc.index_in(aliases.flatten(), keys.dictionary)
        .fill_null(missing_code)
        .to_numpy()
    )
    # Encode each (message, name) pair as a single integer join key.
    payload_join_keys = (
        _list_parent_indices(names) * (missing_code + 1) + keys.indices.to_numpy()
    )
    alias_join_keys = (
        _list_parent_indices(wanted)[field_indices] * (missing_code + 1) + alias_codes
    )
    match_indices = (
        pc.index_in(alias_join_keys, pa.array(payload_join_keys))
        .fill_null(-1)
        .to_numpy()
    )
    matched_fields, first_matches = np.unique(
        field_indices[match_indices >= 0], return_index=True
    )
    key_indices = np.full(len(aliases), -1)
    key_indices[matched_fields] = match_indices[match_indices >= 0][first_matches]
    return key_indices


def _list_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return pc.list_parent_indices(lists).to_numpy()
