"""Profile the nested objects and arrays that flat schema inference treats as opaque strings."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from feedwarden.functions import json_text
from feedwarden.functions.value_types import TypeBit, merged_type, type_bit
from feedwarden.functions.variants import Json, replace_lone_surrogates
from feedwarden.operators.folding import map_batches
from feedwarden.operators.frames import (
    with_columns_no_pushdown,
    project,
    union_by_name,
    aggregate_by,
    with_columns,
)
from feedwarden.scratch import materialize

# Each level adds a pass over every nested value, so limit the depth flattened in SQL.
_MAX_SQL_DEPTH = 5

_VALUE = Json("value")
_SOURCE_COLUMNS = ["vendor_id", "published_at", "unopened"]
_SEEN_AGGREGATES = {"first_seen": "min(first_seen)", "last_seen": "max(last_seen)"}


def profile_nested_paths(messages: DataFrame) -> DataFrame:
    """Return value counts and types per vendor and nested path, such as ``order.items[].sku``.

    Shallow payloads are flattened in SQL and pre-aggregated before any shuffle or materialization.
    Deeper payloads, and those the parser cannot represent losslessly, are tokenized and traversed
    with no depth limit.
    """
    path_counts = materialize(
        _aggregate_path_counts(_flatten_shallow_values(messages), "unopened")
    )
    deep_messages = path_counts.filter("unopened IS NOT NULL")
    count_dfs = [path_counts.filter("unopened IS NULL")]
    if not deep_messages.isEmpty():
        count_dfs.append(_aggregate_path_counts(_flatten_deep_values(deep_messages)))
    path_stats = aggregate_by(
        union_by_name(count_dfs),
        ["vendor_id", "path"],
        value_count="sum(copies)",
        object_count="sum(IF(container = 'object', copies, 0))",
        array_count="sum(IF(container = 'array', copies, 0))",
        scalar_type=f"bit_or(type_bit) FILTER (WHERE container IS NULL AND type_bit != {TypeBit.NULL})",
        **_SEEN_AGGREGATES,
    )
    scalar_type_expr = f"IF(scalar_type IS NULL, NULL, {merged_type('scalar_type')})"
    return with_columns(path_stats, scalar_type=scalar_type_expr)


def _aggregate_path_counts(values: DataFrame, *extra_keys: str) -> DataFrame:
    typed = with_columns(
        with_columns(values, kind=_VALUE.kind), type_bit=type_bit("value", "kind")
    )
    keys = ["vendor_id", "path", "container", "type_bit", *extra_keys]
    return aggregate_by(typed, keys, copies="sum(copies)", **_SEEN_AGGREGATES)


def _flatten_shallow_values(messages: DataFrame) -> DataFrame:
    """Flatten shallow, losslessly parsed payloads; keep other messages as text in ``unopened``."""
    is_shallow = json_text.is_within_max_depth("json_text", _MAX_SQL_DEPTH + 2)
    classified = with_columns_no_pushdown(
        messages,
        unopened=f"IF(exact_payload IS NULL AND {is_shallow}, NULL, json_text)",
    )
    members = classified.selectExpr(
        *_SOURCE_COLUMNS,
        "explode_outer(IF(unopened IS NULL, payload, NULL)) AS (path, value)",
        "CAST(NULL AS STRING) AS container",
    )
    nodes = members.filter(
        f"unopened IS NOT NULL OR {_VALUE.is_object} OR {_VALUE.is_array}"
    )
    for _ in range(_MAX_SQL_DEPTH):
        nodes = nodes.selectExpr(*_SOURCE_COLUMNS, f"inline({_expand_node_sql()})")
    return with_columns(
        nodes, copies="1L", first_seen="published_at", last_seen="published_at"
    )


def _expand_node_sql() -> str:
    """Build SQL expanding a container into a null-valued node and its children.

    All other nodes pass through unchanged.
    """

    def build_node(
        path: str, value: str, container: str = "CAST(NULL AS STRING)"
    ) -> str:
        return f"struct({path} AS path, {value} AS value, {container} AS container)"

    def expand_container(container: str, children: str) -> str:
        parent = build_node("path", "CAST(NULL AS VARIANT)", f"'{container}'")
        return f"concat(array({parent}), {children})"

    member = build_node("concat(path, '.', member.key)", "member.value")
    element = build_node("concat(path, '[]')", "element")
    members = f"transform(map_entries({_VALUE.members}), member -> {member})"
    elements = f"transform({_VALUE.elements}, element -> {element})"
    return f"""CASE
        WHEN {_VALUE.is_object} THEN {expand_container("object", members)}
        WHEN {_VALUE.is_array} THEN {expand_container("array", elements)}
        ELSE array({build_node("path", "value", "container")})
    END"""


def _flatten_deep_values(deep_messages: DataFrame) -> DataFrame:
    def flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for message in (row for batch in batches for row in batch.to_pylist()):
            payload = _build_json_tree(message.pop("tokens")).get("payload", {})
            yield from (message | value for value in _iter_nested_values(payload))

    tokens = json_text.tokens(replace_lone_surrogates("unopened"))
    schema = """vendor_id STRING, copies BIGINT, first_seen TIMESTAMP, last_seen TIMESTAMP,
        path STRING, container STRING, literal STRING"""
    values = map_batches(
        project(deep_messages, "vendor_id", "copies", *_SEEN_AGGREGATES, tokens=tokens),
        flatten_batches,
        schema,
    )
    return with_columns(values, value=json_text.to_variant("literal"))


def _build_json_tree(tokens: list[str]) -> dict:
    """Parse valid JSON tokens into dicts, lists and raw scalar literals, without recursion."""
    stack: list[list] = [[]]
    for token in tokens:
        if token in ("[", "{"):
            stack.append([])
        elif token in ("]", "}"):
            items = stack.pop()
            members = zip(map(json.loads, items[::2]), items[1::2])
            stack[-1].append(items if token == "]" else dict(members))
        elif token not in (",", ":"):
            stack[-1].append(token)
    return stack[0][0]


def _iter_nested_values(payload: dict) -> Iterator[dict]:
    stack = [
        (key, value) for key, value in payload.items() if not isinstance(value, str)
    ]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += ((f"{path}.{key}", member) for key, member in value.items())
            yield {"path": path, "container": "object"}
        elif isinstance(value, list):
            stack += ((f"{path}[]", element) for element in value)
            yield {"path": path, "container": "array"}
        else:
            yield {"path": path, "literal": value}
