"""Decode messages and extract the type and JSON text of every payload value.

Inferring types and serializing values one VARIANT at a time dominates the cost of ingesting a
record. The fast path parses a payload in one pass and strips it from its message, leaving
``decode`` only a small envelope to validate. Other messages fall back to full decoding in SQL,
which produces the same result.
"""

import json
import re
from collections.abc import Callable
from json.encoder import encode_basestring

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedwarden.functions.value_types import TIMESTAMP_PATTERN, TypeBit
from feedwarden.functions.variants import STRING_TOKEN_PATTERN
from feedwarden.operators.envelopes import decode
from feedwarden.operators.folding import map_columns
from feedwarden.operators.frames import with_columns_no_pushdown, project, with_columns
from feedwarden.operators.inference import with_field_types, with_value_texts

_SPLIT_PAYLOAD_SCHEMA = (
    "envelope BINARY, texts MAP<STRING, STRING>, type_bits ARRAY<INT>"
)

# Messages up to this length cannot contain a key or string that exceeds the JVM parser's limits.
_MAX_FAST_PATH_LENGTH = 50_000

# Matches numbers that need reparsing, and control character escapes that contain a hex letter.
_FALLBACK_PATTERN = r"\d{19}\.|\d{39}|\\u00[01][a-fA-F]"

# Equivalent to ``variants.may_parse_lossily``, without lookarounds, which Arrow does not support.
_LOSSY_PARSE_PATTERN = (
    r'^(?:"(?:[^"\\]|\\.)*"|[^"])*\d(?:[eE]|[\d.]{37})|\\u[dD][89a-fA-F][[:xdigit:]]{2}'
)

_KEY_PATTERN = re.compile(
    rf"[ \t\n\r]*[{{,][ \t\n\r]*({STRING_TOKEN_PATTERN})[ \t\n\r]*:[ \t\n\r]*"
)
_NON_WHITESPACE_PATTERN = re.compile(rf'{STRING_TOKEN_PATTERN}|[^" \t\n\r]+')
_TIMESTAMP_PATTERN = re.compile(TIMESTAMP_PATTERN, re.ASCII)

# Takes text and a start offset; returns the JSON value at that offset and its end offset.
JsonScanner = Callable[[str, int], tuple[object, int]]


def decode_with_values(feed: DataFrame) -> DataFrame:
    """Run :func:`decode`, replacing ``payload`` with ``field_names``, ``type_bits`` and ``texts``."""
    split_df = feed.withColumn(
        "cut", map_columns(_split_payloads, _SPLIT_PAYLOAD_SCHEMA, "data")
    )
    unpacked_df = with_columns_no_pushdown(
        split_df,
        envelope="cut.envelope",
        cut_texts="cut.texts",
        cut_bits="cut.type_bits",
    )
    envelope_df = with_columns(
        unpacked_df, whole="data", data="coalesce(envelope, data)"
    )
    use_fast_path = "envelope IS NOT NULL AND reason IS NULL"
    return project(
        with_value_texts(with_field_types(decode(envelope_df))),
        *feed.drop("data").columns,
        "batch_date",
        "vendor_id",
        "reason",
        "document",
        data="whole",
        field_names=f"IF({use_fast_path}, map_keys(cut_texts), field_names)",
        type_bits=f"IF({use_fast_path}, cut_bits, type_bits)",
        texts=f"IF({use_fast_path}, cut_texts, texts)",
    )


def _split_payloads(messages: pa.Array) -> pa.Array:
    """Split each message into its envelope and payload fields; null if it needs the SQL fallback."""
    scan = json.JSONDecoder(
        parse_float=str.encode, parse_constant=_reject_json_constant
    ).raw_decode
    fallback_mask = pc.match_substring_regex(messages, _FALLBACK_PATTERN).fill_null(
        True
    )
    lossy_mask = pc.match_substring_regex(messages, _LOSSY_PARSE_PATTERN)
    inputs = (
        array.to_numpy(zero_copy_only=False).tolist()
        for array in (messages, fallback_mask, lossy_mask)
    )
    envelopes = []
    row_offsets = [0]
    names = []
    texts = []
    bits = []
    for data, needs_fallback, may_be_lossy in zip(*inputs, strict=True):
        use_fast_path = not needs_fallback and len(data) <= _MAX_FAST_PATH_LENGTH
        parsed = _split_payload(data, may_be_lossy, scan) if use_fast_path else None
        envelope, row_names, row_texts, row_bits = parsed or (None, (), (), ())
        envelopes.append(envelope)
        names += row_names
        texts += row_texts
        bits += row_bits
        row_offsets.append(len(names))
    offsets = pa.array(row_offsets, pa.int32())
    envelopes = pa.array(envelopes, pa.binary())
    columns = [
        envelopes,
        pa.MapArray.from_arrays(
            offsets, pa.array(names, pa.utf8()), pa.array(texts, pa.utf8())
        ),
        pa.ListArray.from_arrays(offsets, pa.array(bits, pa.int32())),
    ]
    return pa.StructArray.from_arrays(
        columns, ["envelope", "texts", "type_bits"], mask=envelopes.is_null()
    )


def _split_payload(
    data: bytes, preserve_literals: bool, scan: JsonScanner
) -> tuple | None:
    """Return a message's envelope and its payload's field names, JSON texts and type bits.

    Return None if parsing fails or the payload is not an object.
    """
    try:
        text = data.decode()
        payload, start, end = _parse_object_members(text, 0, scan).get(
            "payload", (None, 0, 0)
        )
        if type(payload) is not dict:
            return None
        names = sorted(payload)
        texts, bits = _to_texts_and_type_bits([payload[name] for name in names])
        if preserve_literals:
            # Encoding raises if a name has a lone surrogate, which only the SQL path can handle.
            "".join(names).encode()
            members = _parse_object_members(text, start, scan)
            texts = [
                "".join(_NON_WHITESPACE_PATTERN.findall(text, *members[name][1:]))
                for name in names
            ]
    except (ValueError, RecursionError):
        return None
    return f"{text[:start]}{{}}{text[end:]}", names, texts, bits


def _parse_object_members(
    text: str, offset: int, scan: JsonScanner
) -> dict[str, tuple[object, int, int]]:
    """Map each key of the object at ``offset`` to its value and that value's start and end."""
    members = {}
    while match := _KEY_PATTERN.match(text, offset):
        key, start = match[1], match.end()
        value, offset = scan(text, start)
        members[json.loads(key) if "\\" in key else key[1:-1]] = value, start, offset
    return members


def _to_texts_and_type_bits(values: list) -> tuple[list[str], list[int]]:
    """Return JSON texts and type bits matching those of ``with_value_texts`` and ``type_bit``.

    Floating-point values are passed in as the bytes of their literals.
    """
    texts, bits = [], []
    for value in values:
        value_type = type(value)
        if value_type is str:
            text = encode_basestring(value)
            bit = (
                TypeBit.TIMESTAMP
                if "-" in value and _TIMESTAMP_PATTERN.fullmatch(value)
                else TypeBit.STRING
            )
        elif value_type is int:
            text = str(value)
            width = (~value if value < 0 else value).bit_length()
            bit = (
                TypeBit.INT
                if width < 32
                else TypeBit.BIGINT if width < 64 else TypeBit.STRING
            )
        elif value_type is bytes:
            text = _format_as_variant(value)
            bit = TypeBit.DOUBLE
            text = text if "." in text else f"{text}.0"
        else:
            text = _format_as_variant(value)
            bit = (
                TypeBit.BOOLEAN
                if value_type is bool
                else TypeBit.NULL if value is None else TypeBit.STRING
            )
        texts.append(text)
        bits.append(bit)
    return texts, bits


def _format_as_variant(value: object) -> str:
    """Serialize a value like a VARIANT: sorted keys, and decimals without trailing zeros."""
    value_type = type(value)
    if value_type is str:
        return encode_basestring(value)
    if value_type is bytes:
        digits = value.decode().rstrip("0").rstrip(".")
        return "0" if digits == "-0" else digits
    if value_type is list:
        return f"[{','.join(map(_format_as_variant, value))}]"
    if value_type is dict:
        members = [
            f"{encode_basestring(key)}:{_format_as_variant(value[key])}"
            for key in sorted(value)
        ]
        return f"{{{','.join(members)}}}"
    return "null" if value is None else str(value).lower()


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
