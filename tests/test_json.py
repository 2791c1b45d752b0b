"""Tests for strict JSON parsing, type inference and envelope decoding."""

import json
import random
import sys
from itertools import product

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedwarden.functions.json_text import is_valid_json, extract_raw_members
from feedwarden.functions.times import parse_timestamp
from feedwarden.operators.envelopes import decode, get_valid_messages
from feedwarden.operators.inference import Census, infer_value_types
from feedwarden.plans.feed import (
    dead_letters,
    nested_schema_paths,
    parse_envelopes,
    payload_value_types,
)
from feedwarden.sources.tables import FEED
from tests.brute_force import terms
from tests.expectations import compute_expected_rows
from tests.support import assert_same_rows, at, make_dataframe, to_tuples, write_rows


def make_feed_df(spark, messages):
    encoded = [text if isinstance(text, bytes) else text.encode() for text in messages]
    return make_dataframe(
        spark,
        FEED.schema,
        [(n, at(3), None, None, raw) for n, raw in enumerate(encoded)],
    )


def envelope(payload, vendor='"v"'):
    return f'{{"vendor_id": {vendor}, "payload": {payload}}}'


def test_infers_value_types(spark):
    expected = {
        "null": "NULL",
        "false": "BOOLEAN",
        "-2147483648": "INT",
        "2147483647": "INT",
        "2147483648": "BIGINT",
        "-9223372036854775808": "BIGINT",
        "9223372036854775808": "STRING",
        "1" * 60: "STRING",
        "7.0": "DOUBLE",
        "1e400": "DOUBLE",
        "9223372036854775808.0": "DOUBLE",
        "0." + "1" * 60: "DOUBLE",
        '"7"': "STRING",
        '"2024-01-15"': "TIMESTAMP",
        '"2024-99-99 10:30:00.123+0530"': "TIMESTAMP",
        '"2024-01-15T10:30:00Z\\n"': "TIMESTAMP",
        '"2024-01-15T10:30"': "STRING",
        '"2024-01-15\\r"': "STRING",
        '{"a": 1}': "STRING",
        "[1]": "STRING",
    }
    feed_df = make_feed_df(
        spark, [envelope(f"{{{json.dumps(text)}: {text}}}") for text in expected]
    )
    actual_df = infer_value_types(get_valid_messages(feed_df)).select(
        "field_name", "value_type"
    )
    assert dict(to_tuples(actual_df)) == expected


def test_infers_common_type_for_every_value_triple(spark):
    samples = ["null", "true", "1", "2147483648", "2.0", '"2024-01-15"', '"x"']
    triples = list(product(samples, repeat=3))
    payloads = [
        ", ".join(f'"f{n}": {triple[i]}' for n, triple in enumerate(triples))
        for i in range(3)
    ]
    feed_df = make_feed_df(spark, [envelope(f"{{{payload}}}") for payload in payloads])
    inferred_types = dict(
        to_tuples(
            Census.take(get_valid_messages(feed_df)).fields.select(
                "field_name", "field_type"
            )
        )
    )
    assert inferred_types == {
        f"f{n}": terms.infer_common_type(map(terms.parse, triple))
        for n, triple in enumerate(triples)
    }
    assert inferred_types["f0"] == "STRING"
    assert inferred_types[f"f{triples.index(('1', '2.0', 'null'))}"] == "DOUBLE"


def test_dead_letter_reasons_and_vendors(spark):
    # The corrupt messages are synthetic test data.
    expected = {
        envelope("{}"): (None, "v"),
        ' {"vendor_id": " V"}\n': (None, " V"),
        '{"vendor_id": "a", "vendor_id": "b"}': (None, "b"),
        envelope("{}", "1.50"): (None, "1.50"),
        envelope("{}", "true"): (None, "true"),
        envelope("null"): ("bad_payload", "v"),
        envelope("[1]"): ("bad_payload", "v"),
        **{
            envelope("{}", v): ("no_vendor", None)
            for v in ('""', "0", "-0.0", "false", "[1]")
        },
        "[1]": ("not_object", None),
        "null": ("not_object", None),
        "": ("unparseable", None),
        envelope("{}") + " trailing": ("unparseable", None),
        envelope("{}") + "]": ("unparseable", None),
        envelope("{}") + ",1": ("unparseable", None),
        envelope("{'a': 1}"): ("unparseable", None),
        envelope('{"a": 01}'): ("unparseable", None),
        envelope("{}").encode() + b"\xff": ("not_utf8", None),
    }
    decoded_df = (
        decode(make_feed_df(spark, expected))
        .orderBy("message_id")
        .select("reason", "vendor_id")
    )
    assert dict(zip(expected, to_tuples(decoded_df), strict=True)) == expected


def test_keys_with_unpaired_surrogates_parse_and_stay_distinct(spark):
    payload = (
        r'{"\ud800": {"a": 1, "\uDC00": 2}, "\ud801": 1.5, "\ud83d\ude00\\ud800": 1}'
    )
    actual_df = infer_value_types(
        get_valid_messages(make_feed_df(spark, [envelope(payload)]))
    )
    expected = {"\ufffdd800": "STRING", "\ufffdd801": "DOUBLE", "😀\\ud800": "INT"}
    assert dict(to_tuples(actual_df.select("field_name", "value_type"))) == expected


@pytest.mark.parametrize("query", [payload_value_types, nested_schema_paths])
def test_handles_wide_long_and_deeply_nested_payloads(spark, tmp_path, query):
    wide_object = {f"{prefix}{i}": i for prefix in "zé😀￮" for i in range(500)}
    payloads = [
        json.dumps(wide_object | {"inside": wide_object}),
        json.dumps({"text": 'x\\"1 ' * 200_000 + "1" * 40, "serial": 10**300}),
        '{"deep": ' + "[" * 30 + "7.0" + "]" * 30 + "}",
    ]
    rows = [
        (n, at(3), None, None, envelope(text).encode())
        for n, text in enumerate(payloads)
    ]
    write_rows(FEED, rows, FEED.inside(tmp_path))
    assert_same_rows(
        query(spark, str(tmp_path)),
        compute_expected_rows(query.__name__, str(tmp_path)),
    )


@pytest.fixture
def deep_recursion():
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(5000)
    yield
    sys.setrecursionlimit(original_limit)


@pytest.mark.parametrize(
    "query", [parse_envelopes, dead_letters, payload_value_types, nested_schema_paths]
)
def test_messages_exceeding_parser_limits_parse_correctly(
    spark, tmp_path, deep_recursion, query
):
    long_number, long_key = "7" * 1001, "k" * 50_001
    nested = '[{"a": 1, "a": ' * 600 + f"[7.0, {long_number}, null]" + "}]" * 600
    payloads = [
        f'{{"whole": -{long_number}, "part": 0.{long_number}, "day": "2025-03-03", "n": 1, "\\u006e": 2.0}}',
        f'{{"{long_key}": 1, "{long_key}x": {{"{long_key}": [true, "]"]}}, "empty": {{}}}}',
        f'{{"deep": {nested}, "big": 2147483648}}',
    ]
    valid = [
        *map(envelope, payloads),
        envelope("{}", vendor=long_number),
        f'{{"payload": 1, "x": {nested}, "vendor_id": 1.50, "sequence": 4, "payload": {{"a": []}}}}',
        f'{{"vendor_id": "v", "sequence": {long_number}}}',
    ]
    # The corrupt messages are synthetic test data.
    invalid = [
        nested,
        envelope(nested),
        envelope("{}", "0." + "0" * 1001),
        envelope("{}", nested),
    ]
    invalid += [
        valid[2][:-1],
        valid[2] + "x",
        valid[2].replace("null]", "null}"),
        valid[0] + ",1",
    ]
    rows = [
        (n, at(3), None, None, text.encode()) for n, text in enumerate(valid + invalid)
    ]
    write_rows(FEED, rows + rows[:3], FEED.inside(tmp_path))
    assert_same_rows(
        query(spark, str(tmp_path)),
        compute_expected_rows(query.__name__, str(tmp_path)),
    )
    assert len(compute_expected_rows("dead_letters", str(tmp_path))) == len(invalid)


def test_fallback_parser_matches_strict_parser(spark):
    rng = random.Random(0)
    valid_json = (
        '{"a": [1, -0.5e+3, {"b": null}, []], "": {}, "c\\n": "x,:}", "a": true}'
    )

    def mutate(text):
        position = rng.randrange(len(text))
        noise = rng.choice(["", *'[]{},:"\\ 0-.e\t\x0b'])
        return text[:position] + noise + text[position + rng.randrange(3) :]

    texts = [valid_json, "", " 1 ", *(mutate(valid_json) for _ in range(3000))]
    members_expr = (
        f"IF({is_valid_json('text')}, {extract_raw_members('text')}, NULL) AS members"
    )
    df = make_dataframe(spark, "text STRING", zip(texts))
    for text, is_json, raw_members in df.selectExpr(
        "text", is_valid_json("text"), members_expr
    ).collect():
        assert is_json == (terms.parse(text) is not terms.INVALID_JSON), text
        if raw_members is not None:
            assert {
                key: json.loads(value) for key, value in raw_members.items()
            } == json.loads(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("2025-03-03 10:00:00", at(3, 10)),
        ("2025-03-03T10:00:00.9999999Z", at(3, 10).replace(microsecond=999999)),
        ("2025-03-03T10:00:00+05:30", at(3, 4, 30)),
        ("2025-03-03T10:00:00-0030", at(3, 10, 30)),
        ("2025-03-03T23:00:00+23:00", at(3)),
        ("2025-02-29T10:00:00Z", None),
        ("2025-03-03T24:00:00Z", None),
        ("2025-03-03", None),
    ],
)
def test_parse_timestamp(spark, text, expected):
    parsed_df = make_dataframe(spark, "text STRING", [(text,)]).selectExpr(
        f"{parse_timestamp('text')} AS at"
    )
    assert to_tuples(parsed_df) == [(expected,)]


NUMBERS = st.from_regex(
    r"-?(0|[1-9][0-9]{0,44})(\.[0-9]{1,44})?([eE][+-]?[0-9]{1,2})?", fullmatch=True
)
STRINGS = (st.text('0123456789.e-"\\é😀', max_size=60) | st.just("1" * 40)).map(
    json.dumps
)
MEMBERS = st.lists(
    st.tuples(STRINGS, NUMBERS | STRINGS | st.just("[null]")).map(":".join), max_size=40
)
PAYLOADS = MEMBERS.map(lambda members: "{" + ",".join(members + members[:2]) + "}")


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(PAYLOADS, min_size=12, max_size=12))
def test_inferred_types_match_reference_for_generated_payloads(spark, payloads):
    expected = [
        (message_id, field_name, "v", terms.value_type(value))
        for message_id, payload in enumerate(payloads)
        for field_name, value in terms.parse(payload).items()
    ]
    assert_same_rows(
        infer_value_types(
            get_valid_messages(make_feed_df(spark, map(envelope, payloads)))
        ),
        expected,
    )
