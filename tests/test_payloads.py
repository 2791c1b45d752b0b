"""Tests for single-pass payload decoding and the ingest jobs that use it."""

import random

from feedwarden.jobs import ingest
from feedwarden.operators import inference
from feedwarden.operators.envelopes import decode
from feedwarden.operators.payloads import decode_with_values
from feedwarden.sources.tables import FEED, HEAL_REQUESTS, REGISTRY
from tests.support import (
    assert_same_rows,
    at,
    make_contract_row,
    delivery,
    make_dataframe,
    write_rows,
)

LITERALS = [
    *"null true -0 -0.0 100.0 1.50 0.00000000012 1e2 -1.5E-7 1e400 NaN".split(),
    *(
        str(sign * 2**width - offset)
        for sign in (1, -1)
        for width in (31, 63)
        for offset in (0, 1)
    ),
    *(
        "1" * digits + suffix
        for digits in (18, 19, 37, 38, 39)
        for suffix in ("", ".0")
    ),
    *r'"2024-01-15" "2024-01-15T10:30" "ü\/\n\u0001" "\u001f" "😀" "\ud800"'.split(),
    '{"b": [7.0, {}, " x "], "a": 1, "a": false}',
    "[" * 1001 + "]" * 1001,
]


def test_single_pass_decoding_matches_sql_decoding(spark):
    rng = random.Random(0)
    valid = '{"payload": 1, "vendor_id": 1.50, "payload": {"b": [1, {"c": null}], "a\\n": -0.5}}'

    def mutate(text):
        # Generate synthetic corrupted input for this test.
        position = rng.randrange(len(text))
        noise = rng.choice(["", *'[]{},:"\\ 0-.e\t\x0b'])
        return text[:position] + noise + text[position + rng.randrange(3) :]

    texts = [
        f'{{"vendor_id": "v", "p\\u0061yload": {{"z": 0, {extra_field}, "z" : {literal}}}}}'
        for literal in LITERALS
        for extra_field in ('"": 1', '"e": 1e0', r'"\udc00": 1')
    ]
    texts += [valid, '{"vendor_id": "v"}', "", *(mutate(valid) for _ in range(1000))]
    data = [b"\xff", None, *map(str.encode, texts)]
    feed = make_dataframe(
        spark, FEED.schema, [(n, at(3), None, None, raw) for n, raw in enumerate(data)]
    )
    columns = [
        "message_id",
        "data",
        "vendor_id",
        "reason",
        "field_names",
        "type_bits",
        "texts",
    ]
    expected = inference.with_value_texts(inference.with_field_types(decode(feed)))
    assert_same_rows(decode_with_values(feed).select(columns), expected.select(columns))


def prepare_fast_path_inputs(monkeypatch, folder):
    """Write a feed and a registry, and patch per-value type inference to fail the job if used."""
    monkeypatch.setattr(
        inference, "type_bit", lambda value, kind: f"int(raise_error({kind}))"
    )
    payloads = [
        {"id": 1, "rate": 1e-07},
        {"id": "x", "rate": 2.5},
        {"id": 3, "tags": ["a"]},
    ]
    messages = [
        delivery(n, at(3), "shop", payload) for n, payload in enumerate(payloads)
    ]
    contracts = [make_contract_row("shop", id="INT!", rate="DOUBLE")]
    return write_rows(FEED, messages, folder / "feed"), write_rows(
        REGISTRY, contracts, folder / "stored"
    )


def test_backfill_uses_fast_path_for_ordinary_values(spark, monkeypatch, tmp_path):
    request = (1, at(5), "shop", "column_rename", "id → code", "INT", "INT", None)
    requests_path = write_rows(HEAL_REQUESTS, [request], tmp_path / "asked")
    inputs = prepare_fast_path_inputs(monkeypatch, tmp_path)
    records = ingest.backfill_records(
        spark, *inputs, requests_path, str(tmp_path / "output")
    )
    assert_same_rows(
        records.select(
            "record", "renamed_fields", "unfit_fields", "unused_keys", "set_aside"
        ),
        [
            ('{"code":1,"rate":1e-07}', ["code"], [], [], []),
            ('{"code":null,"rate":2.5}', ["code"], ["code"], [], [("id", '"x"')]),
            ('{"code":3,"rate":null}', ["code"], [], ["tags"], [("tags", '["a"]')]),
        ],
    )


def test_ingest_uses_fast_path_for_ordinary_values(spark, monkeypatch, tmp_path):
    inputs = prepare_fast_path_inputs(monkeypatch, tmp_path)
    records = ingest.ingest_records(spark, *inputs, str(tmp_path / "output"))
    assert_same_rows(
        records.select("disposition", "bad_fields", "declared", "undeclared"),
        [
            ("accepted", [], [("id", "1"), ("rate", "1e-07")], []),
            ("quarantined", ["id"], None, None),
            ("accepted", [], [("id", "3")], [("tags", '["a"]')]),
        ],
    )
