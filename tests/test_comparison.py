"""Test classification of schema drift between a contract and a batch."""

import random
from itertools import product
from operator import itemgetter

import pytest

from feedwarden.operators import closed_loop
from feedwarden.operators.comparison import classify_drift
from feedwarden.operators.detection import Detection
from feedwarden.sources.tables import FEED, REGISTRY
from tests.brute_force import drift
from tests.expectations import load_tables
from tests.support import (
    assert_same_rows,
    at,
    make_contract_row,
    delivery,
    make_dataframe,
    to_tuples,
)

EVENT_COLUMNS = [
    "drift_type",
    "field_name",
    "old_type",
    "new_type",
    "severity",
    "is_safe_to_auto_heal",
]


def detect(spark, contract_types, *payloads):
    feed = [
        delivery(message_id, at(3), "shop", payload)
        for message_id, payload in enumerate(payloads)
    ]
    registry = make_dataframe(
        spark, REGISTRY.schema, [make_contract_row("shop", **contract_types)]
    )
    return Detection.daily(make_dataframe(spark, FEED.schema, feed), registry)


def events(detection):
    return to_tuples(detection.events().orderBy("event_seq").select(*EVENT_COLUMNS))


def test_matching_batch_reports_no_drift_ignoring_type_case(spark):
    detection = detect(
        spark, {"id": "int", "city": "STRING"}, {"id": 1, "city": "Pune"}
    )
    assert to_tuples(detection.reports()) == [
        (at(3).date(), "shop", "1.0.0", 1, False, 0, 0, None, ())
    ]


def test_all_drift_types_are_emitted_in_report_order(spark):
    contract_types = {
        "id": "INT",
        "region": "STRING",
        "amount": "STRING",
        "legacy": "BIGINT",
    }
    payload = {"id": 2**40, "territory": "north", "amount": 5, "tag": True}
    assert events(detect(spark, contract_types, payload)) == [
        ("type_change", "amount", "STRING", "INT", "HIGH", False),
        ("type_change", "id", "INT", "BIGINT", "LOW", True),
        ("column_rename", "region → territory", "STRING", "STRING", "MEDIUM", False),
        ("dropped_column", "legacy", "BIGINT", None, "HIGH", False),
        ("new_column", "tag", None, "BOOLEAN", "LOW", True),
    ]


def test_ambiguous_rename_is_reported_as_dropped_and_new_columns(spark):
    actual = events(
        detect(spark, {"city": "STRING", "country": "STRING"}, {"town": "Pune"})
    )
    assert [event[:2] for event in actual] == [
        ("dropped_column", "city"),
        ("dropped_column", "country"),
        ("new_column", "town"),
    ]


def test_rename_is_reported_as_new_column_when_batch_contains_old_field(spark):
    actual = events(detect(spark, {"city": "STRING"}, {"city": None}, {"town": "Pune"}))
    assert [event[:2] for event in actual] == [("new_column", "town")]


def test_empty_payloads_are_not_reported_as_dropped_columns(spark):
    detection = detect(spark, {"id": "INT"}, {}, {})
    assert events(detection) == []
    assert to_tuples(detection.batches.select("is_compared", "message_count")) == [
        (False, 2)
    ]


def test_severity_of_type_changes(spark):
    expected = {
        "LOW": ["INT BIGINT", "INT STRING", "BIGINT STRING", "FLOAT DOUBLE"],
        "MEDIUM": ["DATE TIMESTAMP", "DOUBLE STRING", "INT DOUBLE", "VARCHAR STRING"],
        "HIGH": [
            f"STRING {new_type}" for new_type in ("INT", "BIGINT", "FLOAT", "DOUBLE")
        ]
        + ["BIGINT INT", "DOUBLE FLOAT"],
    }
    rows = [
        (severity, pair, *pair.split())
        for severity, pairs in expected.items()
        for pair in pairs
    ]
    schema = "expected STRING, field_name STRING, old_type STRING, new_type STRING"
    classified = classify_drift(make_dataframe(spark, schema, rows), ["expected"])
    assert_same_rows(
        classified.select("field_name", "severity", "is_safe_to_auto_heal"),
        [(pair, severity, severity == "LOW") for severity, pair, _, _ in rows],
    )


def test_replay_classification_matches_detector(spark):
    rng = random.Random(0)
    field_types = [None, None, "INT", "BIGINT", "FLOAT", "DOUBLE", "STRING"]
    names = ["", "a", "B", "a → b", "é", "😀", "ｚ", "z"]
    type_pairs = [pair for pair in product(field_types, field_types) if any(pair)]
    batches = [
        {name: rng.choice(type_pairs) for name in rng.sample(names, 1 + batch_id % 8)}
        for batch_id in range(2000)
    ]
    differences = [
        (batch_id, name, old_type, new_type)
        for batch_id, types_by_field in enumerate(batches)
        for name, (old_type, new_type) in types_by_field.items()
        if old_type != new_type
    ]
    schema = "batch INT, field_name STRING, old_type STRING, new_type STRING"
    columns = ["event_seq", *EVENT_COLUMNS[:-1]]
    assert_same_rows(
        classify_drift(make_dataframe(spark, schema, differences), ["batch"]).select(
            "batch", *columns
        ),
        [
            (batch_id, *itemgetter(*columns)(event))
            for batch_id, types_by_field in enumerate(batches)
            for event in closed_loop._classify(types_by_field)
        ],
    )


@pytest.mark.parametrize("pull_size", [1, 37])
def test_duplicates_are_counted_in_every_pull_they_span(
    spark, awkward_folder, pull_size
):
    feed = FEED.load(spark, awkward_folder)
    registry = REGISTRY.load(spark, awkward_folder)
    assert_same_rows(
        Detection.per_pull(feed, registry, pull_size).events(),
        drift.detect_drift_per_pull(load_tables(awkward_folder), pull_size),
    )
