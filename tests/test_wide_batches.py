"""Tests for large-feed query plans, where a single batch may have any number of fields."""

import re
from collections import Counter
from functools import partial

import pytest

from feedwarden.operators import skew
from feedwarden.operators.detection import Detection
from feedwarden.plans import get_named_queries
from feedwarden.session import run_concurrently
from feedwarden.sources.tables import FEED, REGISTRY
from tests.columns import COLUMNS, format_schema
from tests.expectations import NONDETERMINISTIC_COLUMNS, compute_expected_rows
from tests.support import (
    assert_same_rows,
    at,
    make_contract_row,
    delivery,
    make_dataframe,
    get_physical_plan,
    to_tuples,
    write_rows,
)

BATCH_SPLITTING_QUERIES = [
    "build_run_audit",
    "contract_version_diff",
    "detect_drift",
    "detect_drift_with_nullability",
    "draft_contracts",
    "infer_live_schema",
    "rename_candidates_by_value",
    "stream_detect_drift",
]


@pytest.fixture(autouse=True)
def nothing_fits_one_task(monkeypatch):
    monkeypatch.setattr(skew, "ONE_TASK_BYTES", -1)


def test_batch_splitting_preserves_results(spark, awkward_folder):
    def run_query(name):
        df = get_named_queries()[name](spark, awkward_folder)
        assert format_schema(df) == COLUMNS[name]
        return df.drop(*NONDETERMINISTIC_COLUMNS.get(name, [])).toArrow()

    results = run_concurrently(
        spark, *(partial(run_query, name) for name in BATCH_SPLITTING_QUERIES)
    )
    for name, actual in zip(BATCH_SPLITTING_QUERIES, results, strict=True):
        assert_same_rows(actual, compute_expected_rows(name, awkward_folder))


def test_detection_distributes_high_cardinality_fields_across_tasks(spark, as_if_large):
    names = [f"order_{i:04}" for i in range(3000)]
    messages = [
        delivery(n, at(3), "acme", {name: 1, "title": "x"})
        for n, name in enumerate(names)
    ]
    registry = make_dataframe(
        spark, REGISTRY.schema, [make_contract_row("acme", label="STRING", total="INT")]
    )
    events = Detection.daily(
        make_dataframe(spark, FEED.schema, messages), registry
    ).events()
    actual = to_tuples(
        events.selectExpr("event_seq", "field_name", "spark_partition_id()")
    )
    assert_same_rows(
        [row[:2] for row in actual], enumerate(["label → title", "total", *names], 1)
    )
    assert max(Counter(row[2] for row in actual).values()) < 0.4 * len(actual)


def test_rename_candidates_for_single_field_are_scored_across_tasks(
    spark, as_if_large, tmp_path
):
    names = [f"order_{i:04}" for i in range(3000)]
    messages = [delivery(n, at(4), "acme", {name: n}) for n, name in enumerate(names)]
    write_rows(
        FEED,
        [delivery(-1, at(3), "acme", {"total": 7}), *messages],
        FEED.inside(tmp_path),
    )
    write_rows(
        REGISTRY, [make_contract_row("acme", total="INT")], REGISTRY.inside(tmp_path)
    )
    candidates = get_named_queries()["rename_candidates_by_value"](spark, str(tmp_path))
    actual = to_tuples(
        candidates.selectExpr("new_name", "is_best", "spark_partition_id()")
    )
    assert_same_rows(
        [row[:2] for row in actual], [(name, name == names[7]) for name in names]
    )
    assert max(Counter(row[2] for row in actual).values()) < 0.4 * len(actual)


def test_high_cardinality_group_aggregates_are_not_broadcast(spark):
    df = spark.range(3000).selectExpr("id", "IF(id < 1000, NULL, id DIV 2) AS batch")
    with_totals = skew.with_group_aggregates(
        df, ["batch"], spread_by="id", total="sum(id)"
    )
    assert re.search(
        r"SortMergeJoin \[_group#\d+, _salt", get_physical_plan(with_totals)
    )
    assert_same_rows(
        with_totals, df.selectExpr("*", "sum(id) OVER (PARTITION BY batch) AS total")
    )
