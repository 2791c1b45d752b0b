"""Tests that drift detection splits a large backlog of pulls into tasks of bounded size."""

import re

from feedwarden.operators import detection, skew
from feedwarden.sources.tables import FEED, REGISTRY
from tests.support import (
    assert_same_rows,
    at,
    make_contract_row,
    delivery,
    make_dataframe,
)


def test_partition_count_scales_with_backlog_and_unchanged_fields_are_not_shuffled(
    spark, monkeypatch, stored_plans
):
    monkeypatch.setattr(skew, "ONE_TASK_BYTES", -1)
    monkeypatch.setattr(detection, "MESSAGES_PER_TASK", 2)
    num_pulls = spark.sparkContext.defaultParallelism + 1
    messages = [
        delivery(n, at(3), "acme", {"id": n, "note": "x"}) for n in range(2 * num_pulls)
    ]
    registry = make_dataframe(
        spark, REGISTRY.schema, [make_contract_row("acme", id="INT")]
    )
    events = detection.Detection.per_pull(
        make_dataframe(spark, FEED.schema, messages), registry, 2
    ).events()
    assert_same_rows(
        events.select("pull_number", "drift_type", "field_name"),
        [(pull + 1, "new_column", "note") for pull in range(num_pulls)],
    )
    shuffles = re.findall(
        r"Exchange hashpartitioning\((pull_number.*?)\)", "".join(stored_plans)
    )
    assert [re.sub(r"#\w+", "", keys) for keys in shuffles] == [
        f"pull_number, vendor_id, {num_pulls}"
    ]
