"""Tests for operators that handle large or skewed data, and for the key physical plans."""

import random
import re
from datetime import date
from fractions import Fraction
from types import SimpleNamespace

import pytest

from feedwarden.jobs import ingest, loop
from feedwarden.operators import drift_log, graphs, similarity
from feedwarden.operators.detection import Detection
from feedwarden.operators.envelopes import filter_by_date_range
from feedwarden.operators.lineage import build_rename_lineage
from feedwarden.operators.ordering import with_preceding, with_rank
from feedwarden.operators.skew import fits_broadcast, skew_aware_join
from feedwarden.plans import get_named_queries
from feedwarden.scratch import materialize, get_shared_folder, short_lived_scratch
from feedwarden.session import run_concurrently
from feedwarden.sources import filesystem
from feedwarden.sources.tables import DRIFT_LOG, FEED, REGISTRY, get_table_locations
from tests.brute_force import contracts as slow
from tests.support import (
    assert_same_rows,
    make_dataframe,
    get_physical_plan,
    settings,
    to_tuples,
)


def max_partition_fraction(df):
    sizes = [
        size
        for _, size in to_tuples(
            df.selectExpr("spark_partition_id() AS p").groupBy("p").count()
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with two thirds of its rows in the null group, where values are sparse."""
    return spark.range(3000).selectExpr(
        "id",
        "IF(id % 3 = 0, id % 7, NULL) AS grp",
        "IF(id % 3 = 0 OR id % 701 = 1, id, NULL) AS value",
    )


def test_with_rank_matches_window_and_splits_skewed_group(skewed, as_if_large):
    ranked = with_rank(skewed, ["grp"], ["-id"], "place")
    assert_same_rows(
        ranked,
        skewed.selectExpr("*", "rank() OVER (PARTITION BY grp ORDER BY -id) AS r"),
    )
    assert max_partition_fraction(ranked.where("grp IS NULL")) < 0.6


def test_with_preceding_spans_all_null_partitions(skewed, as_if_large):
    window = (
        "PARTITION BY grp ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    assert_same_rows(
        with_preceding(skewed, ["grp"], ["id"], "value", 3, "recent"),
        skewed.selectExpr(
            "*", f"slice(reverse(collect_list(value) OVER ({window})), 1, 3) AS r"
        ),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, as_if_large, how):
    df = spark.range(3000).selectExpr(
        "nullif(IF(id % 2 = 0, 0, id % 50), 3) AS key", "id"
    )
    lookup = spark.range(60).selectExpr("id % 30 AS key", "id AS value")
    assert_same_rows(
        skew_aware_join(df, lookup, ["key"], how, spread_by="id"),
        df.join(lookup, "key", how),
    )


@pytest.mark.parametrize(("hot", "how"), [("0", "inner"), ("NULL", "left")])
def test_salted_join_distributes_hot_key(spark, as_if_large, hot, how):
    df = spark.range(20000).selectExpr(f"IF(id % 10 = 0, id, {hot}) AS key", "id")
    joined = skew_aware_join(
        df, spark.range(20000).toDF("key"), ["key"], how, spread_by="id"
    )
    assert max_partition_fraction(joined) < 0.35


def test_small_file_with_large_uncompressed_size_is_not_broadcast(spark):
    def make_table(expr):
        return materialize(
            spark.range(2000, numPartitions=1).selectExpr("id", f"{expr} AS text")
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        assert fits_broadcast(make_table("'short'"))
        assert not fits_broadcast(make_table("repeat('the same template', 100)"))


def test_broadcast_check_rejects_large_materialized_table_without_reading_rows(spark):
    materialized = materialize(spark.range(100_000).selectExpr("xxhash64(id) AS key"))
    unreadable = materialized.selectExpr(
        "key", "string(raise_error(string(key))) AS value"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert not fits_broadcast(unreadable)
        assert fits_broadcast(materialized.where("key % 10000 = 0"))


def test_small_aggregate_of_large_table_is_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert fits_broadcast(
            spark.range(100_000).selectExpr("id % 3 AS key").distinct()
        )


def test_connected_components_of_long_randomized_chains(spark):
    nodes = random.Random(0).sample(range(300), 300)
    chains = [nodes[:200], nodes[200:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:], strict=False)]
    assert_same_rows(
        graphs.connected_components(
            make_dataframe(spark, "a INT, b INT", [*edges, (7, 7)])
        ),
        [
            (node, min(chain))
            for chain in chains
            for node in chain
            if node != min(chain)
        ],
    )


def test_shortest_path_search_terminates_on_long_cycle(spark):
    cycle_edges = spark.range(38).selectExpr("id AS source", "(id + 1) % 38 AS target")
    actual = graphs.compute_shortest_path_lengths(
        spark.range(1).toDF("start"), cycle_edges
    )
    assert_same_rows(actual, [(0, hops % 38, hops) for hops in range(1, 39)])


def test_long_rename_chain_resolves_to_final_name(spark):
    log = spark.range(100).selectExpr(
        "'v' AS vendor_id",
        "'column_rename' AS drift_type",
        "'APPROVED' AS resolution_status",
        "concat('n', id, ' → n', id + 1) AS field_name",
        "timestamp_seconds(id) AS detected_at",
    )
    actual = build_rename_lineage(log).select("old_name", "final_name", "hops")
    assert_same_rows(
        actual, [(f"n{start}", "n100", 100 - start) for start in range(100)]
    )


def make_overlapping_name_sets():
    """Build near-duplicates of templates of varied sizes, and two dense clusters with one link."""
    rng = random.Random(3)
    name_sets = [{"only"}, {"only"}, {"only", "two"}]
    for size in (3, 10, 38, 55, 70):
        template = [f"t{i}" for i in range(size)]
        for _ in range(25):
            sampled_names = rng.sample(template, rng.randint(size * 3 // 4, size))
            name_sets.append({*sampled_names, f"own{rng.randrange(40)}"})
    name_sets += [
        set(rng.sample("abcdefghijkl", rng.choice([6, 8]))) for _ in range(250)
    ]
    return {f"v{i:03}": dict.fromkeys(names) for i, names in enumerate(name_sets)}


@pytest.mark.parametrize("tenths", [5, 7])
def test_similarity_matches_brute_force_for_wide_or_clustered_contracts(
    spark, monkeypatch, tenths
):
    monkeypatch.setattr(similarity, "CROWD", 1)
    tables = SimpleNamespace(contracts=make_overlapping_name_sets())
    rows = [
        (vendor, [{"name": name} for name in names])
        for vendor, names in tables.contracts.items()
    ]
    contracts = make_dataframe(
        spark, "vendor_id STRING, fields ARRAY<STRUCT<name: STRING>>", rows
    )
    threshold = Fraction(tenths, 10)
    assert_same_rows(
        similarity.find_similar_pairs(contracts, threshold),
        slow.similar_contracts(tables, tenths),
    )
    assert_same_rows(
        similarity.cluster_contract_families(contracts, threshold),
        slow.contract_families(tables, tenths),
    )


@pytest.mark.parametrize(
    "name",
    ["parse_envelopes", "infer_live_schema", "drift_reports", "contract_violations"],
)
def test_feed_is_scanned_and_parsed_once_in_jvm(spark, sample_folder, name):
    plan = get_physical_plan(get_named_queries()[name](spark, sample_folder))
    assert len(re.findall(r"FileScan.*\bdata#", plan)) == 1
    assert plan.count("lambdafunction((try_variant_get(lambda sealed") == plan.count(
        "FileScan"
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_date_range_and_status_filters_are_pushed_down(spark, sample_folder):
    day = date(2025, 3, 5)
    feed = filter_by_date_range(FEED.load(spark, sample_folder), day, day)
    plan = get_physical_plan(
        Detection.daily(feed, REGISTRY.load(spark, sample_folder)).events()
    )
    assert "GreaterThanOrEqual(published_at" in plan
    assert "EqualTo(status,ACTIVE)" in plan
    assert "ReadSchema: struct<published_at:timestamp,data:binary>" in plan


def filter_feed_scan_plans(plans):
    return [
        plan for plan in plans if re.search(r"FileScan.*\bdata#.*feed_messages", plan)
    ]


@pytest.fixture
def full_locations(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


def test_ingest_shuffles_feed_once(
    spark, sample_folder, tmp_path, stored_plans, full_locations
):
    ingest.ingest_records(
        spark, *get_table_locations(sample_folder, FEED, REGISTRY), str(tmp_path)
    )
    [plan] = filter_feed_scan_plans(stored_plans)
    [shuffle] = re.findall(r"- Exchange (.*)", plan[: plan.index("feed_messages")])
    assert "data#" not in shuffle


def test_single_day_audit_rerun_parses_only_that_day(
    spark, sample_folder, tmp_path, stored_plans, full_locations
):
    args = [
        *get_table_locations(sample_folder, FEED, REGISTRY, DRIFT_LOG),
        str(tmp_path),
    ]
    day = date(2025, 3, 20)
    expected = to_tuples(
        loop.build_run_audit(spark, *args).where(f"run_date = '{day}'")
    )
    stored_plans.clear()
    assert_same_rows(loop.build_run_audit(spark, *args, day, day), expected)
    [plan] = filter_feed_scan_plans(stored_plans)
    assert "GreaterThanOrEqual(published_at" in plan and "LessThan(published_at" in plan


def test_nested_paths_are_aggregated_before_materialization(
    spark, sample_folder, stored_plans
):
    get_named_queries()["nested_schema_paths"](spark, sample_folder)
    [plan] = stored_plans
    assert plan.splitlines()[1].startswith("+- HashAggregate") and "Arrow" not in plan


def test_detect_resolve_heal_uses_no_python_udfs(spark, sample_folder, stored_plans):
    result = get_named_queries()["detect_resolve_heal"](spark, sample_folder)
    assert not re.search(
        "Python|Arrow|Pandas", "".join([*stored_plans, get_physical_plan(result)])
    )


def test_recent_history_applies_group_limit_before_shuffle(spark, sample_folder):
    plan = get_physical_plan(
        drift_log.get_recent_history(DRIFT_LOG.load(spark, sample_folder))
    )
    assert re.search(r"WindowGroupLimit.*Partial", plan)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_short_lived_scratch_deletes_only_files_created_in_scope(spark):
    persistent = materialize(spark.range(3))
    with short_lived_scratch(spark):
        [temporary] = run_concurrently(spark, lambda: materialize(spark.range(3)))
        assert temporary.count() == 3
    assert not any(filesystem.exists(spark, file) for file in temporary.inputFiles())
    assert persistent.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
