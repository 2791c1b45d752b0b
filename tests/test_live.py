"""Tests for concurrent subscribers and for micro-batch read cost as history grows."""

import json
import os
from contextlib import ExitStack, contextmanager
from datetime import timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedwarden.jobs.resolve import ask_model
from feedwarden.operators import resolution
from feedwarden.operators.drift_topic import get_readable_messages
from feedwarden.sources.journal import Journal
from feedwarden.sources.tables import (
    AGENT_REPLIES,
    APPROVAL_REQUESTS,
    DRIFT_LOG,
    DRIFT_MESSAGES,
    FEED,
    REGISTRY,
    get_table_locations,
)
from feedwarden.streaming import heal_loop, resolvers
from feedwarden.streaming.archiver import FeedArchiver
from feedwarden.streaming.detector import DriftDetector
from feedwarden.streaming.feed_watchers import WindowedSchema
from feedwarden.streaming.heal_loop import HealLoop
from feedwarden.streaming.live_log import ApprovalApplier, SharedDriftLog
from feedwarden.streaming.resolvers import (
    DriftResolver,
    RuleResolver,
    get_history_with_lookback,
)
from feedwarden.streaming.subscriber import Pacing
from feedwarden.streaming.topic_watchers import ReplyTimeouts
from tests.brute_force.drift import stream_heal_loop
from tests.expectations import load_tables
from tests.support import (
    assert_same_rows,
    at,
    make_contract_row,
    delivery,
    make_dataframe,
    settings,
    to_tuples,
    write_rows,
)

# The email address is fictitious.
APPROVER = "owner@intake.example"

# Parquet scans skip whole row groups, so small tables need small row groups to prune like large ones.
SMALL_ROW_GROUPS = {
    "parquet.block.row.count.limit": "2",
    "spark.sql.shuffle.partitions": "1",
}


@pytest.fixture
def folder(tmp_path):
    """Create empty input table folders and a registry with one contract."""
    for table in (FEED, DRIFT_MESSAGES, AGENT_REPLIES, APPROVAL_REQUESTS, DRIFT_LOG):
        Path(table.inside(tmp_path)).mkdir()
    write_rows(
        REGISTRY, [make_contract_row("shop", id="INT")], REGISTRY.inside(tmp_path)
    )
    return str(tmp_path)


def publish_rows(folder: str, table, *rows) -> None:
    staging_path = write_rows(table, rows, f"{folder}/staged")
    Path(staging_path).rename(f"{table.inside(folder)}/{uuid4()}.parquet")


def drift_message(message_id: int, published_at, field_name: str) -> tuple:
    event = {
        "vendor_id": "shop",
        "drift_type": "new_column",
        "field_name": field_name,
        "new_type": "INT",
    }
    return message_id, published_at, None, json.dumps(event).encode()


@contextmanager
def running(*subscribers):
    """Start the subscribers and yield a function that waits for each to catch up, in order."""

    def catch_up():
        for subscriber in subscribers:
            [query] = subscriber.queries
            query.processAllAvailable()

    with ExitStack() as stack:
        for subscriber in subscribers:
            subscriber.start(Pacing(interval_seconds=0))
            stack.callback(subscriber.stop)
        yield catch_up


def test_new_column_is_healed_and_next_batch_has_no_drift(spark, folder, monkeypatch):
    feed, registry, log = get_table_locations(folder, FEED, REGISTRY, DRIFT_LOG)
    topic = f"{folder}/detector/drift_topic"
    shared_registry = f"{folder}/resolver/registry"
    Path(topic).mkdir(parents=True)
    replies = f"{folder}/model/verdicts"
    resolver = DriftResolver(spark, topic, replies, registry, f"{folder}/resolver")
    detector = DriftDetector(
        spark, feed, shared_registry, f"{folder}/detector", publish_early=True
    )
    read_replies = resolvers.replies_to

    def generate_and_read_replies(*args):
        ask_model(spark, topic, shared_registry, log, f"{folder}/model")
        return read_replies(*args)

    monkeypatch.setattr(resolvers, "replies_to", generate_and_read_replies)
    with running(resolver) as resolve, running(detector) as detect:
        for day in (3, 4):
            publish_rows(
                folder, FEED, delivery(day, at(day), "shop", {"id": 1, "tag": "a"})
            )
            detect()
            resolve()
    assert to_tuples(detector.result().select("detected_at", "field_name")) == [
        (at(3), "tag")
    ]
    assert to_tuples(resolver.result().select("resolution_status")) == [
        ("AUTO_HEALED",)
    ]
    versions_df = REGISTRY.read(spark, shared_registry).select("version", "status")
    assert_same_rows(versions_df, [("1.0.0", "DEPRECATED"), ("1.1.0", "ACTIVE")])


def test_subscribers_handle_batch_of_only_dead_letters(spark, folder):
    feed, registry, log = get_table_locations(folder, FEED, REGISTRY, DRIFT_LOG)
    detector = DriftDetector(spark, feed, registry, f"{folder}/detector")
    loop = HealLoop(spark, feed, registry, log, f"{folder}/loop", pull_size=2)
    windowed_schema = WindowedSchema(spark, feed, f"{folder}/windows")
    with running(detector, loop, windowed_schema) as catch_up:
        for message_id in range(2):
            # Synthetic corrupt message.
            publish_rows(folder, FEED, (message_id, at(3), None, None, b"{"))
            catch_up()
    for table in (detector.dead_letters, loop.dead_letters, windowed_schema.left_out):
        assert table.current().count() == 2


def test_heal_loop_starts_empty_and_heals_between_pulls(spark, folder):
    loop = HealLoop(
        spark,
        *get_table_locations(folder, FEED, REGISTRY, DRIFT_LOG),
        f"{folder}/loop",
        1,
    )
    payloads = [{"id": 1, "tag": "a"}, {"id": 2, "tag": "b"}, {"id": 3}]
    with running(loop) as catch_up:
        for i, payload in enumerate(payloads):
            publish_rows(folder, FEED, delivery(i, at(3, i), "shop", payload))
            catch_up()
            published_count = DRIFT_MESSAGES.read(
                spark, f"{folder}/loop/drift_topic"
            ).count()
            assert published_count == (1, 1, 2)[i]
    assert_same_rows(
        loop.result().select("pull_number", "drift_type", "version"),
        [(1, "new_column", "1.1.0"), (3, "dropped_column", None)],
    )


def test_heal_loop_recovers_from_mid_batch_failures(spark, sample_folder, folder):
    deliveries = pq.read_table(FEED.inside(sample_folder))
    deliveries = deliveries.sort_by(
        [("published_at", "ascending"), ("message_id", "ascending")]
    )
    output = f"{folder}/loop"

    def run_loop():
        static_inputs = get_table_locations(sample_folder, REGISTRY, DRIFT_LOG)
        loop = HealLoop(
            spark, FEED.inside(folder), *static_inputs, output, pull_size=700
        )
        return loop.run(Pacing(until_caught_up=True))

    def simulate_failure(*_):
        raise InterruptedError

    for offset, step in ((0, "_after"), (3000, "append_to_log")):
        pq.write_table(
            deliveries.slice(offset, 3000), f"{FEED.inside(folder)}/{offset}.parquet"
        )
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(heal_loop, step, simulate_failure)
            run_loop()
    pq.write_table(deliveries.slice(6000), f"{FEED.inside(folder)}/rest.parquet")
    events_df = run_loop()
    assert_same_rows(events_df, stream_heal_loop(load_tables(sample_folder), 700))
    for table in ("drift_topic", "drift_log"):
        assert spark.read.parquet(f"{output}/{table}").count() == events_df.count()
    key_columns = ["vendor_id", "version"]
    new_versions_df = events_df.filter("heal_status = 200").select(key_columns)
    assert_same_rows(
        REGISTRY.read(spark, f"{output}/registry").select(key_columns),
        REGISTRY.load(spark, sample_folder).select(key_columns).union(new_versions_df),
    )


def test_decisions_apply_to_new_event_regardless_of_arrival_order(spark, folder):
    message = drift_message(1, at(3), "tag")
    other_message = drift_message(2, at(3), "city")
    readable_df = get_readable_messages(
        make_dataframe(spark, DRIFT_MESSAGES.schema, [message])
    )
    event_id = (
        resolution.resolve_messages(readable_df, AGENT_REPLIES.empty(spark))
        .first()
        .event_id
    )
    inputs = get_table_locations(
        folder, DRIFT_MESSAGES, APPROVAL_REQUESTS, AGENT_REPLIES, DRIFT_LOG
    )
    shared_log = SharedDriftLog(spark, *inputs, f"{folder}/shared")
    steps = [
        (APPROVAL_REQUESTS, [(5, at(5), event_id, True, APPROVER, None)], [], 1),
        (DRIFT_MESSAGES, [message], ["APPROVED"], 0),
        (
            APPROVAL_REQUESTS,
            [(6, at(4), event_id, False, APPROVER, None)],
            ["REJECTED"],
            0,
        ),
        (DRIFT_MESSAGES, [message, other_message], ["REJECTED", "PENDING_APPROVAL"], 0),
    ]
    with running(shared_log) as catch_up:
        for table, rows, statuses, waiting_count in steps:
            publish_rows(folder, table, *rows)
            catch_up()
            assert_same_rows(
                shared_log.result().select("resolution_status"), zip(statuses)
            )
            assert shared_log.waiting_requests().count() == waiting_count
    assert to_tuples(shared_log.pending_approvals().select("source_id")) == [("2",)]


def test_lookback_window_expands_only_for_vendors_with_sparse_history(spark):
    interval_hours = {"busy": 1, "weekly": 24 * 6, "rare": 24 * 30}
    entries = [
        (vendor, at(20) - timedelta(hours=step * hours), step, None)
        for vendor, hours in interval_hours.items()
        for step in range(-2, 100)
    ]
    schema = (
        "vendor_id STRING, published_at TIMESTAMP, message_id BIGINT, event_id STRING"
    )
    late_vendors_df = make_dataframe(
        spark,
        "vendor_id STRING, since TIMESTAMP",
        [(v, at(20)) for v in interval_hours],
    )
    # Duplicate the entries because a journal stores one row per revision of a decision.
    actual_df = get_history_with_lookback(
        make_dataframe(spark, schema, entries * 5), late_vendors_df
    ).distinct()
    oldest_step = {"busy": 24, "weekly": 5, "rare": 99}
    assert_same_rows(
        actual_df, [entry for entry in entries if entry[2] <= oldest_step[entry[0]]]
    )


@pytest.mark.parametrize(
    ("options", "read"), [({}, [1, 2, 3]), ({"remembered_days": 7}, [1, 3])]
)
def test_old_files_are_skipped_only_with_reduced_max_file_age(
    spark, folder, options, read
):
    archiver = FeedArchiver(spark, FEED.inside(folder), f"{folder}/archiver")
    for message_id, modified_at in enumerate([at(20), at(1), at(30)], start=1):
        row = delivery(message_id, at(3), "shop", {"id": 1}, sequence=message_id)
        path = write_rows(FEED, [row], f"{FEED.inside(folder)}/{message_id}.parquet")
        os.utime(path, (modified_at.timestamp(),) * 2)
        result_df = archiver.run(Pacing(until_caught_up=True, **options))
    assert_same_rows(result_df.select("message_id"), zip(read))


def count_new_input_rows(spark, subscriber, seen_job_ids: set) -> int:
    """Count the rows the subscriber's Spark stages have read from files since the last call."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    new_job_ids = (
        set(tracker.getJobIdsForGroup(str(subscriber.queries[0].runId))) - seen_job_ids
    )
    seen_job_ids |= new_job_ids
    stage_ids = {
        stage for job in new_job_ids for stage in tracker.getJobInfo(job).stageIds
    }
    executed_stages = filter(tracker.getStageInfo, stage_ids)
    return sum(
        status_store.lastStageAttempt(stage).inputRecords() for stage in executed_stages
    )


@pytest.fixture
def merges_apart(spark, monkeypatch):
    """Run journal compaction (every fourth batch) in its own job group to exclude its reads."""
    original_merge = Journal._merge_before
    sc = spark.sparkContext
    job_group_key = "spark.jobGroup.id"

    def merge_in_separate_job_group(journal, commit_number):
        original_group = sc.getLocalProperty(job_group_key)
        sc.setLocalProperty(job_group_key, "merges")
        original_merge(journal, commit_number)
        sc.setLocalProperty(job_group_key, original_group)

    monkeypatch.setattr(Journal, "_merge_before", merge_in_separate_job_group)


def make_stream_rows(day: int) -> dict:
    """Build ten synthetic rows per stream, with agent replies first."""
    ids = range(day * 10, day * 10 + 10)
    event_time = at(day)
    header = {"emitted_at": event_time.isoformat()}
    return {
        AGENT_REPLIES: [(n, event_time, n, '{"decision": "AUTO_HEAL"}') for n in ids],
        FEED: [
            delivery(n, event_time, "shop", {"x": 1}, sequence=n, **header) for n in ids
        ],
        DRIFT_MESSAGES: [drift_message(n, event_time, f"f{n}") for n in ids],
        APPROVAL_REQUESTS: [
            (n, event_time, f"e{n:03}", True, APPROVER, "") for n in ids
        ],
    }


def test_in_order_batch_reads_do_not_grow_with_history(spark, folder, merges_apart):
    inputs = {
        DriftDetector: [FEED, REGISTRY],
        WindowedSchema: [FEED],
        FeedArchiver: [FEED],
        DriftResolver: [DRIFT_MESSAGES, AGENT_REPLIES, REGISTRY],
        RuleResolver: [DRIFT_MESSAGES, DRIFT_LOG],
        ApprovalApplier: [APPROVAL_REQUESTS, DRIFT_LOG],
        ReplyTimeouts: [DRIFT_MESSAGES, AGENT_REPLIES],
    }
    pending_fields = (
        "shop",
        "new_column",
        at(1),
        "x",
        None,
        "INT",
        "LOW",
        "PENDING_APPROVAL",
    )
    publish_rows(
        folder,
        DRIFT_LOG,
        *((f"e{n:03}", *pending_fields, *[None] * 4) for n in range(250)),
    )
    subscribers = [
        subscriber_cls(
            spark,
            *get_table_locations(folder, *tables),
            f"{folder}/{subscriber_cls.__name__}",
        )
        for subscriber_cls, tables in inputs.items()
    ]
    rows_read, seen_job_ids = [], set()
    with settings(spark, SMALL_ROW_GROUPS), running(*subscribers) as catch_up:
        for day in range(2, 23):
            for table, rows in make_stream_rows(day).items():
                publish_rows(folder, table, *rows)
                if table in (AGENT_REPLIES, APPROVAL_REQUESTS):
                    catch_up()
            rows_read.append(
                {
                    type(s).__name__: count_new_input_rows(spark, s, seen_job_ids)
                    for s in subscribers
                }
            )
    assert all(
        0 < rows_read[20][name] <= rows_read[2][name] for name in rows_read[2]
    ), (rows_read[2], rows_read[20])
