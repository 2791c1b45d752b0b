"""Tests that subscribers match batch results across arrival orders, micro-batches and restarts."""

import inspect
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedwarden.cli import SUBSCRIBERS
from feedwarden.jobs.resolve import resolve_drift
from feedwarden.operators.drift_log import APPROVAL_COLUMNS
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
from feedwarden.streaming.archiver import FeedArchiver
from feedwarden.streaming.detector import DriftDetector
from feedwarden.streaming.feed_watchers import (
    DeadLetterRates,
    SchemaCatalog,
    WindowedSchema,
)
from feedwarden.streaming.live_log import ApprovalApplier, SharedDriftLog
from feedwarden.streaming.resolvers import DriftResolver, RuleResolver
from feedwarden.streaming.subscriber import Pacing, Subscriber
from feedwarden.streaming.topic_watchers import DriftAlertSubscriber, ReplyTimeouts
from tests.brute_force.feed import left_out_as
from tests.brute_force.terms import distinct
from tests.expectations import (
    NONDETERMINISTIC_COLUMNS,
    compute_expected_rows,
    load_tables,
)
from tests.support import (
    assert_same_rows,
    at,
    make_contract_row,
    delivery,
    make_dataframe,
    to_tuples,
    write_rows,
)

ONE_FILE_PER_TRIGGER = Pacing(files_per_pull=1, until_caught_up=True)


def write_input_parts(table, input_dir: Path, parts) -> None:
    """Split an Arrow table into three parts and write each requested part as a Parquet file."""
    input_dir.mkdir(exist_ok=True)
    part_size = len(table) // 3 + 1
    for part in parts:
        file = input_dir / f"{part}.parquet"
        pq.write_table(table.slice(part * part_size, part_size), file)
        # Spark orders files by modification time; order within one millisecond is undefined.
        mtime = at(1, second=part).timestamp()
        os.utime(file, (mtime, mtime))


def crash_before_second_commit(subscriber: Subscriber) -> None:
    """Run the subscriber and fail its second micro-batch after the write but before the commit."""
    consume = subscriber._consume

    def consume_and_crash(name, stream, handle):
        def handle_and_crash(batch, batch_id):
            handle(batch, batch_id)
            if batch_id == 1:
                raise InterruptedError

        consume(name, stream, handle_and_crash)

    subscriber._consume = consume_and_crash
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        subscriber.run(ONE_FILE_PER_TRIGGER)


@pytest.fixture
def survive(spark, awkward_folder, tmp_path):
    """Stream unordered tables in three micro-batches with a crash, and check the final result."""

    def run_with_recovery(query, subscriber_cls, streamed, static=(), sort_keys=None):
        inputs = {
            tmp_path / t.name: pq.read_table(t.inside(awkward_folder)) for t in streamed
        }
        inputs = {
            path: table.sort_by(sort_keys) if sort_keys else table
            for path, table in inputs.items()
        }
        args = [
            *map(str, inputs),
            *get_table_locations(awkward_folder, *static),
            f"{tmp_path}/output",
        ]
        for path, table in inputs.items():
            write_input_parts(table, path, [0, 1])
        crash_before_second_commit(subscriber_cls(spark, *args))
        for path, table in inputs.items():
            write_input_parts(table, path, [2])
        subscriber = subscriber_cls(spark, *args)
        result = subscriber.run(ONE_FILE_PER_TRIGGER).drop(
            *NONDETERMINISTIC_COLUMNS.get(query, [])
        )
        assert_same_rows(result, compute_expected_rows(query, awkward_folder))
        return subscriber

    return run_with_recovery


@pytest.fixture
def messages(awkward_folder):
    return distinct(load_tables(awkward_folder).deliveries)


def test_detector(spark, survive, messages):
    detector = survive("stream_detect_drift", DriftDetector, [FEED], [REGISTRY])
    assert_same_rows(
        detector.dead_letters.current().select("message_id", "reason", "data"),
        [(m.message_id, m.reason, m.data) for m in messages if m.reason],
    )
    topic = spark.read.parquet(f"{detector.output}/drift_topic")
    assert_same_rows(
        topic.select("batch_date", "attributes.vendor_id", "event_seq"),
        detector.result().select("batch_date", "vendor_id", "event_seq"),
    )


def test_running_detector_publishes_closed_days_and_retracts_invalidated_events(
    spark, tmp_path
):
    registry = write_rows(
        REGISTRY,
        [make_contract_row("shop", id="INT", city="STRING")],
        tmp_path / "registry",
    )
    (tmp_path / "feed").mkdir()
    detector = DriftDetector(spark, f"{tmp_path}/feed", registry, f"{tmp_path}/output")

    def send(message_id, day, payload):
        staged = write_rows(
            FEED, [delivery(message_id, at(day), "shop", payload)], tmp_path / "staged"
        )
        Path(staged).rename(tmp_path / f"feed/{message_id}.parquet")
        for query in detector.queries:
            query.processAllAvailable()

    def read_published():
        return DRIFT_MESSAGES.read(spark, f"{tmp_path}/output/drift_topic").select(
            "published_at"
        )

    detector.start(Pacing(interval_seconds=0))
    try:
        send(1, 3, {"id": 1})
        assert to_tuples(detector.result().select("drift_type")) == [
            ("dropped_column",)
        ]
        assert not (tmp_path / "output/drift_topic").exists()
        send(2, 4, {"id": 2, "city": "Pune"})
        assert to_tuples(read_published()) == [(at(3),)]
        send(3, 3, {"id": 3, "city": "Pune"})
        assert detector.result().isEmpty() and read_published().isEmpty()
    finally:
        detector.stop()


def test_subscriber_accepts_any_stream_with_feed_schema(spark, tmp_path):
    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 4).load()
    )
    feed = rate_stream.selectExpr(
        "value AS message_id",
        "timestamp AS published_at",
        "'shop' AS attr_vendor_id",
        "'v1' AS attr_schema_version",
        """CAST(IF(value = 0, '', '{"vendor_id": "shop"}') AS BINARY) AS data""",
    )
    rates = DeadLetterRates(spark, feed, str(tmp_path)).run(
        Pacing(until_caught_up=True)
    )
    assert to_tuples(rates.select("deliveries", "dead_count")) == [(4, 1)]


@pytest.fixture(params=[4, 2], ids=["separate", "merged"])
def last_commit(request, monkeypatch):
    """Control whether the third micro-batch keeps the first two commits separate or merges them."""
    monkeypatch.setattr("feedwarden.sources.journal.RUNS_PER_MERGE", request.param)


def test_catalog(survive, last_commit):
    survive("stream_schema_catalog", SchemaCatalog, [FEED], [REGISTRY])


def test_windowed_schema(survive, messages):
    subscriber = survive("stream_windowed_schema", WindowedSchema, [FEED])
    assert_same_rows(
        subscriber.left_out.current().select("message_id", "left_out_as"),
        [(m.message_id, left_out_as(m)) for m in messages if left_out_as(m)],
    )


def test_dead_letter_rates(survive):
    survive("stream_dead_letter_rates", DeadLetterRates, [FEED])


def test_archiver(survive, messages):
    archiver = survive("stream_dedup_messages", FeedArchiver, [FEED])
    archived = to_tuples(archiver.messages().select("message_id", "batch_date", "data"))
    assert set(archived) <= {(m.message_id, m.day, m.data) for m in messages}


def test_resolver_matches_batch_job_for_in_order_messages(
    spark, survive, awkward_folder
):
    sort_keys = [("published_at", "ascending"), ("message_id", "ascending")]
    static = [AGENT_REPLIES, REGISTRY]
    resolver = survive(
        "stream_resolve_drift", DriftResolver, [DRIFT_MESSAGES], static, sort_keys
    )
    output = resolver.output
    resolve_drift(
        spark,
        *get_table_locations(awkward_folder, DRIFT_MESSAGES, *static),
        f"{output}-batch",
    )
    streamed, batch = (
        (
            DRIFT_LOG.read(spark, f"{folder}/drift_log"),
            REGISTRY.read(spark, f"{folder}/registry"),
        )
        for folder in (output, f"{output}-batch")
    )
    assert_same_rows(streamed[0], batch[0])
    assert_same_rows(streamed[1], batch[1])


def test_resolver_logs_and_heals_late_redeliveries_once(spark, survive):
    resolver = survive(
        "stream_resolve_drift",
        DriftResolver,
        [DRIFT_MESSAGES],
        [AGENT_REPLIES, REGISTRY],
    )
    log = DRIFT_LOG.read(spark, f"{resolver.output}/drift_log")
    assert_same_rows(log.drop(*APPROVAL_COLUMNS), resolver.result().drop("message_id"))
    assert set(to_tuples(log.select(*APPROVAL_COLUMNS))) == {(None, None, None)}
    ledger = spark.read.parquet(f"{resolver.output}/registry/ledger")
    healed = log.filter("resolution_status = 'AUTO_HEALED'")
    assert_same_rows(ledger.select("request_key"), healed.select("event_id"))


def test_rule_resolver(survive, awkward_folder, last_commit):
    resolver = survive(
        "stream_decide_by_rules", RuleResolver, [DRIFT_MESSAGES], [DRIFT_LOG]
    )
    drift_messages = distinct(load_tables(awkward_folder).rows("drift_messages"))
    assert resolver.result().count() + resolver.unreadable.current().count() == len(
        drift_messages
    )


def test_approval_applier(survive, awkward_folder):
    applier = survive(
        "stream_apply_approvals", ApprovalApplier, [APPROVAL_REQUESTS], [DRIFT_LOG]
    )
    log = applier.log_copy.current().drop("request_id")
    assert_same_rows(log, compute_expected_rows("apply_approvals", awkward_folder))
    outcomes = to_tuples(
        compute_expected_rows("approval_request_outcomes", awkward_folder)
    )
    assert_same_rows(
        applier.refused.current().select("request_id", "status_code"),
        [
            (request_id, status)
            for request_id, _, status, _ in outcomes
            if status in (404, 422)
        ],
    )


def test_shared_log(spark, survive, awkward_folder):
    streamed = [DRIFT_MESSAGES, APPROVAL_REQUESTS]
    static = [AGENT_REPLIES, DRIFT_LOG]
    shared_log = survive("stream_shared_drift_log", SharedDriftLog, streamed, static)
    log = DRIFT_LOG.read(spark, f"{shared_log.output}/drift_log")
    assert_same_rows(log, shared_log.result().drop("source", "source_id"))
    assert log.select("event_id").dropna().distinct().count() == log.count()
    outcomes = to_tuples(
        compute_expected_rows("approval_request_outcomes", awkward_folder)
    )
    for status, requests in (
        (404, shared_log.waiting_requests()),
        (422, shared_log.invalid.current()),
    ):
        assert_same_rows(
            requests.select("request_id"), [o[:1] for o in outcomes if o[2] == status]
        )


def test_alerts(survive):
    survive("stream_drift_alerts", DriftAlertSubscriber, [DRIFT_MESSAGES])


def test_reply_timeouts(survive):
    survive("stream_reply_timeouts", ReplyTimeouts, [DRIFT_MESSAGES, AGENT_REPLIES])


@pytest.mark.parametrize(
    "pulls", [[(0, 1), (2,)], [(0,), (1,), (2,)], [(1,), (2,), (0,)]]
)
def test_out_of_window_reply_does_not_override_on_time_reply(spark, tmp_path, pulls):
    arrivals = [
        (DRIFT_MESSAGES, (7, at(3, 1), None, b"{}")),
        (AGENT_REPLIES, (1, at(3, 1, 0, 50), 7, "")),
        (AGENT_REPLIES, (2, at(3, 0, 59, 30), 7, "")),
    ]
    input_dirs = [tmp_path / table.name for table in (DRIFT_MESSAGES, AGENT_REPLIES)]
    for input_dir in input_dirs:
        input_dir.mkdir()
    for pull in pulls:
        for index in pull:
            table, row = arrivals[index]
            write_rows(table, [row], tmp_path / table.name / f"{index}.parquet")
        result = ReplyTimeouts(spark, *map(str, input_dirs), f"{tmp_path}/output").run(
            ONE_FILE_PER_TRIGGER
        )
    assert to_tuples(result.select("timed_out", "reply_id", "latency_ms")) == [
        (False, 1, 50_000)
    ]


@pytest.mark.parametrize("kind", SUBSCRIBERS.values())
def test_subscriber_without_input_returns_empty_result(spark, tmp_path, kind):
    (tmp_path / "nothing").mkdir()
    param_names = list(inspect.signature(kind).parameters)
    inputs = dict.fromkeys(
        param_names[1 : param_names.index("output")], f"{tmp_path}/nothing"
    )
    assert (
        kind(spark, **inputs, output=f"{tmp_path}/output")
        .run(ONE_FILE_PER_TRIGGER)
        .isEmpty()
    )


def test_journal_returns_latest_complete_commit_per_key(spark, tmp_path):
    schema = "key STRING, value INT"
    journal = Journal(spark, f"{tmp_path}/table", schema, ["key"])
    assert journal.current().isEmpty()
    journal.commit(
        make_dataframe(spark, schema, [("a", 1), ("a", 2), (None, 3), ("b", 4)]), 0
    )
    journal.commit(make_dataframe(spark, schema, [("a", 0)]), 1)
    journal.commit(make_dataframe(spark, schema, [("a", 5), (None, 6)]), 1)
    incomplete_commit = tmp_path / "table/commit=2"
    incomplete_commit.mkdir()
    pq.write_table(
        make_dataframe(spark, schema, [("b", 7)]).toArrow(),
        incomplete_commit / "part.parquet",
    )
    assert_same_rows(journal.current(), [("a", 5), (None, 6), ("b", 4)])


def test_journal_reads_from_compacted_runs(spark, tmp_path):
    schema = "key INT, value INT"
    journal = Journal(spark, str(tmp_path), schema, ["key"], ordered_by="value")
    for commit_id in range(22):
        journal.commit(
            make_dataframe(spark, schema, [(commit_id % 3, commit_id)]), commit_id
        )
    assert journal.size() == 22
    assert_same_rows(journal.current(), [(0, 21), (1, 19), (2, 20)])
    assert_same_rows(journal.current(before=6), [(0, 3), (1, 4), (2, 5)])
    assert len({Path(file).parent for file in journal.history().inputFiles()}) == 4


def test_claimed_commit_is_never_overwritten(spark, tmp_path, monkeypatch):
    journal = Journal(spark, str(tmp_path), "id BIGINT", ["id"])
    assert journal.claim(spark.range(1), 0) and not journal.claim(spark.range(2), 0)
    with monkeypatch.context() as race_patch:
        race_patch.setattr(Journal, "_is_stored", lambda *_: False)
        assert not journal.claim(spark.range(3), 0)
    assert to_tuples(journal.current()) == [(0,)]
