"""Subscribers that maintain a drift log and apply manual approval decisions to it."""

from pyspark.sql import DataFrame, SparkSession

from feedwarden.functions.times import utc_day
from feedwarden.operators import approvals, resolution
from feedwarden.operators.approvals import IS_VALID_REQUEST
from feedwarden.operators.drift_log import APPROVAL_COLUMNS
from feedwarden.operators.drift_topic import (
    UNREADABLE_SCHEMA,
    get_readable_messages,
    unreadable_messages,
)
from feedwarden.operators.frames import project, union_by_name, with_columns
from feedwarden.operators.pruning import prune_by_keys, prune_by_range
from feedwarden.operators.skew import skew_aware_join
from feedwarden.scratch import materialize
from feedwarden.session import run_concurrently
from feedwarden.sources.journal import Journal
from feedwarden.sources.tables import APPROVAL_REQUESTS, DRIFT_LOG, DRIFT_MESSAGES
from feedwarden.streaming.resolvers import replies_to
from feedwarden.streaming.subscriber import Source, Subscriber

_NULL_ID = "CAST(NULL AS BIGINT)"


class ApprovalApplier(Subscriber):
    """Apply approval decisions to a copy of the drift log as they arrive.

    ``drift_log`` is seeded from the given log, sorted by event ID so that each micro-batch needs
    one lookup and skips most other data. Each micro-batch upserts the events it resolved; the
    earliest request takes precedence even if it arrives late. Invalid requests and requests for
    unknown events are routed to ``refused_requests``.
    """

    def __init__(self, spark: SparkSession, requests: Source, log: str, output: str):
        super().__init__(spark, output, requests, log)
        self.requests, self.log = requests, log
        schema = f"{DRIFT_LOG.schema}, request_id BIGINT"
        self.log_copy = self._journal(
            "drift_log", schema, ["event_id"], ordered_by="event_id"
        )
        self.refused = self._journal(
            "refused_requests",
            f"{APPROVAL_REQUESTS.schema}, status_code INT",
            ["request_id"],
        )

    def result(self) -> DataFrame:
        resolved = self.log_copy.current(only=lambda df: df.filter("commit > 0"))
        columns = [
            "event_id",
            "vendor_id",
            "request_id",
            "resolution_status",
            *APPROVAL_COLUMNS,
        ]
        return resolved.select(*columns)

    def _subscribe(self) -> None:
        events = DRIFT_LOG.read(self.spark, self.log).repartitionByRange("event_id")
        self.log_copy.claim(with_columns(events, request_id=_NULL_ID), 0)
        self._consume(
            "approvals", self._stream(APPROVAL_REQUESTS, self.requests), self._settle
        )

    def _settle(self, batch_df: DataFrame, batch_id: int) -> None:
        requests = materialize(batch_df, self.spark)
        events = materialize(
            _read_requested_events(self.log_copy, requests, batch_id + 1)
        )
        resolved = approvals.apply_decisions_with_late_arrivals(
            approvals.get_earliest_decisions(requests), events
        )
        status_code = f"IF(NOT {IS_VALID_REQUEST}, 422, IF(is_known, NULL, 404))"
        responses = with_columns(
            _with_is_known(requests, events), status_code=status_code
        )
        run_concurrently(
            self.spark,
            lambda: self.log_copy.claim(resolved, batch_id + 1),
            lambda: self.refused.commit(
                responses.filter("status_code IS NOT NULL"), batch_id
            ),
        )


class SharedDriftLog(Subscriber):
    """Maintain one date-partitioned ``drift_log`` from resolver events and approval decisions.

    The log is seeded from ``log``. Both streams run in a single query that adds one commit per
    micro-batch, and any job in the library can read the directory as its drift log. A request for
    an event that is not logged yet is buffered in ``unmatched_requests`` and applied when the event
    arrives. Invalid requests are routed to ``invalid_requests``, and unparseable messages to
    ``unreadable_messages``.
    """

    def __init__(
        self,
        spark: SparkSession,
        messages: Source,
        requests: Source,
        replies: str,
        log: str,
        output: str,
    ):
        super().__init__(spark, output, messages, requests, replies, log)
        self.messages = messages
        self.requests = requests
        self.replies = replies
        self.starting_log = log
        self.log = self._journal(
            "drift_log",
            f"{DRIFT_LOG.schema}, message_id BIGINT, request_id BIGINT, detected_date DATE",
            ["event_id"],
            partition_by="detected_date",
            ordered_by="event_id",
        )
        self.unmatched = self._journal(
            "unmatched_requests",
            f"{APPROVAL_REQUESTS.schema}, is_known BOOLEAN",
            ["request_id"],
        )
        self.invalid = self._journal(
            "invalid_requests", APPROVAL_REQUESTS.schema, ["request_id"]
        )
        self.unreadable = self._journal(
            "unreadable_messages", UNREADABLE_SCHEMA, ["message_id"]
        )

    def result(self) -> DataFrame:
        return self.log.current().selectExpr(
            "IF(message_id IS NULL, 'stored', 'resolver') AS source",
            "coalesce(string(message_id), event_id) AS source_id",
            *DRIFT_LOG.columns,
        )

    def pending_approvals(self) -> DataFrame:
        """Return the events pending approval. This is a view of the log, so it is never stale."""
        return self.result().filter("resolution_status = 'PENDING_APPROVAL'")

    def waiting_requests(self, before: int | None = None) -> DataFrame:
        """Return the valid requests whose event is not in the log."""
        return self.unmatched.current(before).filter("NOT is_known").drop("is_known")

    def _subscribe(self) -> None:
        events = DRIFT_LOG.read(self.spark, self.starting_log)
        self._commit(with_columns(events, message_id=_NULL_ID, request_id=_NULL_ID), 0)
        streams = [
            self._stream(DRIFT_MESSAGES, self.messages),
            self._stream(APPROVAL_REQUESTS, self.requests),
        ]
        self._consume("log", union_by_name(streams), self._update)

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df, self.spark)
        messages = batch_df.filter("message_id IS NOT NULL").select(
            *DRIFT_MESSAGES.columns
        )
        requests = batch_df.filter("request_id IS NOT NULL").select(
            *APPROVAL_REQUESTS.columns
        )
        valid_requests = requests.filter(IS_VALID_REQUEST)
        new_events, logged_events = run_concurrently(
            self.spark,
            lambda: materialize(self._new_events(messages, batch_id)),
            lambda: materialize(
                _read_requested_events(self.log, valid_requests, batch_id + 1)
            ),
        )
        events = union_by_name([logged_events, new_events])
        newly_matched = self.waiting_requests(batch_id).join(
            new_events, "event_id", "left_semi"
        )
        decisions = approvals.get_earliest_decisions(
            union_by_name([valid_requests, newly_matched])
        )
        resolved = materialize(
            approvals.apply_decisions_with_late_arrivals(decisions, events)
        )
        unmatched = _with_is_known(valid_requests, events).filter("NOT is_known")
        upserts = union_by_name(
            [resolved, new_events.join(resolved, "event_id", "left_anti")]
        )
        run_concurrently(
            self.spark,
            lambda: self._commit(upserts, batch_id + 1),
            lambda: self.unmatched.commit(
                union_by_name(
                    [unmatched, with_columns(newly_matched, is_known="true")]
                ),
                batch_id,
            ),
            lambda: self.invalid.commit(
                requests.filter(f"NOT {IS_VALID_REQUEST}"), batch_id
            ),
            lambda: self.unreadable.commit(unreadable_messages(messages), batch_id),
        )

    def _new_events(self, messages: DataFrame, batch_id: int) -> DataFrame:
        events = resolution.resolve_messages(
            get_readable_messages(messages), replies_to(messages, self.replies)
        )
        timestamps = project(messages, detected_at="published_at")
        logged_events = prune_by_range(
            self.log.history(before=batch_id + 1), timestamps, "detected_at"
        )
        return events.join(logged_events, "event_id", "left_anti")

    def _commit(self, events: DataFrame, commit_id: int) -> None:
        self.log.claim(
            with_columns(events, detected_date=utc_day("detected_at")), commit_id
        )


def _read_requested_events(log: Journal, requests: DataFrame, before: int) -> DataFrame:
    """Read the events referenced by ``requests`` as they were before the given commit."""
    return log.current(before, only=lambda df: prune_by_keys(df, requests, "event_id"))


def _with_is_known(requests: DataFrame, events: DataFrame) -> DataFrame:
    known_events = project(events, "event_id", is_known="true")
    joined = skew_aware_join(
        requests, known_events, ["event_id"], "left", spread_by="request_id"
    )
    return joined.fillna(False, "is_known")
