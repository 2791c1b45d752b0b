"""Subscribers that resolve schema drift using either model replies or deterministic rules."""

from pyspark.sql import DataFrame, SparkSession

from feedwarden.jobs.resolve import resolve_and_log_messages
from feedwarden.jobs.shared_registry import SharedRegistry
from feedwarden.operators import resolution
from feedwarden.operators.closed_loop import get_recent_events
from feedwarden.operators.drift_log import APPROVAL_COLUMNS
from feedwarden.operators.drift_topic import (
    UNREADABLE_SCHEMA,
    get_readable_messages,
    unreadable_messages,
)
from feedwarden.operators.frames import union_by_name, aggregate_by, with_columns
from feedwarden.operators.pruning import prune_by_range
from feedwarden.operators.skew import skew_aware_join
from feedwarden.scratch import materialize
from feedwarden.session import run_concurrently
from feedwarden.sources.sinks import get_drift_log_table
from feedwarden.sources.tables import AGENT_REPLIES, DRIFT_LOG, DRIFT_MESSAGES
from feedwarden.streaming.subscriber import Source, Subscriber
from feedwarden.vocabulary import HISTORY_LENGTH

_TIMELINE_ORDER = ("published_at", "message_id", "event_id")

# Lookback windows to try for a late message before falling back to a full history scan.
_LOOK_BACK_DAYS = (1, 32)


def replies_to(messages: DataFrame, location: str) -> DataFrame:
    """Return the stored replies to ``messages``, pruning files by message ID range."""
    replies = AGENT_REPLIES.read(messages.sparkSession, location)
    message_ids = messages.select("message_id").distinct()
    pruned_replies = prune_by_range(replies, messages, "message_id")
    return skew_aware_join(
        pruned_replies, message_ids, ["message_id"], "left_semi", spread_by="reply_id"
    )


def get_history_with_lookback(history: DataFrame, late: DataFrame) -> DataFrame:
    """Return each ``late`` vendor's entries from ``since`` onward, plus preceding entries.

    At least five preceding entries are included where available. The lookback window widens only
    for vendors that still have too few, and its bounds are pushed down to the scan, so a late
    message from a high-volume vendor reads about a day of history. The result may have duplicates.
    """

    def join_vendor_entries(vendors: DataFrame, entries: DataFrame) -> DataFrame:
        return skew_aware_join(
            entries, vendors, ["vendor_id"], spread_by="message_id, event_id"
        )

    history_dfs = []
    for days in _LOOK_BACK_DAYS:
        [start_micros] = late.selectExpr(
            f"unix_micros(min(since) - INTERVAL {24 * days} HOURS)"
        ).first()
        recent_history = history.filter(
            f"published_at >= timestamp_micros({start_micros})"
        )
        history_dfs.append(
            materialize(join_vendor_entries(late, recent_history).distinct())
        )
        counts = aggregate_by(
            history_dfs[-1], ["vendor_id"], earlier="count_if(published_at < since)"
        )
        complete_vendors = counts.filter(f"earlier >= {HISTORY_LENGTH}")
        late = materialize(late.join(complete_vendors, "vendor_id", "left_anti"))
        if late.isEmpty():
            return union_by_name(history_dfs).drop("since")
    return union_by_name([*history_dfs, join_vendor_entries(late, history)]).drop(
        "since"
    )


class DriftResolver(Subscriber):
    """Log each drift message once with the model's decision, and auto-heal contracts.

    Each micro-batch appends to ``drift_log`` and then commits the new contract versions. Both
    writes are idempotent, which covers redeliveries and replayed batches. A shared ``registry`` is
    updated in place. Any other registry seeds a shared one in the output directory, which a
    detector can read.
    """

    def __init__(
        self,
        spark: SparkSession,
        messages: Source,
        replies: str,
        registry: str,
        output: str,
    ):
        super().__init__(spark, output, messages, replies, registry)
        self.messages = messages
        self.replies = replies
        self.registry = registry
        self.unreadable = self._journal(
            "unreadable_messages", UNREADABLE_SCHEMA, ["message_id"]
        )

    def result(self) -> DataFrame:
        log = get_drift_log_table(self.output)
        log_df = log.read(self.spark, f"message_id BIGINT, {DRIFT_LOG.schema}")
        return log_df.drop(log.day, *APPROVAL_COLUMNS)

    def _subscribe(self) -> None:
        shared_registry = SharedRegistry.for_writer(
            self.spark, self.registry, self.output
        )

        def resolve_batch(batch_df: DataFrame, number: int) -> None:
            batch_df = materialize(batch_df, self.spark)
            log_df, _ = run_concurrently(
                self.spark,
                lambda: resolve_and_log_messages(
                    batch_df, replies_to(batch_df, self.replies), self.output
                ),
                lambda: self.unreadable.commit(unreadable_messages(batch_df), number),
            )
            shared_registry.submit(
                resolution.get_auto_healed_changes(log_df, seq="message_id")
            )

        self._consume(
            "resolver", self._stream(DRIFT_MESSAGES, self.messages), resolve_batch
        )


class RuleResolver(Subscriber):
    """Maintain rule-based ``decisions``, evaluating history in publication order.

    ``tails`` stores each vendor's last five history entries, which is enough for in-order messages.
    A late message can turn later messages into repeats, or push an earlier occurrence out of their
    history window. Only the affected vendor's history is read, via
    :func:`get_history_with_lookback`, and its decisions are recomputed from that message onward.
    """

    def __init__(self, spark: SparkSession, messages: Source, log: str, output: str):
        super().__init__(spark, output, messages, log)
        self.messages, self.log = messages, log
        self.unreadable = self._journal(
            "unreadable_messages", UNREADABLE_SCHEMA, ["message_id"]
        )
        self.decisions = self._journal(
            "decisions",
            "message_id BIGINT, vendor_id STRING, field_name STRING, is_repeat BOOLEAN,"
            " reason STRING, resolution_status STRING, published_at TIMESTAMP, objection STRING",
            ["message_id"],
            ordered_by="published_at",
        )
        self.tails = self._journal(
            "tails",
            "vendor_id STRING, published_at TIMESTAMP, message_id BIGINT, event_id STRING,"
            " field_name STRING, objection STRING",
            ["vendor_id"],
        )

    def result(self) -> DataFrame:
        return self.decisions.current().drop("published_at", "objection")

    def _subscribe(self) -> None:
        if not self.tails.size():
            initial_history = union_by_name([self.tails.history(), self._logged()])
            self.tails.commit(get_recent_events(initial_history, *_TIMELINE_ORDER), 0)
        self._consume(
            "decisions", self._stream(DRIFT_MESSAGES, self.messages), self._decide
        )

    def _decide(self, batch_df: DataFrame, number: int) -> None:
        timeline = materialize(self._timeline(batch_df, number))

        def write_decisions() -> None:
            decisions = resolution.decide_on_timeline(timeline).filter(
                "published_at >= since"
            )
            status_expr = (
                "IF(decision = 'AUTO_HEAL', 'AUTO_HEALED', 'PENDING_APPROVAL')"
            )
            self.decisions.commit(
                with_columns(decisions, resolution_status=status_expr), number
            )

        run_concurrently(
            self.spark,
            write_decisions,
            lambda: self.tails.commit(
                get_recent_events(timeline, *_TIMELINE_ORDER), number + 1
            ),
            lambda: self.unreadable.commit(unreadable_messages(batch_df), number),
        )

    def _timeline(self, batch_df: DataFrame, number: int) -> DataFrame:
        """Return each vendor's entries ``since`` its earliest new message, plus the prior five."""
        columns = ["message_id", "published_at", "vendor_id", "field_name", "objection"]
        messages = resolution.with_escalation_reason(
            get_readable_messages(batch_df)
        ).select(*columns)
        messages = materialize(messages, self.spark)
        prior_decisions = self.decisions.history(before=number).select(*columns)
        pruned_decisions = prune_by_range(prior_decisions, messages, "published_at")
        new_messages = messages.join(pruned_decisions, "message_id", "left_anti")
        start_times = materialize(
            aggregate_by(new_messages, ["vendor_id"], since="min(published_at)")
        )
        tails = self.tails.current(before=number + 1)
        entry_dfs = [new_messages, tails]
        tail_stats = aggregate_by(
            tails.join(start_times, "vendor_id"),
            start_times.columns,
            entries="count(*)",
            last="max(published_at)",
        )
        # A tail shorter than HISTORY_LENGTH already holds the vendor's entire history.
        late = tail_stats.filter(
            f"last >= since AND entries >= {HISTORY_LENGTH}"
        ).select(start_times.columns)
        if not late.isEmpty():
            entry_dfs.append(
                get_history_with_lookback(
                    union_by_name([prior_decisions, self._logged()]), materialize(late)
                )
            )
        entries = skew_aware_join(
            union_by_name(entry_dfs).distinct(),
            start_times,
            ["vendor_id"],
            spread_by="published_at",
        )
        prior_entries = get_recent_events(
            entries.filter("published_at < since"), *_TIMELINE_ORDER
        )
        return union_by_name(
            [prior_entries.drop("position"), entries.filter("published_at >= since")]
        )

    def _logged(self) -> DataFrame:
        return resolution.to_timeline_entries(DRIFT_LOG.read(self.spark, self.log))
