"""Subscribers that monitor the drift topic for bursts of drift and for model reply timeouts."""

from pyspark.sql import DataFrame, SparkSession

from feedwarden.functions.times import micros_between, seconds_between, utc_hour
from feedwarden.operators.drift_topic import parse_readable_deliveries
from feedwarden.operators.frames import (
    get_first_per_key,
    project,
    union_by_name,
    aggregate_by,
    with_columns,
)
from feedwarden.operators.skew import skew_aware_join
from feedwarden.sources.tables import AGENT_REPLIES, DRIFT_MESSAGES
from feedwarden.streaming.subscriber import Source, Subscriber

ALERT_GAP_SECONDS = 3600

_DRIFT_KEY_COLUMNS = ["vendor_id", "drift_type", "field_name"]


class DriftAlertSubscriber(Subscriber):
    """Sessionize messages into alerts by drift key; a gap of over an hour starts a new alert.

    A key's messages within one clock hour always belong to the same alert, so the state store keeps
    hourly ``bursts``, which are merged into alerts. Message IDs are tracked in 64-bit bitmaps: a
    redelivery sets the same bit again, and duplicates are combined before the shuffle.
    """

    def __init__(self, spark: SparkSession, messages: Source, output: str):
        super().__init__(spark, output, messages)
        self.messages = messages
        self.bursts = self._journal(
            "bursts",
            "vendor_id STRING, drift_type STRING, field_name STRING, hour TIMESTAMP,"
            " id_word BIGINT, first_at TIMESTAMP, last_at TIMESTAMP, message_count INT,"
            " any_high BOOLEAN",
            [*_DRIFT_KEY_COLUMNS, "hour", "id_word"],
        )

    def result(self) -> DataFrame:
        agg_exprs = {
            "first_at": "min(first_at)",
            "last_at": "max(last_at)",
            "message_count": "sum(message_count)",
            "any_high": "bool_or(any_high)",
        }
        hourly_df = aggregate_by(
            self.bursts.current(), [*_DRIFT_KEY_COLUMNS, "hour"], **agg_exprs
        )
        window = f"OVER (PARTITION BY {', '.join(_DRIFT_KEY_COLUMNS)} ORDER BY hour)"
        gaps_df = with_columns(
            hourly_df, pause=seconds_between(f"lag(last_at) {window}", "first_at")
        )
        sessions_df = with_columns(
            gaps_df, alert=f"count_if(pause > {ALERT_GAP_SECONDS}) {window}"
        )
        return aggregate_by(
            sessions_df, [*_DRIFT_KEY_COLUMNS, "alert"], **agg_exprs
        ).drop("alert")

    def _subscribe(self) -> None:
        bursts = aggregate_by(
            parse_readable_deliveries(self._stream(DRIFT_MESSAGES, self.messages)),
            [
                *_DRIFT_KEY_COLUMNS,
                f"{utc_hour('published_at')} AS hour",
                "message_id >> 6 AS id_word",
            ],
            first_at="min(published_at)",
            last_at="max(published_at)",
            message_count="bit_count(bit_or(1L << CAST(message_id & 63 AS INT)))",
            any_high="bool_or(severity <=> 'HIGH')",
        )
        self._consume("bursts", bursts, self.bursts.commit)


class ReplyTimeouts(Subscriber):
    """Match drift messages to model replies as both arrive, and write the results to ``latencies``.

    A message counts as timed out until a reply timestamped within the timeout arrives, however late
    it is delivered. A stream-stream join could only report timeouts by setting a watermark and
    dropping late rows. Instead, IDs and timestamps from both streams are stored in ``arrivals``,
    and each micro-batch rematches the affected messages, scanning only the surrounding time range.
    """

    def __init__(
        self,
        spark: SparkSession,
        messages: Source,
        replies: Source,
        output: str,
        timeout_seconds: int = 60,
    ):
        super().__init__(spark, output, messages, replies)
        self.messages = messages
        self.replies = replies
        self.timeout_seconds = timeout_seconds
        self.arrivals = self._journal(
            "arrivals",
            "message_id BIGINT, reply_id BIGINT, vendor_id STRING, at TIMESTAMP",
            ["message_id", "reply_id"],
            ordered_by="at",
        )
        self.latencies = self._journal(
            "latencies",
            "message_id BIGINT, vendor_id STRING, published_at TIMESTAMP, timed_out BOOLEAN,"
            " reply_id BIGINT, latency_ms BIGINT",
            ["message_id"],
        )

    def result(self) -> DataFrame:
        return self.latencies.current()

    def _subscribe(self) -> None:
        messages = parse_readable_deliveries(
            self._stream(DRIFT_MESSAGES, self.messages)
        )
        replies = self._stream(AGENT_REPLIES, self.replies)
        streams = [
            project(messages, "message_id", "vendor_id", at="published_at"),
            project(replies, "message_id", "reply_id", at="replied_at"),
        ]
        self._consume("latencies", union_by_name(streams), self._match)

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        self.arrivals.commit_distinct(batch_df, batch_id)
        affected_df = self._related_to_pull(batch_id)
        messages = project(
            affected_df.filter("reply_id IS NULL"),
            "message_id",
            "vendor_id",
            published_at="at",
        ).distinct()
        replies = affected_df.filter("reply_id IS NOT NULL").select(
            "message_id", "reply_id", "at"
        )
        delays = project(
            skew_aware_join(replies, messages, ["message_id"], spread_by="reply_id"),
            "message_id",
            "reply_id",
            delay=micros_between("published_at", "at"),
        )
        on_time_replies = delays.filter(f"delay BETWEEN 0 AND {self._timeout_micros}")
        earliest_replies = get_first_per_key(
            on_time_replies, ["message_id"], ["delay", "reply_id"]
        )
        latencies = with_columns(
            messages.join(earliest_replies, "message_id", "left"),
            timed_out="reply_id IS NULL",
            latency_ms="delay DIV 1000",
        )
        self.latencies.commit(latencies, batch_id)

    def _related_to_pull(self, batch_id: int) -> DataFrame:
        """Return messages the batch may affect, plus all replies within their timeout windows."""
        batch_df = self.arrivals.rows_of(batch_id)
        timeout = self._timeout_micros
        min_ts, max_ts = batch_df.selectExpr(
            "min(unix_micros(at))", "max(unix_micros(at))"
        ).first()
        if min_ts is None:
            return batch_df
        candidates = self.arrivals.history().filter(
            f"at BETWEEN timestamp_micros({min_ts - timeout}) AND timestamp_micros({max_ts + timeout})"
            f" AND (reply_id IS NOT NULL OR at <= timestamp_micros({max_ts}))"
        )
        affected_ids = batch_df.select("message_id").distinct()
        return skew_aware_join(
            candidates, affected_ids, ["message_id"], "left_semi", spread_by="reply_id"
        )

    @property
    def _timeout_micros(self) -> int:
        return self.timeout_seconds * 1_000_000
