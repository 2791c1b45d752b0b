"""Archive the feed for replay, deduplicating redeliveries and producer retries."""

from pyspark.sql import DataFrame, SparkSession

from feedwarden.functions.times import utc_day
from feedwarden.operators.envelopes import get_valid_messages, with_header
from feedwarden.operators.frames import (
    project,
    union_by_name,
    aggregate_by,
    with_columns,
)
from feedwarden.scratch import materialize
from feedwarden.sources.tables import FEED
from feedwarden.streaming.subscriber import Source, Subscriber

_ARCHIVE_SCHEMA = (
    "message_id BIGINT, vendor_id STRING, sequence BIGINT, published_at TIMESTAMP,"
    " emitted_at TIMESTAMP, data BINARY, replaces BOOLEAN, batch_date DATE"
)

# Deduplicate on vendor and sequence, falling back to the message ID when the sequence is null.
_DEDUP_KEY = [
    "vendor_id",
    "sequence",
    "IF(sequence IS NULL, message_id, NULL) AS only_id",
]


class FeedArchiver(Subscriber):
    """Write the earliest raw message per deduplication key to ``archive``, partitioned by date.

    The state store tracks each key's earliest message and its micro-batch, but not its payload.
    Duplicates are therefore detected however late they arrive, without reading the archive. If an
    earlier duplicate arrives out of order, it is appended with ``replaces`` set and supersedes the
    archived one; existing data is never rewritten.
    """

    def __init__(self, spark: SparkSession, feed: Source, output: str):
        super().__init__(spark, output, feed)
        self.feed = feed
        self.archive = self._journal(
            "archive",
            _ARCHIVE_SCHEMA,
            ["message_id"],
            partition_by="batch_date",
            merged=False,
        )

    def result(self) -> DataFrame:
        return self.messages().drop("data", "batch_date")

    def messages(self) -> DataFrame:
        """Return the deduplicated messages with their raw payloads."""
        archived = self.archive.history()
        join_keys = ["vendor_id", "sequence"]
        replacements = aggregate_by(
            archived.filter("replaces"), join_keys, replaced_in="max(commit)"
        )
        joined = archived.join(replacements, join_keys, "left")
        deduplicated = joined.filter("replaced_in IS NULL OR commit = replaced_in")
        return deduplicated.select(archived.drop("replaces", "commit").columns)

    def _subscribe(self) -> None:
        # In a stream, current_timestamp() is the micro-batch timestamp and is stable across retries.
        feed = with_columns(
            self._stream(FEED, self.feed), pulled_at="current_timestamp()"
        )
        dedup_state = aggregate_by(
            with_header(get_valid_messages(feed)),
            _DEDUP_KEY,
            earliest="min(struct(published_at, message_id, pulled_at, emitted_at))",
            known_since="min(pulled_at)",
        )
        is_late = "earliest.pulled_at > known_since"
        earliest = project(
            dedup_state, "vendor_id", "sequence", "earliest.*", replaces=is_late
        )
        payloads = feed.select("message_id", "pulled_at", "data")
        self._consume("archive", union_by_name([earliest, payloads]), self._archive_new)

    def _archive_new(self, batch_df: DataFrame, batch_id: int) -> None:
        combined = materialize(batch_df, self.spark)
        join_keys = ["message_id", "pulled_at"]
        payloads = (
            combined.filter("data IS NOT NULL")
            .select(*join_keys, "data")
            .dropDuplicates(join_keys)
        )
        new_messages = (
            combined.filter("data IS NULL").drop("data").join(payloads, join_keys)
        )
        self.archive.commit(
            with_columns(new_messages, batch_date=utc_day("published_at")), batch_id
        )
