"""Subscribers that maintain running aggregates of the feed.

Every aggregate has a fixed size and is partially aggregated before the shuffle. A micro-batch
writes only the rows it changed, so its cost does not grow with the history.
"""

from pyspark.sql import DataFrame, SparkSession

from feedwarden.functions.text import first_matching_label
from feedwarden.functions.times import seconds_between, utc_hour
from feedwarden.functions.value_types import TypeBit, merged_type
from feedwarden.operators.envelopes import decode, get_valid_messages, with_header
from feedwarden.operators.frames import (
    with_columns_no_pushdown,
    project,
    union_by_name,
    aggregate_by,
    with_columns,
)
from feedwarden.operators.inference import explode_field_values
from feedwarden.operators.pruning import prune_by_range
from feedwarden.operators.registry import get_active_contracts, explode_contract_fields
from feedwarden.scratch import materialize
from feedwarden.session import run_concurrently
from feedwarden.sources.tables import FEED, REGISTRY
from feedwarden.streaming.subscriber import Source, Subscriber

_SECONDS_PER_HOUR = 3600


class SchemaCatalog(Subscriber):
    """Maintain a ``catalog`` of every field each vendor has sent, along with its declared type."""

    def __init__(self, spark: SparkSession, feed: Source, registry: str, output: str):
        super().__init__(spark, output, feed, registry)
        self.feed, self.registry = feed, registry
        self.catalog = self._journal(
            "catalog",
            "vendor_id STRING, field_name STRING, field_type STRING, has_nulls BOOLEAN,"
            " first_seen TIMESTAMP, last_seen TIMESTAMP, contract_type STRING",
            ["vendor_id", "field_name"],
        )

    def result(self) -> DataFrame:
        return self.catalog.current()

    def _subscribe(self) -> None:
        messages = get_valid_messages(self._stream(FEED, self.feed))
        fields = aggregate_by(
            explode_field_values(messages, "vendor_id", "published_at").filter(
                "field_name IS NOT NULL"
            ),
            self.catalog.key,
            field_type=merged_type("bit_or(type_bit)"),
            has_nulls=f"(bit_or(type_bit) & {TypeBit.NULL}) != 0",
            first_seen="min(published_at)",
            last_seen="max(published_at)",
        )
        self._consume("catalog", fields, self._upsert)

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        contract_fields = explode_contract_fields(
            get_active_contracts(REGISTRY.read(self.spark, self.registry))
        )
        contract_types = project(
            contract_fields, *self.catalog.key, contract_type="field_type"
        )
        self.catalog.commit(
            batch_df.join(contract_types, self.catalog.key, "left"), batch_id
        )


class WindowedSchema(Subscriber):
    """Infer each vendor's schema per hourly event-time window and store it in ``windows``.

    A message is routed to ``left_out`` if it is a dead letter, has no event time, was published too
    long after its window ended, or has an event time too far in the future. This depends only on
    the message's event and publish times, so unlike a watermark it is independent of arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed: Source,
        output: str,
        tolerance_seconds: int = _SECONDS_PER_HOUR,
    ):
        super().__init__(spark, output, feed)
        self.feed = feed
        self.tolerance_seconds = tolerance_seconds
        self.windows = self._journal(
            "windows",
            "window_start TIMESTAMP, vendor_id STRING, field_name STRING, field_type STRING,"
            " last_emitted_at TIMESTAMP, type_mask INT",
            ["window_start", "vendor_id", "field_name"],
            ordered_by="window_start",
        )
        self.left_out = self._journal(
            "left_out",
            "message_id BIGINT, published_at TIMESTAMP, left_out_as STRING, data BINARY",
            ["message_id"],
        )

    def result(self) -> DataFrame:
        return self.windows.current().drop("type_mask")

    def _subscribe(self) -> None:
        self._consume("windows", self._stream(FEED, self.feed), self._infer)

    def _infer(self, batch_df: DataFrame, batch_id: int) -> None:
        aggregated = materialize(self._observe(batch_df), self.spark)
        key = self.windows.key
        fields = aggregated.filter("aside IS NULL AND field_name IS NOT NULL")
        if batch_id:
            history = prune_by_range(
                self.windows.history(before=batch_id), fields, "window_start"
            )
            fields = aggregate_by(
                union_by_name([fields, history.join(fields, key, "left_semi")]),
                key,
                type_mask="bit_or(type_mask)",
                last_emitted_at="max(last_emitted_at)",
            )
        typed_fields = with_columns(fields, field_type=merged_type("type_mask"))
        run_concurrently(
            self.spark,
            lambda: self.windows.commit(typed_fields, batch_id),
            lambda: self.left_out.commit(
                aggregated.filter("aside IS NOT NULL").select("aside.*"), batch_id
            ),
        )

    def _observe(self, batch_df: DataFrame) -> DataFrame:
        """Parse once and return a row per window and field, plus one per excluded message (``aside``)."""
        decoded = with_header(decode(batch_df))
        windowed = with_columns(
            with_columns_no_pushdown(decoded, sent_at="emitted_at"),
            window_start=utc_hour("sent_at"),
        )
        lateness_seconds = (
            f"{seconds_between('window_start', 'published_at')} - {_SECONDS_PER_HOUR}"
        )
        exclusion_reason = first_matching_label(
            {
                "dead_letter": "reason IS NOT NULL",
                "no_time": "sent_at IS NULL",
                "late": f"{lateness_seconds} > {self.tolerance_seconds}",
                "early": f"{seconds_between('published_at', 'sent_at')} > {self.tolerance_seconds}",
            }
        )
        classified = with_columns(
            with_columns(windowed, left_out_as=exclusion_reason),
            aside="nvl2(left_out_as, struct(message_id, published_at, left_out_as, data), NULL)",
            payload="nvl2(left_out_as, NULL, payload)",
        )
        return aggregate_by(
            explode_field_values(
                classified, "window_start", "vendor_id", "sent_at", "aside"
            ),
            [*self.windows.key, "aside"],
            type_mask="bit_or(type_bit)",
            last_emitted_at="max(sent_at)",
        )


class DeadLetterRates(Subscriber):
    """Maintain each sender's hourly dead-letter rate in ``rates``, omitting zero rates.

    The sender comes from ``attr_vendor_id``, because a dead letter's payload often has no vendor.
    """

    def __init__(self, spark: SparkSession, feed: Source, output: str):
        super().__init__(spark, output, feed)
        self.feed = feed
        self.rates = self._journal(
            "rates",
            "window_start TIMESTAMP, attr_vendor_id STRING, deliveries BIGINT, dead_count BIGINT,"
            " dead_rate DOUBLE",
            ["window_start", "attr_vendor_id"],
        )

    def result(self) -> DataFrame:
        return self.rates.current()

    def _subscribe(self) -> None:
        hourly_counts = aggregate_by(
            decode(self._stream(FEED, self.feed)),
            ["window(published_at, '1 hour') AS hour", "attr_vendor_id"],
            deliveries="count(*)",
            dead_count="count(reason)",
        )
        rates = with_columns(
            hourly_counts,
            window_start="hour.start",
            dead_rate="dead_count / deliveries",
        )
        self._consume("rates", rates.filter("dead_count > 0"), self.rates.commit)
