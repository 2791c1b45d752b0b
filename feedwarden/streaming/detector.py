"""Drift detection as a long-running subscriber to the feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedwarden.jobs.detect import get_drift_topic
from feedwarden.operators.detection import Detection, aggregate_deliveries
from feedwarden.operators.drift_topic import to_messages
from feedwarden.operators.frames import project, union_by_name
from feedwarden.operators.inference import BATCH_KEY
from feedwarden.scratch import materialize
from feedwarden.session import run_concurrently
from feedwarden.sources.tables import FEED, REGISTRY
from feedwarden.streaming.subscriber import Pacing, Source, Subscriber

DEAD_LETTER_SCHEMA = "message_id BIGINT, published_at TIMESTAMP, reason STRING, vendor_id STRING, data BINARY"
_FIELD_SCHEMA = "batch_date DATE, vendor_id STRING, field_name STRING, type_mask INT, leading_count BIGINT"
_EVENT_SCHEMA = (
    "batch_date DATE, vendor_id STRING, event_seq INT, drift_type STRING, field_name STRING,"
    " old_type STRING, new_type STRING, severity STRING, is_safe_to_auto_heal BOOLEAN,"
    " detected_at TIMESTAMP"
)


class DriftDetector(Subscriber):
    """Incrementally update and publish the drift events of each daily batch.

    Each micro-batch is parsed once and aggregated to one row per daily batch and field. A row is
    added to ``fields`` only when a daily batch has a new type mask for a field. The affected daily
    batches are compared against the current registry, and their events replace the earlier ones in
    ``events``. Each daily batch also has a marker row, so one with no drift retracts them too.

    A date is published to ``drift_topic`` once a later date begins or the subscriber stops, and is
    republished if late messages change it. With ``publish_early``, each event is instead appended
    when first detected and is never retracted, as a concurrently running resolver requires.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed: Source,
        registry: str,
        output: str,
        publish_early: bool = False,
    ):
        super().__init__(spark, output, feed, registry)
        self.feed = feed
        self.registry = registry
        self.publish_early = publish_early
        self.events = self._journal(
            "events", _EVENT_SCHEMA, BATCH_KEY, ordered_by="detected_at"
        )
        self.fields = self._journal(
            "fields",
            _FIELD_SCHEMA,
            [*BATCH_KEY, "field_name", "type_mask"],
            ordered_by="batch_date",
        )
        self.dead_letters = self._journal(
            "dead_letters", DEAD_LETTER_SCHEMA, ["message_id"]
        )
        self.topic = get_drift_topic(output)
        self._unpublished: set[date] = set()

    def result(self) -> DataFrame:
        return self.events.current().filter("event_seq IS NOT NULL")

    def run(self, trigger_config: Pacing) -> DataFrame:
        events = super().run(trigger_config)
        self._publish(self._unpublished)
        return events

    def _subscribe(self) -> None:
        if self.events.size() and not self.publish_early:
            drift_dates = self.topic.days_of(
                self.events.history().filter("event_seq IS NOT NULL")
            )
            self._unpublished = drift_dates - self.topic.stored_days(self.spark)
        self._consume("detector", self._stream(FEED, self.feed), self._detect)

    def _detect(self, batch_df: DataFrame, batch_id: int) -> None:
        aggregated = materialize(aggregate_deliveries(batch_df), self.spark)
        dead_letters = aggregated.filter("letter.reason IS NOT NULL").select(
            "vendor_id", "letter.*"
        )
        observed = aggregated.filter("letter.reason IS NULL").drop("letter")
        dates = self.topic.days_of(observed)
        known_fields = self.fields.history(before=batch_id).filter(
            col("batch_date").isin(*dates)
        )
        new_fields = observed.filter("field_name IS NOT NULL").join(
            known_fields, self.fields.key, "left_anti"
        )

        def detect_and_publish() -> None:
            history = union_by_name(
                [known_fields, self._later_ends(observed, batch_id)]
            )
            daily_batches = union_by_name(
                [observed, history.join(observed, list(BATCH_KEY), "left_semi")]
            )
            self.events.commit(
                Detection.of(daily_batches, self._active_rows()).findings, batch_id
            )
            self._pass_on(dates, batch_id)

        run_concurrently(
            self.spark,
            detect_and_publish,
            lambda: self.fields.commit(new_fields, batch_id),
            lambda: self.dead_letters.commit(dead_letters, batch_id),
        )

    def _later_ends(self, observed: DataFrame, batch_id: int) -> DataFrame:
        """Return fieldless observations for daily batches seen after the earliest ``observed`` row."""
        markers = self.events.history(before=batch_id).filter("event_seq IS NULL")
        if batch_id:
            [min_last_seen] = observed.selectExpr(
                "coalesce(unix_micros(min(last_seen)), 0)"
            ).first()
            markers = markers.filter(f"detected_at > timestamp_micros({min_last_seen})")
        return project(markers, *BATCH_KEY, leading_count="1L", last_seen="detected_at")

    def _active_rows(self) -> DataFrame:
        journal = REGISTRY.journal_at(self.spark, self.registry)
        return journal.active() if journal else REGISTRY.read(self.spark, self.registry)

    def _pass_on(self, affected_dates: set[date], batch_id: int) -> None:
        if self.publish_early:
            events = self.events.rows_of(batch_id).filter("event_seq IS NOT NULL")
            self.topic.append_new(to_messages(events), "message_id")
            return
        self._unpublished |= affected_dates
        published_dates = self.topic.stored_days(self.spark)
        open_dates = {
            max(self._unpublished | published_dates, default=None)
        } - published_dates
        self._publish(
            self._unpublished - (set() if self.pacing.until_caught_up else open_dates)
        )

    def _publish(self, dates: set[date]) -> None:
        if dates:
            events = self.events.current().filter(col("batch_date").isin(*dates))
            self.topic.replace_days(
                to_messages(events.filter("event_seq IS NOT NULL")), covered=events
            )
            self._unpublished = self._unpublished - dates
