"""The end-to-end streaming pipeline from the feed to healed contracts, as one subscriber."""

from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession

from feedwarden.functions.times import utc_day
from feedwarden.jobs.detect import get_drift_topic
from feedwarden.jobs.shared_registry import SharedRegistry
from feedwarden.operators import closed_loop
from feedwarden.operators.detection import Detection
from feedwarden.operators.drift_topic import to_messages
from feedwarden.operators.envelopes import decode
from feedwarden.operators.field_edits import apply_additions
from feedwarden.operators.frames import union_by_name, with_columns
from feedwarden.operators.inference import with_field_types
from feedwarden.operators.ordering import with_rank
from feedwarden.operators.resolution import get_auto_healed_changes
from feedwarden.scratch import materialize, short_lived_scratch
from feedwarden.session import run_concurrently
from feedwarden.sources.sinks import append_to_log
from feedwarden.sources.tables import DRIFT_LOG, FEED
from feedwarden.streaming.detector import DEAD_LETTER_SCHEMA
from feedwarden.streaming.subscriber import Pacing, Source, Subscriber

_UNLIMITED_FILES = 2**31 - 1

# A constant journal key makes each commit replace all rows.
_WHOLE_TABLE_KEY = ["true"]

# The columns needed for detection. Dead letters have a null vendor but count toward the pull size.
_SHAPE_COLUMN_TYPES = {
    "message_id": "BIGINT",
    "published_at": "TIMESTAMP",
    "vendor_id": "STRING",
    "field_names": "ARRAY<STRING>",
    "type_bits": "ARRAY<INT>",
}
_SHAPE_SCHEMA = ", ".join(map(" ".join, _SHAPE_COLUMN_TYPES.items()))
_RECENT_SCHEMA = "vendor_id STRING, recent ARRAY<STRING>"
_EVENT_SCHEMA = (
    "pull_number BIGINT, vendor_id STRING, event_seq INT, drift_type STRING, field_name STRING,"
    " old_type STRING, new_type STRING, severity STRING, is_repeat BOOLEAN,"
    " resolution_status STRING, heal_status INT, version STRING, detected_at TIMESTAMP"
)


class HealLoop(Subscriber):
    """Detect drift in each pull, apply the resolution rules, and heal before the next pull.

    A pull is ``pull_size`` deliveries in publish order, regardless of file layout. Each step reads
    all available files and processes every full pull at once. The remainder is buffered in ``held``
    for the next step, and is flushed as a final partial pull when the subscriber has caught up.

    A step is final once its commit in ``progress`` exists. Its events are then written to
    ``drift_topic`` and ``drift_log``, followed by its heals to the registry; a restart completes
    these writes. A shared ``registry`` is healed in place, while any other seeds a shared registry
    in the output directory. ``log`` is the existing drift history.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed: Source,
        registry: str,
        log: str,
        output: str,
        pull_size: int = 1000,
    ):
        if pull_size < 1:
            raise ValueError(f"pull_size must be at least 1, not {pull_size}")
        super().__init__(spark, output, feed, registry, log)
        self.feed = feed
        self.registry = registry
        self.log = log
        self.pull_size = pull_size
        self.events = self._journal(
            "events", _EVENT_SCHEMA, ["pull_number", "vendor_id"]
        )
        self.dead_letters = self._journal(
            "dead_letters", DEAD_LETTER_SCHEMA, ["message_id"]
        )
        self.recent = self._journal("recent", _RECENT_SCHEMA, ["vendor_id"])
        self.held = self._journal("held", _SHAPE_SCHEMA, _WHOLE_TABLE_KEY, merged=False)
        self.progress = self._journal(
            "progress", "intakes BIGINT, pulls BIGINT", _WHOLE_TABLE_KEY
        )
        self._shared: SharedRegistry | None = None

    def result(self) -> DataFrame:
        return self.events.history(before=self.progress.size()).drop(
            "detected_at", "commit"
        )

    def start(self, trigger_config: Pacing) -> None:
        super().start(replace(trigger_config, files_per_pull=_UNLIMITED_FILES))

    def run(self, trigger_config: Pacing) -> DataFrame:
        super().run(trigger_config)
        if trigger_config.until_caught_up and not self._held().isEmpty():
            with short_lived_scratch(self.spark):
                self._step(self._held(), self._reached().intakes, is_last=True)
        return self.result()

    def _subscribe(self) -> None:
        self._shared = SharedRegistry.for_writer(self.spark, self.registry, self.output)
        log = DRIFT_LOG.read(self.spark, self.log)
        self.recent.claim(
            closed_loop.collect_recent_fields(log, "detected_at", "event_id"), 0
        )
        if step_count := self.progress.size():
            self._pass_on(step_count - 1)
        self._consume("loop", self._stream(FEED, self.feed), self._take_in)

    def _take_in(self, deliveries: DataFrame, number: int) -> None:
        if number < self._reached().intakes:
            return
        dead_letter_expr = "struct(message_id, published_at, reason, vendor_id, data)"
        decoded = with_columns(
            with_field_types(decode(deliveries)),
            vendor_id="IF(reason IS NULL, vendor_id, NULL)",
            letter=f"IF(reason IS NULL, NULL, {dead_letter_expr})",
        )
        incoming = materialize(
            decoded.select(*_SHAPE_COLUMN_TYPES, "letter"), self.spark
        )
        dead_letters = incoming.filter("letter IS NOT NULL").select("letter.*")
        self.dead_letters.commit_distinct(dead_letters, number)
        self._step(
            union_by_name([self._held(), incoming.drop("letter")]),
            number + 1,
            is_last=False,
        )

    def _step(self, pending: DataFrame, intakes: int, is_last: bool) -> None:
        step = self.progress.size()
        completed_pulls = self._reached().pulls
        row_count = pending.count()
        total_pulls = (
            completed_pulls
            + (row_count + (self.pull_size - 1 if is_last else 0)) // self.pull_size
        )
        ranked = with_rank(pending, [], ["published_at", "message_id"], "place")
        ranked = with_columns(
            ranked,
            pull_number=f"{completed_pulls} + 1 + (place - 1) DIV {self.pull_size}",
        )
        ready = ranked.filter(f"pull_number <= {total_pulls} AND vendor_id IS NOT NULL")
        registry = self._shared.versions.active()
        recent = self.recent.current(before=step + 1)
        resolved = closed_loop.replay_batches(
            Detection.of_pulls(ready, registry, row_count), registry, recent
        )
        run_concurrently(
            self.spark,
            lambda: self.events.commit(resolved, step),
            lambda: self.held.commit(
                ranked.filter(f"pull_number > {total_pulls}"), step
            ),
        )
        self.recent.commit(_after(recent, self.events.rows_of(step)), step + 1)
        self.progress.commit(
            self.spark.sql(f"SELECT {intakes}L intakes, {total_pulls}L pulls"), step
        )
        self._pass_on(step)

    def _pass_on(self, step: int) -> None:
        """Publish and log a committed step's events, then apply its heals. All are idempotent."""
        events = with_columns(
            closed_loop.with_log_columns(self.events.rows_of(step), "pull_number"),
            batch_date=utc_day("detected_at"),
            is_safe_to_auto_heal="severity = 'LOW'",
        )
        messages = to_messages(events, "pull_number")
        run_concurrently(
            self.spark,
            lambda: get_drift_topic(self.output).append_new(
                messages, "message_id", "published_at"
            ),
            lambda: append_to_log(events, self.output),
        )
        # Late deliveries can put pull timestamps out of order; a running max keeps heals in order.
        window_spec = "PARTITION BY vendor_id ORDER BY pull_number"
        healed = with_columns(
            events.filter("heal_status = 200"),
            detected_at=f"max(detected_at) OVER ({window_spec})",
        )
        changes = get_auto_healed_changes(
            healed, seq="shiftleft(pull_number, 24) + event_seq"
        )
        self._shared.submit(materialize(changes), heal=apply_additions)

    def _reached(self) -> Row:
        """Return the counts of ingested micro-batches and completed pulls."""
        step_count = self.progress.size()
        return (
            self.progress.rows_of(step_count - 1).first()
            if step_count
            else Row(intakes=0, pulls=0)
        )

    def _held(self) -> DataFrame:
        step_count = self.progress.size()
        return (
            self.held.rows_of(step_count - 1)
            if step_count
            else self.held.current(before=0)
        )


def _after(recent: DataFrame, events: DataFrame) -> DataFrame:
    """Merge ``events`` into their vendors' history and return those vendors' recent fields."""
    vendor_history = recent.join(events, "vendor_id", "left_semi")
    prior_fields = vendor_history.selectExpr(
        "vendor_id", "posexplode(recent) AS (event_seq, field_name)"
    )
    return closed_loop.collect_recent_fields(
        union_by_name([events, prior_fields]), "pull_number", "event_seq"
    )
