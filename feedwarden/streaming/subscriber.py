"""Base class for streaming subscribers: bounded micro-batches, checkpoints and journal sinks."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedwarden.operators.skew import repartition_if_small
from feedwarden.scratch import short_lived_scratch
from feedwarden.session import configure_session
from feedwarden.sources.journal import Journal
from feedwarden.sources.sinks import require_disjoint_paths
from feedwarden.sources.tables import Table

logger = logging.getLogger(__name__)

# A path to incoming Parquet files, or any stream with the table's columns (e.g. from a broker).
Source = str | DataFrame


@dataclass(frozen=True)
class Pacing:
    """Micro-batch size and trigger settings for a subscriber.

    With ``until_caught_up``, the subscriber processes all available data without waiting between
    batches and then stops.

    Input file names are tracked in memory for ``remembered_days``, measured back from the latest
    modification time, and older files are treated as already processed. The default skips no files.
    Lower it when modification times reflect arrival time; row timestamps do not matter.
    """

    files_per_pull: int = 100
    interval_seconds: int = 30
    until_caught_up: bool = False
    remembered_days: int = 36500


class Subscriber(ABC):
    """A set of streaming queries whose checkpoints and tables share one output directory.

    Spark commits a micro-batch only after its handler returns, and otherwise replays it with the
    same batch ID. Handlers write idempotently, so a new subscriber on the same output directory
    resumes without data loss or duplicates.

    Subscribers do not set watermarks, so late rows are always included in the result.
    """

    def __init__(self, spark: SparkSession, output: str, *inputs: Source):
        require_disjoint_paths(
            spark, output, *(source for source in inputs if isinstance(source, str))
        )
        self.spark = configure_session(spark)
        self.output = output
        self.pacing = Pacing()
        self.queries: list[StreamingQuery] = []

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch; no running query is needed."""

    def start(self, trigger_config: Pacing) -> None:
        """Start consuming in the background."""
        self.pacing, self.queries = trigger_config, []
        self._subscribe()

    def run(self, trigger_config: Pacing) -> DataFrame:
        """Consume until caught up, stopped or failed, then return the result."""
        try:
            self.start(trigger_config)
            active_queries = self.queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()
        return self.result()

    def stop(self) -> None:
        """Stop all queries; an interrupted micro-batch is replayed on the next start."""
        for query in self.queries:
            query.stop()

    @abstractmethod
    def _subscribe(self) -> None:
        """Build the streams and pass each to :meth:`_consume`."""

    def _stream(self, table: Table, source: Source) -> DataFrame:
        if isinstance(source, DataFrame):
            return source.select(*table.columns)
        config = self.pacing
        stream = table.stream(
            self.spark, source, config.files_per_pull, config.remembered_days
        )
        if config.until_caught_up:
            return repartition_if_small(
                stream, sized_like=table.read(self.spark, source)
            )
        return stream

    def _journal(
        self, name: str, schema: str, key: Sequence[str], **options
    ) -> Journal:
        """Return the journal table ``name`` in the output directory."""
        return Journal(self.spark, f"{self.output}/{name}", schema, key, **options)

    def _consume(
        self, name: str, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Start a query that calls ``handler`` with each batch's new or updated rows and its ID."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch(self.spark):
                handler(batch_df, batch_id)
            logger.info(
                "%s finished pull %d of %s", type(self).__name__, batch_id, name
            )

        writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
        writer = writer.option(
            "checkpointLocation", f"{self.output}/checkpoints/{name}"
        )
        if self.pacing.until_caught_up:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.pacing.interval_seconds} seconds"
            )
        self.queries.append(writer.start())
