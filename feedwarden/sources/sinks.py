"""Output tables. All writes are idempotent, so a retry never duplicates rows."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedwarden.functions.times import utc_day
from feedwarden.operators.frames import project
from feedwarden.operators.pruning import prune_by_range
from feedwarden.operators.requests import REQUEST_KEY, REQUEST_SCHEMA
from feedwarden.sources import filesystem
from feedwarden.sources.journal import Journal
from feedwarden.sources.layout import repartition_for_write
from feedwarden.sources.tables import DRIFT_LOG

logger = logging.getLogger(__name__)


def require_disjoint_paths(spark: SparkSession, output: str, *inputs: str) -> None:
    """Raise ``ValueError`` if the output path contains an input or is nested inside one.

    Jobs never overwrite their inputs, so an interrupted write cannot lose data.
    """
    output_prefix = filesystem.qualify_path(spark, output) + "/"
    for location in inputs:
        input_prefix = filesystem.qualify_path(spark, location) + "/"
        if input_prefix.startswith(output_prefix) or output_prefix.startswith(
            input_prefix
        ):
            raise ValueError(
                f"The output folder {output} overlaps the input {location}."
            )


def replace_table(
    df: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table with ``df`` and return the rows read back from storage."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(location)
    logger.info("Replaced %s", location)
    return (
        df.sparkSession.read.schema(df.schema).parquet(location).selectExpr(*df.columns)
    )


@dataclass(frozen=True)
class DailyTable:
    """An output table partitioned by the date column ``day``.

    ``sections`` are partition columns that precede the date. Their values must not need escaping.
    """

    location: str
    day: str = "batch_date"
    sections: tuple[str, ...] = ()

    def replace_days(self, df: DataFrame, covered: DataFrame | None = None) -> None:
        """Overwrite only the date partitions present in ``df``.

        ``covered`` holds the dates the run processed. Any that no longer have rows are truncated.
        """
        self.replace_laid_out(repartition_for_write(df, self._levels), covered)

    def replace_laid_out(self, df: DataFrame, covered: DataFrame | None = None) -> None:
        """Like :meth:`replace_days`, but skip the shuffle for data already partitioned by date."""
        spark = df.sparkSession
        partitions = self._folders(spark)
        dates = self.days_of(covered) if partitions and covered is not None else set()
        old_files = {
            path: self._files(spark, path)
            for path, day in partitions.items()
            if day in dates
        }
        writer = df.write.partitionBy(*self._levels).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.location)
        stale_paths = [
            path
            for path, files in old_files.items()
            if self._files(spark, path) == files
        ]
        for path in stale_paths:
            empty_df = df.drop(*self._levels).limit(0)
            empty_df.write.mode("overwrite").parquet(f"{self.location}/{path}")
        logger.info(
            "Replaced days of %s and emptied %d", self.location, len(stale_paths)
        )

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Read the full table, or return an empty DataFrame if it does not exist yet."""
        paths = [self.location] if filesystem.exists(spark, self.location) else []
        return spark.read.schema(schema).parquet(*paths)

    def read_like(self, df: DataFrame) -> DataFrame:
        """Read the full table using the schema and column order of ``df``."""
        return self.read(df.sparkSession, df.schema).selectExpr(*df.columns)

    def append_new(
        self, df: DataFrame, key: str, time_column: str | None = None
    ) -> None:
        """Append the rows whose ``key`` is not already in the table.

        Only the date partitions present in ``df`` are scanned. If a key always has the same
        timestamp, pass ``time_column`` to also prune the scan to the time range of ``df``.
        """
        if existing_dates := self.stored_days(df.sparkSession):
            dates = existing_dates & self.days_of(df)
            paths = [f"{self.location}/{self.day}={day}" for day in dates]
            existing = df.sparkSession.read.schema(df.drop(self.day).schema).parquet(
                *paths
            )
            existing = (
                prune_by_range(existing, df, time_column) if time_column else existing
            )
            df = df.join(existing, key, "left_anti").select(*df.columns)
        writer = repartition_for_write(df, self._levels).write.partitionBy(
            *self._levels
        )
        writer.mode("append").parquet(self.location)
        logger.info("Appended to %s", self.location)

    def stored_days(self, spark: SparkSession) -> set[date]:
        """Return the dates that have a partition directory."""
        return set(self._folders(spark).values())

    def days_of(self, df: DataFrame) -> set[date]:
        """Return the distinct partition dates in ``df``."""
        return {day for (day,) in df.select(self.day).distinct().collect()}

    @property
    def _levels(self) -> list[str]:
        return [*self.sections, self.day]

    def _folders(self, spark: SparkSession) -> dict[str, date]:
        """Map each partition path, relative to the table root, to its date."""
        pattern = "/".join([self.location, *(f"{column}=*" for column in self._levels)])
        paths = (
            directory.split("/")[-len(self._levels) :]
            for directory in filesystem.glob_paths(spark, pattern)
        )
        return {
            "/".join(path): date.fromisoformat(path[-1].partition("=")[2])
            for path in paths
        }

    def _files(self, spark: SparkSession, partition_path: str) -> set[str]:
        """List a partition's files. Names are unique per write, so a change means an overwrite."""
        return set(filesystem.glob_paths(spark, f"{self.location}/{partition_path}/*"))


def append_to_log(
    events: DataFrame, output: str, *extra_columns: str, are_final: bool = True
) -> None:
    """Append new events, with any ``extra_columns``, to the output directory's drift log.

    Set ``are_final`` to false if an event may already be logged at an earlier time on the same day.
    """
    time_column = "detected_at" if are_final else None
    get_drift_log_table(output).append_new(
        _with_detected_date(events, *extra_columns), "event_id", time_column
    )


def overwrite_log_partitions(
    events: DataFrame, output: str, covered: DataFrame | None = None
) -> None:
    """Overwrite the events' date partitions in the output directory's drift log."""
    get_drift_log_table(output).replace_days(_with_detected_date(events), covered)


def get_drift_log_table(output: str) -> DailyTable:
    """Return the drift log table for an output directory."""
    return DailyTable(f"{output}/drift_log", "detected_date")


def get_rejected_changes_journal(spark: SparkSession, output: str) -> Journal:
    """Return the journal of rejected registry change requests and their rejection reasons."""
    schema = f"{REQUEST_SCHEMA}, status_code INT, reason STRING"
    return Journal(spark, f"{output}/refused_changes", schema, REQUEST_KEY)


def _with_detected_date(events: DataFrame, *extra_columns: str) -> DataFrame:
    return project(
        events, *DRIFT_LOG.columns, *extra_columns, detected_date=utc_day("detected_at")
    )
