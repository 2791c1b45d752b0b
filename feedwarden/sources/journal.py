"""Merge-on-read tables that support upserts by appending numbered commits of changed rows.

Plain Parquet has no row-level updates, and the cost of rewriting a table for every micro-batch
grows with its size. A journal writes only changed rows to ``commit=<id>``, with consecutive IDs
starting at 0. A commit becomes visible to readers once it is complete.

Every four commits are compacted into a segment, then every four segments, and so on. Reading a
million commits opens at most thirty folders, and a retention policy can remove superseded ones.
"""

import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedwarden.operators.frames import union_by_name, with_columns
from feedwarden.sources import filesystem
from feedwarden.sources.layout import repartition_for_write

RUNS_PER_MERGE = 4

_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def is_journal(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` holds a journal, even if its first commit is in progress."""
    markers = ("commit=0", "_merged", "_staged")
    return any(filesystem.exists(spark, f"{location}/{marker}") for marker in markers)


@dataclass(frozen=True)
class Journal:
    """A table in which rows from later commits replace earlier rows with the same key.

    Files are sorted by ``ordered_by`` to enable data skipping on that column. ``merged`` controls
    compaction and can be disabled for tables that are always fully scanned, such as archives.
    """

    spark: SparkSession
    location: str
    schema: str
    key: Sequence[str]
    partition_by: str | None = None
    ordered_by: str | None = None
    merged: bool = True

    def size(self) -> int:
        """Return the number of completed commits, which is also the next commit ID."""
        return sum(map(len, self._runs()))

    def commit(self, df: DataFrame, commit_id: int) -> None:
        """Write the journal's columns from ``df``. A retried micro-batch overwrites its commit."""
        self._merge_before(commit_id)
        self._write(
            self._own_columns(df), self._folder(range(commit_id, commit_id + 1))
        )

    def commit_distinct(self, df: DataFrame, commit_id: int) -> None:
        """Like :meth:`commit`, but deduplicate the rows first."""
        self.commit(self._own_columns(df).distinct(), commit_id)

    def claim(self, df: DataFrame, commit_id: int) -> bool:
        """Like :meth:`commit`, but for tables with concurrent readers or writers.

        The commit is published by a single rename and is immutable. Return False if it exists.
        """
        self._merge_before(commit_id)
        return self._write_once(self._own_columns(df), range(commit_id, commit_id + 1))

    def rows_of(self, commit_id: int) -> DataFrame:
        """Return the rows of a single commit."""
        return self._scan([range(commit_id, commit_id + 1)]).drop("commit")

    def history(self, before: int | None = None) -> DataFrame:
        """Return the stored rows, including superseded ones, optionally before a given commit."""
        return self._scan(self._runs(before))

    def current(
        self,
        before: int | None = None,
        only: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the latest snapshot, or the snapshot before a given commit.

        ``only`` filters keys before any shuffle.
        """
        segments = self._runs(before)
        df = only(self._scan(segments)) if only else self._scan(segments)
        return (self._surviving(df) if len(segments) > 1 else df).drop("commit")

    def _surviving(self, history: DataFrame) -> DataFrame:
        latest_commit_expr = f"max(commit) OVER (PARTITION BY {', '.join(self.key)})"
        flagged = with_columns(history, is_latest=f"commit = {latest_commit_expr}")
        return flagged.filter("is_latest").drop("is_latest")

    def _runs(self, before: int | None = None) -> list[range]:
        """Return the fewest stored segments that cover the table, without listing every commit."""
        level_paths = filesystem.glob_paths(
            self.spark, f"{self.location}/_merged/run_length=*"
        )
        lengths = sorted(
            (int(path.rpartition("=")[2]) for path in level_paths), reverse=True
        )
        segments = []
        start = 0
        end = math.inf if before is None else before
        for length in [*lengths, 1]:
            while (
                segment := range(start, start + length)
            ).stop <= end and self._is_stored(segment):
                segments.append(segment)
                start = segment.stop
        return segments

    def _merge_before(self, commit_id: int) -> None:
        """Compact the longest segment ending before ``commit_id``; its commits cannot be retried."""
        length = 1
        while self.merged and commit_id and commit_id % (length * RUNS_PER_MERGE) == 0:
            length *= RUNS_PER_MERGE
        if length > 1:
            segments = [
                segment
                for segment in self._runs(commit_id)
                if segment.start >= commit_id - length
            ]
            df = self._surviving(self._scan(segments))
            if self.ordered_by and not self.partition_by:
                df = df.repartitionByRange(self.ordered_by)
            self._write_once(df, range(commit_id - length, commit_id))

    def _write_once(self, df: DataFrame, segment: range) -> bool:
        if self._is_stored(segment):
            return False
        staging_path = f"{self.location}/_staged/{uuid.uuid4().hex}"
        with filesystem.temporary_folder(self.spark, staging_path):
            self._write(df, f"{staging_path}/_rows")
            return filesystem.move_if_absent(
                self.spark, f"{staging_path}/_rows", self._folder(segment)
            )

    def _write(self, df: DataFrame, folder: str) -> None:
        partition_cols = [self.partition_by] if self.partition_by else []
        df = repartition_for_write(df, partition_cols) if partition_cols else df
        if self.ordered_by:
            df = df.sortWithinPartitions(*partition_cols, self.ordered_by)
        df.write.partitionBy(*partition_cols).mode("overwrite").options(
            **_WRITE_OPTIONS
        ).parquet(folder)

    def _is_stored(self, segment: range) -> bool:
        return filesystem.exists(self.spark, f"{self._folder(segment)}/_SUCCESS")

    def _folder(self, segment: range) -> str:
        if len(segment) == 1:
            return f"{self.location}/commit={segment.start}"
        return f"{self.location}/_merged/run_length={len(segment)}/run_start={segment.start}"

    def _own_columns(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        return df.selectExpr(*StructType.fromDDL(self.schema).names, *extra_cols)

    def _scan(self, segments: list[range]) -> DataFrame:
        def read_parquet(folders: list[str], **options: str) -> DataFrame:
            reader = self.spark.read.schema(f"{self.schema}, commit BIGINT").options(
                **options
            )
            return self._own_columns(reader.parquet(*folders), "commit")

        if not segments:
            return read_parquet([]).limit(0)
        folders_by_base = {
            self.location: [
                self._folder(segment) for segment in segments if len(segment) == 1
            ],
            f"{self.location}/_merged": [
                self._folder(segment) for segment in segments if len(segment) > 1
            ],
        }
        return union_by_name(
            read_parquet(folders, basePath=base)
            for base, folders in folders_by_base.items()
            if folders
        )
