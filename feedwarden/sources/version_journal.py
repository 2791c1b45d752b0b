"""The contract registry stored as an append-only journal."""

from pyspark.sql import DataFrame, SparkSession

from feedwarden.operators.frames import aggregate_by, with_columns
from feedwarden.operators.skew import skew_aware_join
from feedwarden.sources.journal import Journal


class VersionJournal(Journal):
    """A journal with the initial snapshot in commit 0 and only new versions in later commits.

    A commit has an ACTIVE row for every vendor it updates, which deprecates earlier versions.
    Rows are partitioned by ``was_active``, so reading active contracts skips historical versions.
    """

    @classmethod
    def at(cls, spark: SparkSession, location: str, schema: str) -> "VersionJournal":
        return cls(
            spark,
            location,
            f"{schema}, was_active BOOLEAN",
            ["vendor_id"],
            "was_active",
        )

    def claim(self, df: DataFrame, commit_id: int) -> bool:
        return super().claim(
            with_columns(df, was_active="status <=> 'ACTIVE'"), commit_id
        )

    def active(self, before: int | None = None) -> DataFrame:
        """Return the rows that are currently ACTIVE, or that were before the given commit."""
        active_rows = super()._surviving(self.history(before).filter("was_active"))
        return active_rows.drop("commit", "was_active")

    def _surviving(self, history: DataFrame) -> DataFrame:
        latest_commits = aggregate_by(
            history.filter("was_active"), self.key, newest="max(commit)"
        )
        return with_columns(
            skew_aware_join(
                history, latest_commits, self.key, "left", spread_by="version"
            ),
            status="IF(was_active AND commit < newest, 'DEPRECATED', status)",
            was_active="was_active AND commit = newest",
        ).drop("newest")
