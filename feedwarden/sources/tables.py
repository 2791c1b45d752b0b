"""The input tables and their declared schemas."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedwarden.session import configure_session
from feedwarden.sources import filesystem
from feedwarden.sources.journal import Journal, is_journal
from feedwarden.sources.version_journal import VersionJournal


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table stored as a single file or an optionally partitioned directory.

    A table shared by several jobs may instead be stored as a ``journal``.
    """

    name: str
    columns: dict[str, str]
    journal: Callable[[SparkSession, str, str], Journal] | None = None

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    def inside(self, base_dir: str) -> str:
        """Return the table's path under ``base_dir``, where tables are stored by name."""
        return f"{base_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Read the declared columns of the table at ``location``."""
        if journal := self.journal_at(configure_session(spark), location):
            return journal.current().selectExpr(*self.columns)
        return (
            spark.read.schema(self.schema).parquet(location).selectExpr(*self.columns)
        )

    def journal_at(self, spark: SparkSession, location: str) -> Journal | None:
        """Return the journal at ``location``, or ``None`` if the table is not stored as one."""
        if not self.journal or not is_journal(spark, location):
            return None
        journal = self.journal(spark, location, self.schema)
        if not journal.size():
            raise FileNotFoundError(
                f"The first commit of {location} is not complete yet."
            )
        return journal

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the declared schema."""
        return configure_session(spark).read.schema(self.schema).parquet().limit(0)

    def load(self, spark: SparkSession, base_dir: str) -> DataFrame:
        """Read the table from ``base_dir``, where tables are stored by name."""
        return self.read(spark, self.inside(base_dir))

    def stream(
        self,
        spark: SparkSession,
        location: str,
        max_files_per_trigger: int,
        max_file_age_days: int,
    ) -> DataFrame:
        """Stream files from ``location``, at most ``max_files_per_trigger`` per micro-batch.

        Files modified more than ``max_file_age_days`` before the newest file are skipped.
        """
        if filesystem.is_file(spark, location):
            # The file source requires a directory or a glob, so express a single file as a glob.
            parent_dir, _, file_name = filesystem.qualify_path(
                spark, location
            ).rpartition("/")
            location = f"{parent_dir}/{{{file_name}}}"
        reader = configure_session(spark).readStream.schema(self.schema)
        reader = reader.options(
            maxFilesPerTrigger=max_files_per_trigger, maxFileAge=f"{max_file_age_days}d"
        )
        # Disable partition discovery so date partitions added later cannot change the schema.
        reader = reader.option("recursiveFileLookup", True)
        return reader.parquet(location).selectExpr(*self.columns)


def get_table_locations(base_dir: str, *tables: Table) -> list[str]:
    """Return each table's path under ``base_dir``, where tables are stored by name."""
    return [table.inside(base_dir) for table in tables]


FEED = Table(
    "feed_messages",
    {
        "message_id": "BIGINT",
        "published_at": "TIMESTAMP",
        "attr_vendor_id": "STRING",
        "attr_schema_version": "STRING",
        "data": "BINARY",
    },
)

REGISTRY = Table(
    "vendor_contracts",
    {
        "vendor_id": "STRING",
        "vendor_name": "STRING",
        "version": "STRING",
        "status": "STRING",
        "contract_json": "STRING",
        "description": "STRING",
        "owner_email": "STRING",
        "contact_email": "STRING",
        "created_at": "TIMESTAMP",
        "updated_at": "TIMESTAMP",
    },
    VersionJournal.at,
)

CONTRACT_FILES = Table(
    "contract_files",
    {"path": "STRING", "modified_at": "TIMESTAMP", "content": "STRING"},
)

REGISTRATION_REQUESTS = Table(
    "registration_requests",
    {"request_id": "BIGINT", "received_at": "TIMESTAMP", "body": "STRING"},
)

HEAL_REQUESTS = Table(
    "heal_requests",
    {
        "request_id": "BIGINT",
        "received_at": "TIMESTAMP",
        "vendor_id": "STRING",
        "drift_type": "STRING",
        "field_name": "STRING",
        "old_type": "STRING",
        "new_type": "STRING",
        "healed_by": "STRING",
    },
)

DRIFT_MESSAGES = Table(
    "drift_messages",
    {
        "message_id": "BIGINT",
        "published_at": "TIMESTAMP",
        "attributes": (
            "STRUCT<vendor_id: STRING, drift_type: STRING, severity: STRING,"
            " is_safe_to_auto_heal: STRING>"
        ),
        "data": "BINARY",
    },
)

AGENT_REPLIES = Table(
    "agent_replies",
    {
        "reply_id": "BIGINT",
        "replied_at": "TIMESTAMP",
        "message_id": "BIGINT",
        "reply": "STRING",
    },
)

DRIFT_LOG = Table(
    "drift_events",
    {
        "event_id": "STRING",
        "vendor_id": "STRING",
        "drift_type": "STRING",
        "detected_at": "TIMESTAMP",
        "field_name": "STRING",
        "old_type": "STRING",
        "new_type": "STRING",
        "severity": "STRING",
        "resolution_status": "STRING",
        "agent_verdict": "STRING",
        "approved_by": "STRING",
        "approval_notes": "STRING",
        "healed_at": "TIMESTAMP",
    },
    partial(Journal, key=["event_id"]),
)

APPROVAL_REQUESTS = Table(
    "approval_requests",
    {
        "request_id": "BIGINT",
        "received_at": "TIMESTAMP",
        "event_id": "STRING",
        "approved": "BOOLEAN",
        "approved_by": "STRING",
        "notes": "STRING",
    },
)

RUN_AUDIT = Table(
    "run_audit",
    {
        "run_id": "STRING",
        "vendor_id": "STRING",
        "run_at": "TIMESTAMP",
        "records_processed": "BIGINT",
        "records_rejected": "BIGINT",
        "schema_version": "STRING",
        "drift_detected": "BOOLEAN",
        "auto_healed": "BOOLEAN",
        "human_approval_required": "BOOLEAN",
    },
)

CONSUMER_FIELDS = Table(
    "consumer_fields",
    {
        "consumer_id": "STRING",
        "source_id": "STRING",
        "source_field": "STRING",
        "output_field": "STRING",
    },
)

PLANNED_MIGRATIONS = Table(
    "planned_migrations",
    {
        "plan_id": "BIGINT",
        "announced_at": "TIMESTAMP",
        "vendor_id": "STRING",
        "drift_type": "STRING",
        "field_name": "STRING",
        "new_type": "STRING",
        "starts_on": "DATE",
        "ends_on": "DATE",
    },
)

PRODUCT_EVENTS = Table("events", {"event_type": "STRING", "props": "STRING"})
