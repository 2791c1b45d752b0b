"""A shared contract registry, updated by all writers and read by the drift detector."""

from pyspark.sql import DataFrame, SparkSession

from feedwarden.operators import approvals, healing, onboarding, resolution
from feedwarden.operators.drift_topic import get_readable_messages
from feedwarden.operators.frames import project, union_by_name, with_columns
from feedwarden.operators.pruning import prune_by_range
from feedwarden.operators.requests import (
    HEALED_FIELD,
    REQUEST_KEY,
    RESULT_SCHEMA,
    get_request_outcomes,
    convert_heal_requests,
    get_revisions,
)
from feedwarden.operators.skew import skew_aware_join
from feedwarden.scratch import materialize
from feedwarden.session import run_concurrently
from feedwarden.sources import filesystem
from feedwarden.sources.journal import Journal, is_journal
from feedwarden.sources.sinks import (
    get_rejected_changes_journal,
    require_disjoint_paths,
)
from feedwarden.sources.tables import (
    AGENT_REPLIES,
    APPROVAL_REQUESTS,
    DRIFT_LOG,
    DRIFT_MESSAGES,
    HEAL_REQUESTS,
    REGISTRATION_REQUESTS,
    REGISTRY,
    Table,
)
from feedwarden.sources.version_journal import VersionJournal
from feedwarden.vocabulary import INITIAL_VERSION

# Registrations also record the vendor details, or the validation error if the body is invalid.
_LEDGER_SCHEMA = ", ".join(
    [
        RESULT_SCHEMA,
        *(f"{name} STRING" for name in [*healing.VENDOR_DETAIL_COLUMNS, "flaw"]),
    ]
)


def maintain_registry(
    spark: SparkSession,
    registry: str,
    starting_registry: str | None = None,
    registrations: str | None = None,
    heal_requests: str | None = None,
    messages: str | None = None,
    replies: str | None = None,
    approval_requests: str | None = None,
    log: str | None = None,
) -> DataFrame:
    """Apply registrations, heal requests, auto-heals and approved drift to a shared registry.

    All inputs are optional. Auto-heals come from ``messages`` and ``replies``, approved drift from
    ``approval_requests`` and ``log``. New requests are processed in timestamp order, each on top
    of all earlier changes. A new ``registry`` is initialized from ``starting_registry``, or empty
    if none is given. Returns the outcomes of all requests processed so far.
    """

    def read_or_empty(table: Table, path: str | None) -> DataFrame:
        return table.read(spark, path) if path else table.empty(spark)

    input_paths = [starting_registry, registrations, heal_requests, messages, replies]
    require_disjoint_paths(
        spark, registry, *filter(None, [*input_paths, approval_requests, log])
    )
    shared_registry = SharedRegistry(spark, registry)
    shared_registry.start(read_or_empty(REGISTRY, starting_registry))
    drift_messages = get_readable_messages(read_or_empty(DRIFT_MESSAGES, messages))
    decisions = approvals.get_earliest_decisions(
        read_or_empty(APPROVAL_REQUESTS, approval_requests)
    )
    resolved_df = resolution.resolve_messages(
        drift_messages, read_or_empty(AGENT_REPLIES, replies)
    )
    changes = [
        convert_heal_requests(read_or_empty(HEAL_REQUESTS, heal_requests)),
        resolution.get_auto_healed_changes(resolved_df, seq="message_id"),
        approvals.to_change_requests(
            approvals.settled_events(decisions, read_or_empty(DRIFT_LOG, log))
        ),
    ]
    shared_registry.submit(
        materialize(union_by_name(changes)),
        read_or_empty(REGISTRATION_REQUESTS, registrations),
    )
    return shared_registry.answers()


class SharedRegistry:
    """A journal-backed registry, with ``ledger`` and ``refused_changes`` in the same directory.

    Writers use optimistic concurrency control: each processes its requests against the latest
    commit, tries to claim the next ledger commit, and reprocesses them on conflict. Any later
    writer can derive the new contract versions from that commit, so a crash at any point causes
    no data loss or duplicates.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = VersionJournal.at(spark, path, REGISTRY.schema)
        self.ledger = Journal(
            spark,
            f"{path}/ledger",
            _LEDGER_SCHEMA,
            REQUEST_KEY,
            ordered_by="requested_at",
        )
        self.refused = get_rejected_changes_journal(spark, path)

    @classmethod
    def for_writer(
        cls, spark: SparkSession, registry: str, output: str
    ) -> "SharedRegistry":
        """Open ``registry`` if it is shared; otherwise open one in ``output`` seeded from it."""
        if is_journal(spark, registry):
            return cls(spark, REGISTRY.journal_at(spark, registry).location)
        shared_registry = cls(spark, f"{output}/registry")
        shared_registry.start(REGISTRY.read(spark, registry))
        return shared_registry

    def start(self, initial_rows: DataFrame) -> None:
        """Write the initial rows unless the registry is already initialized."""
        path = self.versions.location
        existing_paths = filesystem.glob_paths(self.spark, f"{path}/*")
        if existing_paths and not is_journal(self.spark, path):
            raise ValueError(
                f"{path} holds a plain table; give it as the starting registry."
            )
        self.versions.claim(initial_rows, 0)

    def submit(
        self,
        changes: DataFrame,
        registrations: DataFrame | None = None,
        heal: healing.Healer = healing.apply_requests,
    ) -> None:
        """Process and commit new change and registration requests, retrying on conflict."""
        while True:
            commit_number = self._catch_up()
            results = self._answer(changes, registrations, heal, commit_number)
            if results is None or self.ledger.claim(results, commit_number):
                break
        self._catch_up()

    def answers(self) -> DataFrame:
        """Return every request with its ``status_code`` and the ``final_status`` of its version."""
        join_keys = ["vendor_id", "version"]
        active_versions = project(
            self.versions.active(), *join_keys, is_active="true"
        ).distinct()
        outcomes = get_request_outcomes(self.ledger.history().drop("commit"))
        joined_df = skew_aware_join(
            outcomes, active_versions, join_keys, "left", spread_by="request_key"
        )
        final_status = (
            "IF(is_active, 'ACTIVE', IF(version IS NULL, NULL, 'DEPRECATED'))"
        )
        return with_columns(joined_df, final_status=final_status).drop("is_active")

    def _answer(
        self,
        changes: DataFrame,
        registrations: DataFrame | None,
        heal: healing.Healer,
        commit_number: int,
    ) -> DataFrame | None:
        """Build the ledger rows for ``commit_number``, or return None if no requests are new."""
        history = self.ledger.history(before=commit_number)
        active_contracts = self.versions.active(commit_number + 1)
        if commit_number:
            # Only approvals can reappear with a different timestamp (when an earlier decision
            # arrives late), so time-range pruning is safe only if there are none.
            has_approvals = not changes.filter("source = 'approval'").isEmpty()
            processed_df = (
                history
                if has_approvals
                else prune_by_range(history, changes, "requested_at")
            )
            changes = materialize(changes.join(processed_df, REQUEST_KEY, "left_anti"))
        if registrations is not None:
            processed_df = project(
                history.filter("source = 'register'"), request_id="request_seq"
            )
            registrations = registrations.join(processed_df, "request_id", "left_anti")
        if registrations is not None and not registrations.isEmpty():
            result_dfs = _register_and_heal(
                registrations, changes, active_contracts, heal
            )
        elif changes.isEmpty():
            return None
        else:
            result_dfs = [heal(changes, active_contracts)]
        return union_by_name([history.limit(0), *result_dfs])

    def _catch_up(self) -> int:
        """Sync the version and rejection journals with the ledger and return its commit count."""
        ledger_size = self.ledger.size()

        def append_versions() -> None:
            for commit_number in range(self.versions.size() - 1, ledger_size):
                results = self.ledger.rows_of(commit_number)
                new_contracts = with_columns(
                    results.filter("outcome = 'registered'"), status="'ACTIVE'"
                )
                active_contracts = union_by_name(
                    [self.versions.active(commit_number + 1), new_contracts]
                )
                version_rows = healing.build_version_rows(
                    active_contracts.select(*REGISTRY.columns), get_revisions(results)
                )
                self.versions.claim(version_rows, commit_number + 1)

        def append_rejections() -> None:
            for commit_number in range(self.refused.size(), ledger_size):
                rejected_df = get_request_outcomes(
                    self.ledger.rows_of(commit_number)
                ).filter("version IS NULL")
                self.refused.claim(
                    with_columns(rejected_df, reason="coalesce(flaw, outcome)"),
                    commit_number,
                )

        run_concurrently(self.spark, append_versions, append_rejections)
        return ledger_size


def _register_and_heal(
    registrations: DataFrame,
    changes: DataFrame,
    active_contracts: DataFrame,
    heal: healing.Healer,
) -> list[DataFrame]:
    """Process registrations, then change requests.

    This order is safe because change requests never activate or deactivate a vendor.
    """
    registration_results = materialize(
        onboarding.process_registrations(registrations, active_contracts)
    )
    new_contracts = onboarding.build_registered_contracts(registration_results)
    registration_times = project(new_contracts, "vendor_id", registered_at="created_at")
    joined_df = skew_aware_join(
        changes, registration_times, ["vendor_id"], "left", spread_by="request_key"
    )
    is_before_registration = "coalesce(requested_at < registered_at, false)"
    registration_rows = project(
        registration_results,
        "vendor_id",
        *healing.VENDOR_DETAIL_COLUMNS,
        source="'register'",
        request_key="string(request_id)",
        requested_at="received_at",
        request_seq="request_id",
        outcome="decode(status_code, 201, 'registered', 409, reason, 'invalid_registration')",
        version=f"IF(status_code = 201, '{INITIAL_VERSION}', NULL)",
        fields=f"IF(status_code = 201, from_json(contract_json, 'ARRAY<{HEALED_FIELD}>'), NULL)",
        flaw="reason",
    )
    return [
        registration_rows,
        healing.validate_requests(
            joined_df.filter(is_before_registration), is_active="false"
        ),
        heal(
            joined_df.filter(f"NOT {is_before_registration}"),
            union_by_name([active_contracts, new_contracts]),
        ),
    ]
