"""Resolve detected drift: auto-heal safe, non-recurring changes and escalate the rest.

A LOW event is healed unless its field appears in the vendor's recent events. There are two modes.
:func:`decide_resolutions` evaluates all days against the initial contracts. :func:`replay_batches`
applies each heal, so subsequent days are compared with the updated contract.
"""

from collections import defaultdict, deque
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from feedwarden.functions.text import first_matching_label, deterministic_id
from feedwarden.operators.contract_editor import STATUS_BY_OUTCOME, ContractEditor
from feedwarden.operators.detection import Detection
from feedwarden.operators.drift_log import to_log_rows, get_recent_history
from feedwarden.operators.folding import fold_in_order
from feedwarden.operators.frames import (
    project,
    union_by_name,
    aggregate_by,
    with_columns,
)
from feedwarden.operators.ordering import with_preceding
from feedwarden.operators.registry import get_active_contracts
from feedwarden.operators.requests import EDITABLE_FIELDS, HEALED_FIELD
from feedwarden.vocabulary import (
    DRIFT_TYPES,
    HISTORY_LENGTH,
    RENAME_SEPARATOR,
    SEVERITY_BY_DRIFT_TYPE,
    SEVERITY_BY_TYPE_CHANGE,
)

# Maps a field name to (declared type, observed type), with None on the side that lacks the field.
TypePairs = dict[str, tuple[str | None, str | None]]

DECISION_COLUMNS = [
    "batch_date",
    "vendor_id",
    "event_seq",
    "drift_type",
    "field_name",
    "old_type",
    "new_type",
    "severity",
    "is_repeat",
    "resolution_status",
    "heal_status",
    "version",
]

# One row per event; the batch ordering column is prepended. Applied heals carry the updated fields.
_REPLAY_SCHEMA = (
    "vendor_id STRING, event_seq INT, drift_type STRING, field_name STRING, old_type STRING,"
    " new_type STRING, severity STRING, is_repeat BOOLEAN, resolution_status STRING,"
    f" heal_status INT, version STRING, detected_at TIMESTAMP, fields ARRAY<{HEALED_FIELD}>"
)


def decide_resolutions(events: DataFrame, log: DataFrame) -> DataFrame:
    """Add ``is_repeat`` and ``resolution_status`` to daily events, with ``log`` as prior history."""
    history = get_recent_history(log, HISTORY_LENGTH)
    timeline = union_by_name(
        [events, project(history, "vendor_id", "field_name", event_seq="-position")]
    )
    order_by = ["batch_date", "event_seq"]
    entries = with_preceding(
        timeline, ["vendor_id"], order_by, "field_name", HISTORY_LENGTH, "recent"
    )
    flagged = with_columns(
        entries, is_repeat="array_contains(recent, field_name)"
    ).drop("recent")
    status = "IF(severity = 'LOW' AND NOT is_repeat, 'AUTO_HEALED', 'PENDING_APPROVAL')"
    return with_columns(
        flagged.filter("batch_date IS NOT NULL"), resolution_status=status
    )


def get_recent_events(events: DataFrame, *order_by: str) -> DataFrame:
    """Return each vendor's most recent events, the only history that later decisions need."""
    newest_first = ", ".join(f"{column} DESC" for column in order_by)
    position = f"row_number() OVER (PARTITION BY vendor_id ORDER BY {newest_first})"
    return with_columns(events, position=position).filter(
        f"position <= {HISTORY_LENGTH}"
    )


def collect_recent_fields(events: DataFrame, *order_by: str) -> DataFrame:
    """Collect each vendor's ``recent`` field names from :func:`get_recent_events`, oldest first."""
    field_names = (
        "sort_array(collect_list(struct(position, field_name)), false).field_name"
    )
    return aggregate_by(
        get_recent_events(events, *order_by), ["vendor_id"], recent=field_names
    )


def with_log_columns(decisions: DataFrame, batch: str = "batch_date") -> DataFrame:
    """Convert decisions to drift log rows with a deterministic ID and a human-readable verdict."""
    verdict = first_matching_label(
        {
            "Low severity, and the field has not drifted lately.": (
                "resolution_status = 'AUTO_HEALED'"
            ),
            "ESCALATED: The change can break readers or lose data.": "severity != 'LOW'",
        },
        otherwise="ESCALATED: The same field drifted a short while ago.",
    )
    # Derive the ID from the drift itself, since event_seq shifts when late data changes a batch.
    id_columns = (
        batch,
        "vendor_id",
        "drift_type",
        "field_name",
        "old_type",
        "new_type",
    )
    return to_log_rows(
        decisions,
        event_id=deterministic_id("detected", *id_columns),
        agent_verdict=verdict,
    )


def replay_batches(
    detection: Detection, registry: DataFrame, recent_fields: DataFrame
) -> DataFrame:
    """Replay each vendor's batches in order, applying heals to its contract.

    History is seeded from :func:`collect_recent_fields`. The fold reads only each batch's drift
    from the initial contract, as computed by ``detection``, and adjusts it for the few fields
    healed so far. It cannot be partitioned by field, because whether one field is healed depends
    on the preceding events of all other fields.
    """
    batch_field = detection.findings.schema[detection.keys[0]]
    contracts = project(
        get_active_contracts(registry), "vendor_id", "version", fields=EDITABLE_FIELDS
    )
    findings = detection.findings.filter("has_contract AND has_fields").select(
        *detection.keys, "detected_at", "subject", "new_name", "old_type", "new_type"
    )
    fold_input = union_by_name(
        [contracts.join(recent_fields, "vendor_id", "left"), findings]
    )
    schema = (
        f"{batch_field.name} {batch_field.dataType.simpleString()}, {_REPLAY_SCHEMA}"
    )
    fold = partial(_replay_vendor, batch=batch_field.name)
    return fold_in_order(fold_input, "vendor_id", [batch_field.name], fold, schema)


def get_replayed_revisions(replayed: DataFrame) -> DataFrame:
    """Return every contract version created by a replay."""
    healed = replayed.filter("version IS NOT NULL")
    return healed.selectExpr(
        "vendor_id", "version", "detected_at AS updated_at", "fields"
    )


def _replay_vendor(rows: Iterator[dict], batch: str) -> Iterator[dict]:
    initial_state = next(rows)
    editor = ContractEditor(initial_state["version"], initial_state["fields"])
    recent_fields = deque(initial_state["recent"] or [], maxlen=HISTORY_LENGTH)
    healed_types: TypePairs = {}
    group_keys = ("vendor_id", batch, "detected_at")
    for key_values, findings in groupby(rows, itemgetter(*group_keys)):
        for event in _classify(_rebase_differences(findings, healed_types)):
            name = event["field_name"]
            event.update(zip(group_keys, key_values), is_repeat=name in recent_fields)
            recent_fields.append(name)
            event["resolution_status"] = "PENDING_APPROVAL"
            if event["severity"] == "LOW" and not event["is_repeat"]:
                outcome = editor.apply(event["drift_type"], name, event["new_type"])
                event["resolution_status"] = "AUTO_HEALED"
                event["heal_status"] = STATUS_BY_OUTCOME[outcome]
                if outcome == "applied":
                    initial_type = (
                        healed_types[name][1]
                        if name in healed_types
                        else event["old_type"]
                    )
                    healed_types[name] = (event["new_type"], initial_type)
                    event.update(version=editor.version, fields=editor.fields)
            yield event


def _rebase_differences(findings: Iterator[dict], healed_types: TypePairs) -> TypePairs:
    """Rebase a batch's schema differences from the initial contract onto the current one.

    ``healed_types`` holds the differences for a batch that still matches the initial contract.
    """
    type_pairs = dict(healed_types)
    for row in findings:
        if row["subject"] is None:
            continue
        row_types = {row["subject"]: (row["old_type"], row["new_type"])}
        if row["new_name"] != row["subject"]:
            field_type = row["old_type"]
            row_types = {
                row["subject"]: (field_type, None),
                row["new_name"]: (None, field_type),
            }
        for name, (declared, observed) in row_types.items():
            type_pairs[name] = (
                healed_types[name][0] if name in healed_types else declared,
                observed,
            )
    return type_pairs


def _classify(type_pairs: TypePairs) -> Iterator[dict]:
    """Yield one batch's drift events, using the same rules as ``comparison.classify_drift``."""
    events = []
    unmatched_by_type = defaultdict(lambda: ([], []))
    for name, (old, new) in type_pairs.items():
        if old is None or new is None:
            dropped, added = unmatched_by_type[new if old is None else old]
            (added if old is None else dropped).append(name)
        elif old != new:
            events.append(("type_change", name, name, old, new))
    for field_type, (dropped, added) in unmatched_by_type.items():
        if len(dropped) == len(added) == 1:
            label = RENAME_SEPARATOR.join(dropped + added)
            events.append(("column_rename", dropped[0], label, field_type, field_type))
        else:
            events += [
                ("dropped_column", name, name, field_type, None) for name in dropped
            ]
            events += [("new_column", name, name, None, field_type) for name in added]
    events.sort(key=lambda event: (DRIFT_TYPES.index(event[0]), event[1]))
    for event_seq, (drift_type, _, label, old, new) in enumerate(events, start=1):
        yield {
            "event_seq": event_seq,
            "drift_type": drift_type,
            "field_name": label,
            "old_type": old,
            "new_type": new,
            "severity": SEVERITY_BY_TYPE_CHANGE.get(
                (old, new), SEVERITY_BY_DRIFT_TYPE[drift_type]
            ),
        }
