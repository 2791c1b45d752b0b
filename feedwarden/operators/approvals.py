"""Apply manual decisions to escalated drift. The earliest valid request resolves a pending event."""

from pyspark.sql import DataFrame

from feedwarden.functions.text import is_email
from feedwarden.operators.frames import get_first_per_key, project, with_columns
from feedwarden.operators.requests import change_requests
from feedwarden.operators.skew import skew_aware_join
from feedwarden.scratch import materialize
from feedwarden.sources.tables import DRIFT_LOG

IS_VALID_REQUEST = f"(approved IS NOT NULL AND {is_email('approved_by')})"

_IS_PENDING = "resolution_status = 'PENDING_APPROVAL'"
_NEW_STATUS = "IF(approved, 'APPROVED', 'REJECTED')"

# Column updates that a decision applies to the event's drift log row.
_DECISION_UPDATES = {
    "resolution_status": _NEW_STATUS,
    "agent_verdict": f"concat('Human decision: ', {_NEW_STATUS})",
    "approved_by": "decided_by",
    "approval_notes": "coalesce(notes, '')",
    "healed_at": "received_at",
}


def get_earliest_decisions(requests: DataFrame) -> DataFrame:
    """Return the earliest valid request per event, including unknown events. Supports streaming."""
    valid_requests = requests.filter(IS_VALID_REQUEST).withColumnRenamed(
        "approved_by", "decided_by"
    )
    return get_first_per_key(
        valid_requests, ["event_id"], ["received_at", "request_id"]
    )


def settled_events(decisions: DataFrame, log: DataFrame) -> DataFrame:
    """Apply decisions to pending events and return the updated rows with their ``request_id``."""
    resolved = with_columns(
        log.filter(_IS_PENDING).join(decisions, "event_id"), **_DECISION_UPDATES
    )
    return resolved.selectExpr(*DRIFT_LOG.columns, "request_id")


def apply_decisions_with_late_arrivals(
    decisions: DataFrame, events: DataFrame
) -> DataFrame:
    """Like :func:`settled_events`, for a live log that tracks which request resolved each event.

    A late-arriving decision replaces the recorded one if it was made earlier.
    """
    updatable = events.filter(f"{_IS_PENDING} OR request_id IS NOT NULL")
    matched = updatable.withColumnRenamed("request_id", "holder").join(
        decisions, "event_id"
    )
    is_earlier = (
        "received_at < healed_at OR received_at = healed_at AND request_id < holder"
    )
    resolved = with_columns(
        matched.filter(f"holder IS NULL OR {is_earlier}"), **_DECISION_UPDATES
    )
    return resolved.selectExpr(*events.columns)


def merge_decisions(decisions: DataFrame, log: DataFrame) -> DataFrame:
    """Return the full log with the decisions merged into its pending events."""
    should_update = f"{_IS_PENDING} AND request_id IS NOT NULL"
    merged = with_columns(
        log.join(decisions, "event_id", "left"),
        **{
            column: f"IF({should_update}, {value}, {column})"
            for column, value in _DECISION_UPDATES.items()
        },
    )
    return merged.selectExpr(*DRIFT_LOG.columns)


def build_approval_responses(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Add a ``status_code`` to each request and, for 200, the event's ``new_status``.

    422 means an invalid request, 404 an unknown event, and 409 an already resolved event.
    """
    earliest_requests = project(
        get_earliest_decisions(requests), "event_id", winner="request_id"
    )
    target_events = materialize(
        earliest_requests.join(log.select("event_id", "resolution_status"), "event_id")
    )
    status_code = f"""CASE
        WHEN NOT {IS_VALID_REQUEST} THEN 422
        WHEN winner IS NULL THEN 404
        WHEN request_id = winner AND {_IS_PENDING} THEN 200
        ELSE 409
    END"""
    joined = skew_aware_join(
        requests, target_events, ["event_id"], "left", spread_by="request_id"
    )
    responses = project(joined, *requests.columns, status_code=status_code)
    return with_columns(
        responses, new_status=f"IF(status_code = 200, {_NEW_STATUS}, NULL)"
    )


def to_change_requests(resolved_events: DataFrame) -> DataFrame:
    """Convert newly approved events to change requests, sequenced in approval order."""
    approved = with_columns(
        resolved_events.filter("resolution_status = 'APPROVED'"),
        old_type="nullif(old_type, '')",
        new_type="nullif(new_type, '')",
    )
    return change_requests(
        approved, "approval", key="event_id", at="healed_at", seq="request_id"
    )
