"""Resolve drift messages using LLM replies or rule-based decisions."""

from pyspark.sql import DataFrame

from feedwarden.functions.text import (
    first_matching_label,
    quoted,
    deterministic_id,
    strip_whitespace,
)
from feedwarden.operators.documents import DOCUMENT, with_parsed_document
from feedwarden.operators.drift_log import to_log_rows
from feedwarden.operators.frames import (
    with_columns_no_pushdown,
    get_first_per_key,
    project,
    union_by_name,
    with_columns,
)
from feedwarden.operators.ordering import with_preceding
from feedwarden.operators.requests import change_requests
from feedwarden.operators.skew import skew_aware_join
from feedwarden.sources.tables import DRIFT_LOG
from feedwarden.vocabulary import HISTORY_LENGTH

# Fallback reasoning for replies that omit it or cannot be parsed.
NO_REASONING = "No reasoning provided."
UNPARSED_REASONING = "Failed to parse LLM response — defaulting to ESCALATE. Raw: "

# The first rule that blocks auto-healing regardless of history, or null if none applies.
ESCALATION_REASON = first_matching_label(
    {
        "high_severity": "severity = 'HIGH'",
        "rename": "drift_type = 'column_rename'",
        "unsafe": "NOT is_safe",
        "not_low": (
            "(severity = 'LOW' OR drift_type = 'type_change'"
            " AND old_type = 'INT' AND new_type IN ('BIGINT', 'STRING')) IS NOT TRUE"
        ),
    }
)

_CODE_FENCE = "```"


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse the raw ``reply`` text, adding ``parsed``, ``decision``, ``reasoning`` and ``route``.

    Strips the Markdown code fence that models often wrap around JSON. Anything other than a valid
    AUTO_HEAL is escalated, including IGNORE, so drift is never silently dropped.
    """
    trimmed = with_columns(replies, trimmed=strip_whitespace("coalesce(reply, '')"))
    fence_content = (
        f"regexp_replace(split_part(trimmed, '{_CODE_FENCE}', 2), r'\\Ajson', '')"
    )
    text = f"IF(startswith(trimmed, '{_CODE_FENCE}'), {strip_whitespace(fence_content)}, trimmed)"
    decision = DOCUMENT["decision"]
    reasoning = DOCUMENT["reasoning"]
    parsed_replies = with_columns_no_pushdown(
        with_parsed_document(trimmed, text),
        parsed=f"{DOCUMENT.is_object} AND NOT {decision.is_other_than('STRING')}",
        decision=f"coalesce(upper({decision.string}), 'ESCALATE')",
    )
    return project(
        parsed_replies,
        *replies.columns,
        "parsed",
        "decision",
        reasoning=(
            f"IF(parsed, coalesce({reasoning.string}, {quoted(NO_REASONING)}),"
            f" concat({quoted(UNPARSED_REASONING)}, json_text))"
        ),
        route="IF(decision = 'AUTO_HEAL', 'auto_heal', 'escalate')",
    )


def with_model_decision(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """Add ``model_heals`` and ``reasoning`` from each message's first reply; escalate if absent."""
    earliest = parse_replies(
        get_first_per_key(replies, ["message_id"], ["replied_at", "reply_id"])
    )
    joined = messages.join(
        earliest.select("message_id", "route", "reasoning"), "message_id", "left"
    )
    return with_columns(
        joined,
        model_heals="route <=> 'auto_heal'",
        reasoning=f"coalesce(reasoning, {quoted(UNPARSED_REASONING)})",
    ).drop("route")


def resolve_messages(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the model's decision on each valid message as a drift log row with ``message_id``."""
    return to_log_rows(
        with_model_decision(messages, replies),
        event_id=deterministic_id("message", "message_id"),
        detected_at="published_at",
        severity="coalesce(severity, IF(model_heals, 'LOW', 'HIGH'))",
        resolution_status="IF(model_heals, 'AUTO_HEALED', 'PENDING_APPROVAL')",
        agent_verdict="IF(model_heals, reasoning, concat('ESCALATED: ', reasoning))",
    ).selectExpr("message_id", *DRIFT_LOG.columns)


def get_auto_healed_changes(log_rows: DataFrame, seq: str) -> DataFrame:
    """Convert AUTO_HEALED rows to change requests, sequenced by detection time, then ``seq``."""
    healed = log_rows.filter("resolution_status = 'AUTO_HEALED'")
    return change_requests(
        healed, "auto_heal", key="event_id", at="detected_at", seq=seq
    )


def to_timeline_entries(log: DataFrame) -> DataFrame:
    """Project logged events to the timeline schema shared with messages."""
    return log.selectExpr(
        "vendor_id", "detected_at AS published_at", "event_id", "field_name"
    )


def with_escalation_reason(messages: DataFrame) -> DataFrame:
    """Select the rule inputs from valid messages and add the escalation reason as ``objection``."""
    columns = ["message_id", "published_at", "vendor_id", "drift_type", "field_name"]
    return project(messages, *columns, objection=ESCALATION_REASON)


def decide_on_timeline(timeline: DataFrame) -> DataFrame:
    """Return the timeline's messages with ``is_repeat``, ``reason`` and ``decision`` added.

    Logged events come first on timestamp ties because their null ``message_id`` sorts first.
    """
    order = ["published_at", "message_id", "event_id"]
    entries = with_preceding(
        timeline, ["vendor_id"], order, "field_name", HISTORY_LENGTH, "recent"
    )
    is_repeat = "array_contains(recent, field_name)"
    return with_columns(
        entries.filter("message_id IS NOT NULL"),
        is_repeat=is_repeat,
        reason=f"coalesce(objection, IF({is_repeat}, 'repeat', 'safe'))",
        decision=f"IF(objection IS NULL AND NOT {is_repeat}, 'AUTO_HEAL', 'ESCALATE')",
    ).drop("recent", "event_id")


def decide_by_rules(messages: DataFrame, log: DataFrame) -> DataFrame:
    """Apply the decision rules to valid messages, using the log and earlier messages as history."""
    return decide_on_timeline(
        union_by_name([with_escalation_reason(messages), to_timeline_entries(log)])
    )


def audit_model_decisions(decisions: DataFrame, replies: DataFrame) -> DataFrame:
    """Return messages where the model and the rules disagree, classified by risk."""
    finding = first_matching_label(
        {
            "cautious": "NOT model_heals",
            "destructive": "drift_type = 'dropped_column' OR reason IN ('high_severity', 'rename')",
        },
        otherwise="lenient",
    )
    return project(
        with_model_decision(decisions, replies).filter(
            "model_heals != (decision = 'AUTO_HEAL')"
        ),
        "message_id",
        "vendor_id",
        "drift_type",
        "field_name",
        rule_reason="reason",
        finding=finding,
    )


def with_logged_history(
    messages: DataFrame, log: DataFrame, *event_columns: str
) -> DataFrame:
    """Add ``history``: ``event_columns`` of the vendor's most recent prior events, newest first."""
    events = project(
        log,
        "vendor_id",
        "event_id",
        published_at="detected_at",
        event=f"struct({', '.join(event_columns)})",
    )
    # Messages sort before events with the same timestamp, which excludes those from their history.
    order = ["published_at", "event_id", "message_id"]
    timeline = with_preceding(
        union_by_name([messages, events]),
        ["vendor_id"],
        order,
        "event",
        HISTORY_LENGTH,
        "history",
    )
    return timeline.filter("message_id IS NOT NULL").drop("event", "event_id")


def build_decision_context(
    messages: DataFrame, contracts: DataFrame, log: DataFrame
) -> DataFrame:
    """Summarize each message's decision context: the vendor's contract and recent events."""
    message_keys = messages.select(
        "message_id", "published_at", "vendor_id", "field_name"
    )
    enriched = with_logged_history(message_keys, log, "event_id", "field_name")
    summaries = project(
        contracts,
        "vendor_id",
        contract_version="version",
        contract_field_count="size(fields)",
    )
    return project(
        skew_aware_join(
            enriched, summaries, ["vendor_id"], "left", spread_by="message_id"
        ),
        "message_id",
        "vendor_id",
        "field_name",
        "contract_version",
        "contract_field_count",
        history_event_ids="history.event_id",
        same_field_events="size(filter(history, past -> past.field_name = field_name))",
    )
