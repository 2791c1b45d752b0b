"""Reference implementations of the drift resolution and decision log queries."""

from datetime import timedelta
from types import SimpleNamespace

from tests.brute_force.contracts import (
    EMAIL_PATTERN,
    ContractHealer,
    sort_by_received_at,
    register_vendors,
)
from tests.brute_force.terms import (
    RENAME_SEPARATOR,
    DRIFT_TYPES,
    parse_contract_fields,
    distinct,
    group_by,
    matches,
    newest,
    parse,
    get_time_range,
    string,
)


def get_valid_drift_messages(tables):
    messages = []
    for m in distinct(tables.rows("drift_messages")):
        text = m.data.decode("utf-8", "replace")
        if text.encode() == m.data and isinstance(data := parse(text), dict):
            for key in ("vendor_id", "drift_type", "field_name"):
                setattr(m, key, string(data.get(key), "unknown"))
            m.old_type, m.new_type = (
                string(data.get(k)) or None for k in ("old_type", "new_type")
            )
            m.severity = string(data.get("severity"))
            m.is_safe = data.get("is_safe_to_auto_heal") is True
            messages.append(m)
    return sorted(messages, key=lambda m: (m.published_at, m.message_id))


def parse_reply(reply):
    text = (reply or "").strip()
    if text.startswith("```"):
        text = text[3:].partition("```")[0].removeprefix("json").strip()
    parsed = parse(text)
    if isinstance(parsed, dict) and isinstance(
        decision := parsed.get("decision", "ESCALATE"), str
    ):
        return (
            True,
            decision.upper(),
            string(parsed.get("reasoning"), "No reasoning provided."),
        )
    return (
        False,
        "ESCALATE",
        "Failed to parse LLM response — defaulting to ESCALATE. Raw: " + text,
    )


def parse_agent_replies(tables):
    for row in tables.rows("agent_replies"):
        parsed = parse_reply(row.reply)
        route = "auto_heal" if parsed[1] == "AUTO_HEAL" else "escalate"
        yield row.reply_id, row.message_id, *parsed, route


def group_replies_by_message(tables):
    sorted_replies = sorted(
        tables.rows("agent_replies"), key=lambda r: (r.replied_at, r.reply_id)
    )
    return group_by(sorted_replies, lambda reply: reply.message_id)


def iter_messages_with_decisions(tables):
    first_replies = {
        key: replies[0].reply
        for key, replies in group_replies_by_message(tables).items()
    }
    for m in get_valid_drift_messages(tables):
        _, decision, m.reasoning = parse_reply(first_replies.get(m.message_id))
        m.heals = decision == "AUTO_HEAL"
        yield m


def resolve_drift(tables):
    for m in iter_messages_with_decisions(tables):
        heal_outcome = ("LOW", "AUTO_HEALED", m.reasoning)
        default_severity, *resolution = (
            heal_outcome
            if m.heals
            else (
                "HIGH",
                "PENDING_APPROVAL",
                f"ESCALATED: {m.reasoning}",
            )
        )
        drift = (m.drift_type, m.published_at, m.field_name, m.old_type, m.new_type)
        yield m.message_id, m.vendor_id, *drift, string(
            m.severity, default_severity
        ), *resolution


def stream_resolve_drift(tables):
    return resolve_drift(tables)


def auto_heal_contracts(tables):
    healer = ContractHealer(tables)
    for m in iter_messages_with_decisions(tables):
        if m.heals:
            yield m.message_id, m.vendor_id, m.drift_type, m.field_name, *healer.apply(
                m.vendor_id, m
            )


def decide_by_rules(tables):
    for vendor, messages in group_by(
        get_valid_drift_messages(tables), lambda m: m.vendor_id
    ).items():
        timeline = [
            (e.detected_at, 0, e.event_id, e)
            for e in tables.log_by_vendor.get(vendor, [])
        ]
        timeline += [(m.published_at, 1, m.message_id, m) for m in messages]
        field_history = []
        for _, is_message, _, m in sorted(timeline):
            if is_message:
                change = (m.drift_type, m.old_type, m.new_type)
                is_widening = change in [
                    ("type_change", "INT", target) for target in ("BIGINT", "STRING")
                ]
                reasons = {
                    "high_severity": m.severity == "HIGH",
                    "rename": m.drift_type == "column_rename",
                    "unsafe": not m.is_safe,
                    "not_low": m.severity != "LOW" and not is_widening,
                    "repeat": m.field_name in field_history[-5:],
                }
                reason = next(
                    (name for name, applies in reasons.items() if applies), "safe"
                )
                decision = "AUTO_HEAL" if reason == "safe" else "ESCALATE"
                yield m.message_id, vendor, m.field_name, reasons[
                    "repeat"
                ], reason, decision
            field_history.append(m.field_name)


def stream_decide_by_rules(tables):
    for *row, decision in decide_by_rules(tables):
        yield *row, "AUTO_HEALED" if decision == "AUTO_HEAL" else "PENDING_APPROVAL"


def agent_rule_audit(tables):
    reasons = {row[0]: row[4] for row in decide_by_rules(tables)}
    for m in iter_messages_with_decisions(tables):
        reason = reasons[m.message_id]
        is_destructive = m.drift_type == "dropped_column" or reason in (
            "high_severity",
            "rename",
        )
        finding = (
            "cautious"
            if not m.heals
            else "destructive" if is_destructive else "lenient"
        )
        if m.heals != (reason == "safe"):
            yield m.message_id, m.vendor_id, m.drift_type, m.field_name, reason, finding


def agent_context(tables):
    for m in get_valid_drift_messages(tables):
        events = tables.log_by_vendor.get(m.vendor_id, [])
        history = [e for e in reversed(events) if e.detected_at < m.published_at][:5]
        contract = (None, None)
        if fields := tables.contracts.get(m.vendor_id):
            contract = (tables.active_rows[m.vendor_id].version, len(fields))
        same_field_count = sum(e.field_name == m.field_name for e in history)
        yield m.message_id, m.vendor_id, m.field_name, *contract, [
            e.event_id for e in history
        ], same_field_count


def resolve_approval_requests(tables):
    pending = {
        e.event_id: e for e in tables.log if e.resolution_status == "PENDING_APPROVAL"
    }
    for request in sort_by_received_at(tables.rows("approval_requests")):
        is_valid = request.approved is not None and matches(
            EMAIL_PATTERN, request.approved_by
        )
        if is_valid and (e := pending.pop(request.event_id, None)):
            types = {"old_type": e.old_type or None, "new_type": e.new_type or None}
            yield request, SimpleNamespace(**vars(e) | types)


def apply_approved_drift(tables):
    healer = ContractHealer(tables)
    for request, e in resolve_approval_requests(tables):
        if request.approved:
            yield e.event_id, e.vendor_id, e.drift_type, e.field_name, *healer.apply(
                e.vendor_id, e
            )


def maintain_shared_registry(tables):
    def read_requests(table):
        return [(r.received_at, r.request_id, r) for r in tables.rows(table)]

    approved = [
        (r.received_at, r.request_id, e)
        for r, e in resolve_approval_requests(tables)
        if r.approved
    ]
    sources = {
        "register": read_requests("registration_requests"),
        "heal": read_requests("heal_requests"),
        "auto_heal": [
            (m.published_at, m.message_id, m)
            for m in iter_messages_with_decisions(tables)
            if m.heals
        ],
        "approval": approved,
    }
    timeline = sorted(
        (timestamp, rank, request_id, source, request)
        for rank, source in enumerate(sources)
        for timestamp, request_id, request in sources[source]
    )
    registrations = {row[0]: row[1:4] for row in register_vendors(tables)}
    healer = ContractHealer(tables)
    rows = []
    latest_by_vendor = {}
    for timestamp, _, request_id, source, request in timeline:
        if source != "register":
            vendor, status, version = request.vendor_id, *healer.apply(
                request.vendor_id, request
            )
        else:
            vendor, status, version = registrations[request_id]
            if status == 201:
                entries = parse(request.body)["fields"]
                healer.contracts[vendor] = SimpleNamespace(
                    version=version, entries=entries
                )
        rows.append(
            [source, request_id, timestamp, vendor, status, version, None, None, None]
        )
        if version:
            entries = healer.contracts[vendor].entries
            names_and_types = (
                [entry[key] for entry in entries] for key in ("name", "field_type")
            )
            rows[-1][-3:], latest_by_vendor[vendor] = [
                *names_and_types,
                "DEPRECATED",
            ], rows[-1]
    for row in latest_by_vendor.values():
        row[-1] = "ACTIVE"
    return rows


def stream_shared_drift_log(tables):
    decisions = {
        e.event_id: request for request, e in resolve_approval_requests(tables)
    }
    for e in tables.rows("drift_events"):
        event_id, *values = vars(e).values()
        if r := decisions.get(event_id):
            status = "APPROVED" if r.approved else "REJECTED"
            reasoning = f"Human decision: {status}"
            values[-5:] = status, reasoning, r.approved_by, r.notes or "", r.received_at
        yield "stored", event_id, *values
    for message_id, *values in resolve_drift(tables):
        yield "resolver", str(message_id), *values, None, None, None


def stream_drift_alerts(tables):
    messages_by_drift = group_by(
        get_valid_drift_messages(tables),
        lambda m: (m.vendor_id, m.drift_type, m.field_name),
    )
    for drift_key, messages in messages_by_drift.items():
        alerts = []
        for m in messages:
            if not alerts or m.published_at - alerts[-1][-1].published_at > timedelta(
                hours=1
            ):
                alerts.append([])
            alerts[-1].append(m)
        for alert in alerts:
            yield *drift_key, *get_time_range(alert), len(alert), any(
                m.severity == "HIGH" for m in alert
            )


def stream_reply_timeouts(tables):
    replies = group_replies_by_message(tables)
    for m in get_valid_drift_messages(tables):
        latencies = [
            (r.reply_id, r.replied_at - m.published_at)
            for r in replies.get(m.message_id, [])
        ]
        on_time_replies = [
            (False, reply_id, latency // timedelta(milliseconds=1))
            for reply_id, latency in latencies
            if timedelta(0) <= latency <= timedelta(seconds=60)
        ]
        yield m.message_id, m.vendor_id, m.published_at, *(
            on_time_replies + [(True, None, None)]
        )[0]


def get_affected_field(event):
    is_rename = event.drift_type == "column_rename"
    return (
        event.field_name.partition(RENAME_SEPARATOR)[0]
        if is_rename
        else event.field_name
    )


def drift_contract_as_of(tables):
    for e in tables.log:
        rows = [
            row
            for row in tables.registry.get(e.vendor_id, [])
            if row.status in ("ACTIVE", "DEPRECATED") and row.created_at
            if row.created_at <= e.detected_at
        ]
        effective_contract = (None, None, None)
        if rows:
            row = newest(max(group_by(rows, lambda row: row.created_at).items())[1])
            field = (parse_contract_fields(row.contract_json) or {}).get(
                get_affected_field(e)
            )
            effective_contract = (row.version, row.created_at, field and field.type)
        yield e.event_id, e.vendor_id, e.field_name, *effective_contract


def unapplied_heals(tables):
    seen_keys = set()
    for e in reversed(tables.log):
        is_rename = e.drift_type == "column_rename"
        names = e.field_name.split(RENAME_SEPARATOR) if is_rename else [e.field_name]
        is_accepted = e.resolution_status in ("AUTO_HEALED", "APPROVED")
        if (
            not is_accepted
            or e.drift_type not in DRIFT_TYPES
            or len(names) != 1 + is_rename
        ):
            continue
        affected_keys = {(e.vendor_id, name) for name in names}
        fields = tables.contracts.get(e.vendor_id, {})
        removes_field = is_rename or e.drift_type == "dropped_column"
        field = fields.get(names[-1])
        should_check_type = not removes_field and field and e.new_type is not None
        problems = {
            "no_contract": not fields,
            "still_present": removes_field and names[0] in fields,
            "field_missing": e.drift_type != "dropped_column" and not field,
            "type_differs": should_check_type and e.new_type.upper() != field.type,
        }
        problem = next((name for name, applies in problems.items() if applies), None)
        if problem and not affected_keys & seen_keys:
            yield e.event_id, e.vendor_id, e.drift_type, e.field_name, e.resolution_status, problem
        seen_keys |= affected_keys


def downstream_impact(tables):
    lineage = group_by(
        tables.rows("consumer_fields"), lambda row: (row.source_id, row.source_field)
    )
    pending = [e for e in tables.log if e.resolution_status == "PENDING_APPROVAL"]
    for root in {
        (e.vendor_id, get_affected_field(e))
        for e in pending
        if e.drift_type in DRIFT_TYPES[:3]
    }:
        consumers, visited, frontier, hops = {}, set(), {root}, 0
        while frontier:
            visited, hops = visited | frontier, hops + 1
            rows = [row for field in frontier for row in lineage.get(field, [])]
            consumers = {row.consumer_id: hops for row in rows} | consumers
            frontier = {(row.consumer_id, row.output_field) for row in rows} - visited
        yield from ((*root, consumer, hops) for consumer, hops in consumers.items())
