"""Reference implementations of the queries that compare the feed with vendor contracts."""

import json
from collections import Counter, defaultdict
from itertools import groupby

from tests.brute_force.contracts import FORMER_NAME_KEY, ContractHealer, healed
from tests.brute_force.terms import (
    NUMERIC_TYPES,
    comparable_text,
    diff_schemas,
    parse_contract_fields,
    distinct,
    group_by,
    infer_schema,
    get_time_range,
    get_field_types,
    value_type,
)


def iter_detected_events(tables):
    for batch, events in tables.detected.items():
        yield from ((batch, event) for event in events)


def detect_drift(tables):
    for batch, e in iter_detected_events(tables):
        yield *batch, e.seq, *e.values, e.severity == "LOW"


def stream_detect_drift(tables):
    for row in detect_drift(tables):
        yield *row, get_time_range(tables.batches[row[:2]])[1]


def split_into_pulls(tables, pull_size):
    pulls = defaultdict(list)
    for offset, m in enumerate(tables.deliveries):
        if not m.reason:
            pulls[offset // pull_size + 1, m.vendor].append(m)
    return pulls


def detect_drift_per_pull(tables, pull_size=1000):
    for pull, events in tables.detect(split_into_pulls(tables, pull_size)).items():
        yield from ((*pull, e.seq, *e.values, e.severity == "LOW") for e in events)


def drift_reports(tables):
    for batch, events in tables.detected.items():
        severities = [e.severity for e in events]
        max_severity = max(
            severities, key=["LOW", "MEDIUM", "HIGH"].index, default=None
        )
        batch_info = (tables.active_rows[batch[1]].version, len(tables.batches[batch]))
        names = [e.field_name for e in events]
        yield *batch, *batch_info, bool(events), len(events), severities.count(
            "LOW"
        ), max_severity, names


def nullability_drift(tables):
    for batch, messages in tables.batches.items():
        for name, field in tables.contracts.get(batch[1], {}).items():
            if field.nullable and all(
                m.payload.get(name) is not None for m in messages
            ):
                event = ("type_change", "NULLABLE", "REQUIRED", "HIGH", False)
                yield *batch, name, *event, len(messages)


def detect_drift_with_nullability(tables):
    nullability_changes = group_by(nullability_drift(tables), lambda row: row[:2])
    for batch, events in tables.detected.items():
        changes = [e.values for e in events if e.drift_type == "type_change"]
        changes += [
            (row[3], row[2], *row[4:7]) for row in nullability_changes.get(batch, [])
        ]
        changes.sort(key=lambda change: change[1])
        changes += [e.values for e in events if e.drift_type != "type_change"]
        for seq, change in enumerate(changes, 1):
            yield *batch, seq, *change, change[-1] == "LOW"


def unknown_vendors(tables):
    for vendor, messages in tables.by_vendor.items():
        if vendor not in tables.contracts:
            reason = "inactive" if vendor in tables.registry else "unregistered"
            reason = "unreadable" if vendor in tables.active_rows else reason
            yield vendor, reason, len(messages), *get_time_range(messages)


def drift_episodes(tables):
    for vendor, batches in group_by(tables.detected, lambda batch: batch[1]).items():
        drifts_by_day = {
            day: [e.values for e in tables.detected[day, vendor]] for day, _ in batches
        }
        for drift in {drift for drifts in drifts_by_day.values() for drift in drifts}:
            for is_present, days in groupby(
                drifts_by_day, lambda day, drift=drift: drift in drifts_by_day[day]
            ):
                days = list(days)
                if is_present:
                    is_ongoing = days[-1] == max(drifts_by_day)
                    yield vendor, *drift[:2], days[0], days[-1], *drift[2:], len(
                        days
                    ), is_ongoing


def misfits(declared, value):
    compatible_types = {
        "INT": ["INT"],
        "BIGINT": ["INT", "BIGINT"],
        "BOOLEAN": ["BOOLEAN"],
    }
    compatible_types |= dict.fromkeys(["FLOAT", "DOUBLE", "NUMERIC"], NUMERIC_TYPES)
    compatible_types |= dict.fromkeys(["TIMESTAMP", "DATE"], ["TIMESTAMP"])
    return (
        value is not None
        and declared in compatible_types
        and value_type(value) not in compatible_types[declared]
    )


def drift_evidence(tables):
    for batch, e in iter_detected_events(tables):
        messages = distinct(tables.batches[batch])
        violations = [m for m in messages if e.field_name in m.payload]
        if e.drift_type == "type_change":
            violations = [
                m for m in violations if misfits(e.old_type, m.payload[e.field_name])
            ]
        elif e.drift_type != "new_column":
            continue
        first_seen = (
            (violations[0].message_id, violations[0].published_at)
            if violations
            else (None, None)
        )
        is_outlier = len(violations) == 1 and len(messages) > 1
        yield *batch, e.field_name, e.drift_type, len(messages), len(
            violations
        ), *first_seen, is_outlier


def consumer_aware_severity(tables):
    lineage = group_by(
        tables.rows("consumer_fields"), lambda row: (row.source_id, row.source_field)
    )
    for batch, e in iter_detected_events(tables):
        consumers = {row.consumer_id for row in lineage.get((batch[1], e.subject), [])}
        adjusted_severity = (
            "LOW" if e.drift_type == "dropped_column" and not consumers else e.severity
        )
        yield *batch, e.seq, e.drift_type, e.field_name, e.severity, len(
            consumers
        ), adjusted_severity


def planned_migration_match(tables):
    sorted_plans = sorted(
        tables.rows("planned_migrations"), key=lambda p: (p.announced_at, p.plan_id)
    )
    plans = group_by(sorted_plans, lambda p: (p.vendor_id, p.drift_type, p.field_name))
    for (day, vendor), e in iter_detected_events(tables):
        matching_plans = [
            p
            for p in plans.get((vendor, e.drift_type, e.field_name), [])
            if p.new_type in (None, e.new_type) and p.announced_at.date() <= day
        ]
        active_plans = [
            p
            for p in matching_plans
            if (p.starts_on or day) <= day <= (p.ends_on or day)
        ]
        match_status = (
            "planned"
            if active_plans
            else "off_schedule" if matching_plans else "surprise"
        )
        plan_id = (
            (active_plans or matching_plans)[-1].plan_id if matching_plans else None
        )
        yield day, vendor, e.seq, e.drift_type, e.field_name, match_status, plan_id


def rename_candidates_by_value(tables):
    def get_distinct_values(vendor, name):
        return {
            comparable_text(m.payload.get(name)) for m in tables.by_vendor[vendor]
        } - {None}

    candidates = defaultdict(set)
    for batch, e in iter_detected_events(tables):
        for other in tables.detected[batch] if e.drift_type == "dropped_column" else ():
            if other.drift_type == "new_column" and other.new_type == e.old_type:
                candidates[batch[1], e.field_name].add(other.field_name)
    for (vendor, old_name), new_names in candidates.items():
        old, scores = get_distinct_values(vendor, old_name), []
        for new_name in sorted(new_names):
            new = get_distinct_values(vendor, new_name)
            scores.append(
                (new_name, len(old & new), len(old & new) / max(len(old | new), 1))
            )
        best = max(scores, key=lambda score: score[2])
        yield from (
            (vendor, old_name, *score, score is best and best[2] > 0)
            for score in scores
        )


def broken_rules(message, fields):
    violations = {
        name: "undeclared_field" for name in message.payload if name not in fields
    }
    for name, field in fields.items():
        value = message.payload.get(name)
        if value is None and not field.nullable:
            violations[name] = "missing_required"
        elif misfits(field.type, value):
            violations[name] = "wrong_type"
    return violations


def bad_fields(message, fields):
    return sorted(name for name in broken_rules(message, fields) if name in fields)


def contract_violations(tables):
    violations = defaultdict(list)
    for m in distinct(tables.valid):
        if m.vendor in tables.contracts:
            for name, rule in broken_rules(m, tables.contracts[m.vendor]).items():
                violations[m.day, m.vendor, name, rule].append(m)
    return [
        (*key, len(messages), get_time_range(messages)[0])
        for key, messages in violations.items()
    ]


def ingest_conformed_records(tables):
    for m in distinct(tables.deliveries):
        if m.reason:
            yield m.message_id, None, "dead_letter", None, None, None
        elif m.vendor not in tables.contracts:
            yield m.message_id, m.vendor, "no_contract", None, None, None
        else:
            fields = tables.contracts[m.vendor]
            version = tables.active_rows[m.vendor].version
            invalid = bad_fields(m, fields)
            undeclared = sorted(m.payload.keys() - fields.keys())
            yield m.message_id, m.vendor, (
                "quarantined" if invalid else "accepted"
            ), version, invalid, undeclared


def replay_after_heal(tables):
    for vendor, contract in healed(tables)[1].items():
        schemas = (
            tables.contracts[vendor],
            parse_contract_fields(
                json.dumps(contract.entries, default=str, skipkeys=True)
            ),
        )
        messages = distinct(tables.by_vendor.get(vendor, []))
        outcomes = Counter(
            tuple(bool(bad_fields(m, fields)) for fields in schemas) for m in messages
        )
        counts = (
            outcomes[False, False],
            outcomes[True, False],
            outcomes[False, True],
            outcomes[True, True],
        )
        yield vendor, tables.active_rows[vendor].version, contract.version, *counts


def replay_healing_loop(tables, batches, contracts_evolve):
    healer = ContractHealer(tables)
    schemas = {
        vendor: get_field_types(fields) for vendor, fields in tables.contracts.items()
    }
    history = {
        v: [e.field_name for e in tables.log_by_vendor.get(v, [])] for v in schemas
    }
    for day, vendor in tables.detect(batches):
        for e in diff_schemas(schemas[vendor], infer_schema(batches[day, vendor])):
            is_repeat = e.field_name in history[vendor][-5:]
            history[vendor].append(e.field_name)
            outcome = ("PENDING_APPROVAL", None, None)
            if e.severity == "LOW" and not is_repeat:
                outcome = ("AUTO_HEALED", *healer.apply(vendor, e))
            if outcome[1] == 200 and contracts_evolve:
                schemas[vendor] = {
                    f["name"]: f["field_type"] for f in healer.contracts[vendor].entries
                }
            yield day, vendor, e.seq, *e.values, is_repeat, *outcome


def detect_resolve_heal(tables):
    return replay_healing_loop(tables, tables.batches, contracts_evolve=False)


def self_healing_replay(tables):
    return replay_healing_loop(tables, tables.batches, contracts_evolve=True)


def stream_heal_loop(tables, pull_size=1000):
    return replay_healing_loop(
        tables, split_into_pulls(tables, pull_size), contracts_evolve=True
    )


def iter_backfilled_records(tables):
    """Yield the conformed record, rescued values and output row for each backfilled message."""
    contracts = healed(tables)[1]
    for m in distinct(tables.valid):
        if m.vendor in contracts:
            record, source_keys, type_mismatches = {}, {}, []
            for entry in contracts[m.vendor].entries:
                name = entry["name"]
                present_keys = [
                    key
                    for key in (name, *entry.get(FORMER_NAME_KEY, ()))
                    if key in m.payload
                ]
                source_keys |= dict(zip([name], present_keys))
                record[name] = m.payload[present_keys[0]] if present_keys else None
                if misfits(entry["field_type"], record[name]):
                    record[name] = None
                    type_mismatches.append(name)
            unmapped = sorted(m.payload.keys() - source_keys.values())
            rescued_values = {
                key: m.payload[key]
                for key in [*unmapped, *map(source_keys.get, type_mismatches)]
            }
            field_lists = (
                sorted(name for name in source_keys if source_keys[name] != name),
                sorted(type_mismatches),
                unmapped,
            )
            yield record, rescued_values, (
                m.message_id,
                m.vendor,
                contracts[m.vendor].version,
                *field_lists,
            )


def backfill_healed_records(tables):
    return [row for _, _, row in iter_backfilled_records(tables)]


def build_run_audit(tables):
    decisions = group_by(detect_resolve_heal(tables), lambda row: row[:2])
    for (day, vendor), rows in group_by(
        tables.deliveries, lambda m: (m.day, m.vendor)
    ).items():
        statuses = {row[-3] for row in decisions.get((day, vendor), [])}
        version = (
            tables.active_rows[vendor].version if vendor in tables.contracts else None
        )
        flags = (
            bool(statuses),
            "AUTO_HEALED" in statuses,
            "PENDING_APPROVAL" in statuses,
        )
        counts = (len(rows), sum(bool(m.reason) for m in rows))
        yield day, vendor, get_time_range(rows)[0], *counts, version, *flags
