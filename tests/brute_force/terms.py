"""Shared helpers for the brute-force references: messages, value types, contracts, schema diffs."""

import json
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from functools import cached_property
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq

RENAME_SEPARATOR = " → "
CONTRACT_TYPES = (
    "INT BIGINT FLOAT DOUBLE STRING BOOLEAN TIMESTAMP DATE BYTES NUMERIC".split()
)
DRIFT_TYPES = ["type_change", "column_rename", "dropped_column", "new_column"]
NUMERIC_TYPES = ["INT", "BIGINT", "DOUBLE"]
INVALID_JSON = object()


class JsonNumber:
    """A JSON number that preserves its source text."""

    def __init__(self, text):
        self.text = text
        self.whole = int(text) if re.fullmatch(r"-?\d+", text) else None


def parse(text):
    def reject_constant(name):
        raise ValueError(name)

    try:
        return json.loads(
            text,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=reject_constant,
        )
    except (ValueError, TypeError):
        return INVALID_JSON


def matches(pattern, value):
    return isinstance(value, str) and re.fullmatch(pattern, value, re.ASCII) is not None


def is_valid_version(value):
    return matches(r"\d+\.\d+\.\d+", value)


def is_valid_field_name(value):
    return matches(r"[a-z][a-z0-9_]*", value) and len(value) <= 128


def string(value, default=None):
    return value if isinstance(value, str) else default


def value_type(value):
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "BOOLEAN"
    if isinstance(value, JsonNumber):
        if value.whole is None:
            return "DOUBLE"
        if -(2**31) <= value.whole < 2**31:
            return "INT"
        return "BIGINT" if -(2**63) <= value.whole < 2**63 else "STRING"
    pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)?)?\n?"
    return "TIMESTAMP" if matches(pattern, value) else "STRING"


def infer_common_type(values):
    types = {value_type(value) for value in values} - {"NULL"}
    if len(types) == 1:
        return types.pop()
    return (
        max(types, key=NUMERIC_TYPES.index)
        if types and types <= set(NUMERIC_TYPES)
        else "STRING"
    )


def comparable_text(value):
    return str(value.whole) if value_type(value) in ("INT", "BIGINT") else string(value)


def parse_timestamp(value):
    pattern = (
        r"(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d)(?:\.(\d+))?(?:Z|([+-])(\d\d):?(\d\d))?"
    )
    match = isinstance(value, str) and re.fullmatch(pattern, value, re.ASCII)
    if not match:
        return None
    date_time, fraction, sign, hours, minutes = match.groups("0")
    try:
        local = datetime(
            *map(int, re.split(r"\D", date_time)), int(fraction.ljust(6, "0")[:6]), UTC
        )
    except ValueError:
        return None
    if int(hours) > 23 or int(minutes) > 59:
        return None
    return local - timedelta(hours=int(hours), minutes=int(minutes)) * (
        -1 if sign == "-" else 1
    )


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def nulls_first_key(*values):
    return [(0,) if value is None else (1, value) for value in values]


def newest(rows):
    return max(
        rows, key=lambda row: nulls_first_key(row.updated_at, *vars(row).values())
    )


def parse_contract_entries(contract_json):
    entries = parse(contract_json)
    if not isinstance(entries, list) or not entries:
        return None
    for entry in entries:
        if not isinstance(entry, dict):
            return None
        if string(entry.get("name")) is None or string(entry.get("field_type")) is None:
            return None
    return entries


def parse_contract_fields(contract_json):
    entries = parse_contract_entries(contract_json)
    return entries and {
        entry["name"]: SimpleNamespace(
            position=position,
            type=entry["field_type"].upper(),
            nullable=entry.get("nullable") is not False,
            description=string(entry.get("description"), ""),
        )
        for position, entry in enumerate(entries, 1)
    }


def get_field_types(fields):
    return {name: field.type for name, field in fields.items()}


def broken_field_rules(entry):
    if not isinstance(entry, dict):
        return ["not_object"]
    description = entry.get("description", "")
    checks = {
        "bad_name": is_valid_field_name(entry.get("name")),
        "bad_type": entry.get("field_type") in CONTRACT_TYPES,
        "bad_nullable": isinstance(entry.get("nullable", True), bool),
        "bad_description": isinstance(description, str) and len(description) <= 512,
    }
    return [rule for rule, passed in checks.items() if not passed]


def group_values_by_field(messages):
    values = defaultdict(list)
    for message in messages:
        for name, value in message.payload.items():
            values[name].append(value)
    return values


def infer_schema(messages):
    return {
        name: infer_common_type(values)
        for name, values in group_values_by_field(messages).items()
    }


def diff_schemas(old, new):
    """Return the drift events between two name-to-type mappings, in report order."""
    events = []
    for name in sorted(old.keys() & new.keys()):
        change = f"{old[name]}>{new[name]}"
        if change in ("INT>BIGINT", "INT>STRING", "BIGINT>STRING", "FLOAT>DOUBLE"):
            severity = "LOW"
        elif re.fullmatch(
            "STRING>(INT|BIGINT|FLOAT|DOUBLE)|BIGINT>INT|DOUBLE>FLOAT", change
        ):
            severity = "HIGH"
        else:
            severity = "MEDIUM"
        if old[name] != new[name]:
            events.append(("type_change", name, old[name], new[name], severity, name))
    dropped = sorted(old.keys() - new.keys())
    added = sorted(new.keys() - old.keys())
    for name in list(dropped):
        candidates = [other for other in added if new[other] == old[name]]
        if (
            len(candidates) == 1
            and [old[other] for other in dropped].count(old[name]) == 1
        ):
            label = name + RENAME_SEPARATOR + candidates[0]
            events.append(
                ("column_rename", label, old[name], old[name], "MEDIUM", name)
            )
            dropped.remove(name)
            added.remove(candidates[0])
    events += [
        ("dropped_column", name, old[name], None, "HIGH", name) for name in dropped
    ]
    events += [("new_column", name, None, new[name], "LOW", name) for name in added]
    columns = [
        "drift_type",
        "field_name",
        "old_type",
        "new_type",
        "severity",
        "subject",
    ]
    return [
        SimpleNamespace(
            seq=seq, values=event[:5], **dict(zip(columns, event, strict=True))
        )
        for seq, event in enumerate(events, 1)
    ]


def parse_envelope(data):
    """Return a delivery's dead-letter reason (None if valid), vendor and envelope."""
    try:
        envelope = parse(data.decode("utf-8"))
    except UnicodeDecodeError:
        return "not_utf8", None, {}
    if not isinstance(envelope, dict):
        return "unparseable" if envelope is INVALID_JSON else "not_object", None, {}
    vendor = envelope.get("vendor_id")
    if isinstance(vendor, JsonNumber):
        vendor = vendor.text if float(vendor.text) else None
    vendor = "true" if vendor is True else string(vendor)
    if not vendor:
        return "no_vendor", None, {}
    if not isinstance(envelope.get("payload", {}), dict):
        return "bad_payload", vendor, {}
    return None, vendor, envelope


class Tables:
    """A folder's Parquet tables as lists of rows, with derived data cached across queries."""

    def __init__(self, folder):
        self.folder = Path(folder)

    def rows(self, table):
        records = pq.read_table(self.folder / f"{table}.parquet").to_pylist()
        return [SimpleNamespace(**record) for record in records]

    @cached_property
    def deliveries(self):
        rows = self.rows("feed_messages")
        for row in rows:
            row.reason, row.vendor, envelope = parse_envelope(row.data)
            row.day = row.published_at.date()
            row.payload = envelope.get("payload", {})
            row.schema_version = string(envelope.get("schema_version"))
            sequence = envelope.get("sequence")
            row.sequence = (
                sequence.whole if value_type(sequence) in ("INT", "BIGINT") else None
            )
            row.emitted_at = parse_timestamp(envelope.get("emitted_at"))
        return sorted(rows, key=lambda row: (row.published_at, row.message_id))

    @cached_property
    def valid(self):
        return [row for row in self.deliveries if row.reason is None]

    @cached_property
    def by_vendor(self):
        return group_by(self.valid, lambda row: row.vendor)

    @cached_property
    def batches(self):
        return group_by(self.valid, lambda row: (row.day, row.vendor))

    @cached_property
    def registry(self):
        return group_by(self.rows("vendor_contracts"), lambda row: row.vendor_id)

    @cached_property
    def active_rows(self):
        active = [
            row for row in self.rows("vendor_contracts") if row.status == "ACTIVE"
        ]
        return {
            vendor: newest(rows)
            for vendor, rows in group_by(active, lambda r: r.vendor_id).items()
        }

    @cached_property
    def contracts(self):
        fields_by_vendor = {
            vendor: parse_contract_fields(row.contract_json)
            for vendor, row in self.active_rows.items()
        }
        return {vendor: fields for vendor, fields in fields_by_vendor.items() if fields}

    @cached_property
    def detected(self):
        """Drift events for each compared batch, keyed by (day, vendor) and ordered by day."""
        return self.detect(self.batches)

    def detect(self, batches):
        return {
            key: diff_schemas(
                get_field_types(self.contracts[key[1]]), infer_schema(messages)
            )
            for key, messages in batches.items()
            if key[1] in self.contracts and infer_schema(messages)
        }

    @cached_property
    def log(self):
        return sorted(
            self.rows("drift_events"), key=lambda row: (row.detected_at, row.event_id)
        )

    @cached_property
    def log_by_vendor(self):
        return group_by(self.log, lambda row: row.vendor_id)


def distinct(deliveries):
    return list({row.message_id: row for row in deliveries}.values())


def get_time_range(messages):
    times = [message.published_at for message in messages]
    return min(times), max(times)
