"""Generate small test tables covering the edge cases that the schemas allow.

All rows, malformed strings, email addresses and model replies are synthetic. Names and timestamps
are drawn from small pools, so ties, duplicates and collisions are common. The data is skewed: one
vendor accounts for about a third of every table.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from feedwarden.sources import tables
from tests.support import write_rows

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)
REGISTERED_VENDORS = ["hot", *(f"v{number}" for number in range(14)), "42", "true"]
VENDORS = [*REGISTERED_VENDORS, "newcomer", "new-2", "Upper", "hot "]
FIELD_NAMES = ["id", "amount", "city", "seen_at", "flag", "note", "zone", "rank"]
EDGE_CASE_FIELD_NAMES = [
    "",
    "ID",
    "größe",
    "😀",
    "￮",
    "a.b",
    'say "hi"',
    "x → y",
    "id\n",
    "n" * 129,
]
TYPES = [
    "INT",
    "INT",
    "BIGINT",
    "STRING",
    "STRING",
    "FLOAT",
    "DOUBLE",
    "BOOLEAN",
    "TIMESTAMP",
]
RARE_TYPES = ["DATE", "BYTES", "NUMERIC", "int", "VARCHAR", ""]
DRIFT_TYPES = ["type_change", "new_column", "dropped_column", "column_rename"]
VERSIONS = ["1.0.0", "1.0.1", "1.2.0", "1.9.0", "1.10.0", "2.0.0"]
EDGE_CASE_VERSIONS = [
    None,
    "01.2.0",
    "1.0",
    "v1.0.0",
    "1.0.0\n",
    "99999999999999999999.0.0",
]
VALID_EMAILS = ["ann@intake.example", "bo@intake.example"]
INVALID_EMAILS = [None, "", "ann", "a b@intake.example", "ann@intake", "a@b@c.example"]

# JSON literals keyed by expected type, including boundary values.
LITERALS = {
    "INT": ["0", "-0", "7", "8", "2147483647", "-2147483648"],
    "BIGINT": [
        "2147483648",
        "-2147483649",
        "9223372036854775807",
        "-9223372036854775808",
    ],
    "DOUBLE": [
        "7.0",
        "-0.5",
        "1e2",
        "1.5E-7",
        "2147483647.5",
        "10000000000000000000.0",
        "1e40",
    ],
    "BOOLEAN": ["true", "false"],
    "TIMESTAMP": [
        '"2024-99-99"',
        '"2024-01-15 10:30:00.5+0530"',
        '"2024-01-15T10:30:00Z\\n"',
    ],
    "STRING": [
        *(
            '"7"',
            '"8"',
            '""',
            '" x"',
            '"caf\\u00e9"',
            '"\\ud83d\\ude00"',
            '"2024-01-15\\r"',
        ),
        *(
            '"٢٠٢٤-01-15"',
            '"\\"' + "1" * 45 + '"',
            "9223372036854775808",
            "-" + "9" * 45,
        ),
        *(
            "{}",
            "[]",
            '{"a":{"b":[1,2.0,null]},"a.b":"x"}',
            '[[{"k":7.0}],[],null,{"k":1,"k":true}]',
        ),
        '{"d":' * 12 + "7.0" + "}" * 12,
    ],
}
MALFORMED_TEXTS = [
    "",
    " ",
    "{",
    "null",
    "[1]",
    "7",
    '"x"',
    "{'a': 1}",
    "{} x",
    "{}]",
    "{},{}",
    "﻿{}",
]
MALFORMED_BYTES = [
    b"\xff",
    b'{"vendor_id":"\xed\xa0\x80"}',
    *(text.encode() for text in MALFORMED_TEXTS),
]

# An invalid payload that is a registered vendor's only delivery on that day.
ISOLATED_INVALID_PAYLOAD_ROW = (
    9999,
    START_TIME - timedelta(days=1),
    None,
    None,
    b'{"vendor_id":"hot","payload":7}',
)


def write_tables(output_dir: Path, seed: int, density: float = 1) -> None:
    """Write all input tables to ``output_dir``; a low ``density`` leaves many groups sparse."""

    def scaled_range(count):
        return range(int(count * density))

    generator = _RowGenerator(seed)
    drift_log = [generator.logged_event(number) for number in scaled_range(500)]
    drift_messages = [generator.drift_message(number) for number in scaled_range(300)]
    rows_by_table = {
        tables.FEED: generator.with_copies(
            [*map(generator.delivery, scaled_range(1500)), ISOLATED_INVALID_PAYLOAD_ROW]
        ),
        tables.REGISTRY: generator.with_copies(generator.registry()),
        tables.CONTRACT_FILES: [
            generator.contract_file(number) for number in scaled_range(150)
        ],
        tables.REGISTRATION_REQUESTS: [
            generator.registration(number) for number in scaled_range(150)
        ],
        tables.HEAL_REQUESTS: [
            generator.heal_request(number) for number in scaled_range(600)
        ],
        tables.DRIFT_MESSAGES: generator.with_copies(drift_messages),
        tables.AGENT_REPLIES: [
            generator.reply(number, drift_messages) for number in scaled_range(500)
        ],
        tables.DRIFT_LOG: drift_log,
        tables.APPROVAL_REQUESTS: [
            generator.approval(number, drift_log) for number in scaled_range(400)
        ],
        tables.RUN_AUDIT: generator.with_copies(
            [generator.run() for _ in scaled_range(700)]
        ),
        tables.CONSUMER_FIELDS: generator.with_copies(generator.consumer_fields()),
        tables.PLANNED_MIGRATIONS: [
            generator.plan(number) for number in scaled_range(400)
        ],
        tables.PRODUCT_EVENTS: generator.with_copies(
            [generator.product_event() for _ in scaled_range(60)]
        ),
    }
    for table, rows in rows_by_table.items():
        generator.shuffle(rows)
        write_rows(table, rows, table.inside(output_dir))


class _RowGenerator(random.Random):
    def mostly(self, defaults, alternatives, alternative_rate=0.1):
        return self.choice(
            alternatives if self.random() < alternative_rate else defaults
        )

    def with_copies(self, rows):
        return (
            rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 5)
        )

    def vendor(self):
        return self.mostly(VENDORS, ["hot"], 0.3)

    def name(self, edge_case_rate=0.05):
        return self.mostly(FIELD_NAMES, EDGE_CASE_FIELD_NAMES, edge_case_rate)

    def moment(self, days=12):
        offset_seconds = self.choice(
            [0, 1, 3600, 3601, 7200, 10800.000001, 43200, 86399.999999]
        )
        return START_TIME + timedelta(days=self.randrange(days), seconds=offset_seconds)

    def damaged(self, record, error_rate):
        """Return a copy of the record with random fields dropped, nulled or given a wrong type."""
        retained = {
            key: value for key, value in record.items() if self.random() > error_rate
        }
        return {
            key: self.mostly([value], [None, 7, "true", []], error_rate)
            for key, value in retained.items()
        }

    def usual_schema(self, vendor):
        rng = random.Random(vendor)
        return {
            name: rng.choice(TYPES)
            for name in rng.sample(FIELD_NAMES, rng.choice([1, 3, 5, 6, 6]))
        }

    def payload(self, vendor, day):
        rng = random.Random(f"{vendor} {day // 3}")
        schema = {
            n: t for n, t in self.usual_schema(vendor).items() if rng.random() > 0.25
        }
        schema |= {
            rng.choice(FIELD_NAMES): rng.choice(TYPES) for _ in range(rng.randrange(4))
        }
        if self.random() < 0.03:
            schema[self.name(0.7)] = self.choice(TYPES)
        sparse_field = rng.choice(FIELD_NAMES)
        members = [
            f"{json.dumps(name, ensure_ascii=self.random() < 0.5)}:"
            + self.mostly(
                LITERALS.get(field_type, ["1.5"]),
                ["null"],
                0.8 if name == sparse_field else 0.02,
            )
            for name, field_type in schema.items()
        ]
        duplicates = [
            member.rpartition('":')[0] + '":true'
            for member in members[:1]
            if "{" not in member
        ]
        return (
            "{"
            + ",".join(self.mostly([members], [[], duplicates + members], 0.05))
            + "}"
        )

    def delivery(self, number):
        vendor = self.vendor()
        published_at = self.moment(3 if vendor == "v3" else 12)
        emitted_at = published_at + timedelta(
            seconds=self.choice([0, -1, -3600, -7200, -9000, 3600, 3601])
        )
        timestamp_text = emitted_at.strftime(f"%Y-%m-%d{self.choice('T ')}%H:%M:%S")
        timestamp_text += self.mostly(
            ["", "Z", ".123456789Z"], ["+05:30", ".5-0030", "+23:59", "+24:00", "z"]
        )
        edge_case_timestamps = [
            '"2025-02-30T00:00:00Z"',
            '"2025-03-01T23:59:60Z"',
            '"2025-03-01"',
            "5",
            "null",
        ]
        edge_case_vendors = [
            "42",
            "true",
            "1.50",
            "-1e2",
            "0",
            "0.0",
            "false",
            '""',
            "null",
            "[1]",
            "{}",
        ]
        envelope = {
            "vendor_id": self.mostly([json.dumps(vendor)], edge_case_vendors, 0.06),
            "schema_version": self.mostly(['"v1"', '"v2"'], ["1", "null", '""']),
            "sequence": self.mostly(
                [self.randrange(-5, 400)], ['"3"', "3.0", 2**62, 2**63, "null"]
            ),
            "payload": self.mostly(
                [self.payload(vendor, published_at.day)],
                ["null", "[]", '"{}"', "0"],
                0.03,
            ),
            "emitted_at": self.mostly(
                [json.dumps(timestamp_text)], edge_case_timestamps
            ),
        }
        members = [
            f'"{key}": {value}'
            for key, value in envelope.items()
            if self.random() > 0.01
        ]
        template = self.mostly(
            ["{%s}"], [" {%s}\r\n", '{"vendor_id":"first",%s}', "{%s} x", "{%s,}"]
        )
        data = self.mostly(
            [(template % ", ".join(members)).encode()], MALFORMED_BYTES, 0.04
        )
        return number - 20, published_at, self.mostly([vendor], [None]), "v1", data

    def entries(self, vendor, error_rate):
        base_fields = list(self.usual_schema(vendor).items())
        mutated_fields = [
            (n, self.mostly([t], TYPES, 0.15))
            for n, t in base_fields
            if self.random() > 0.1
        ]
        schema = mutated_fields or base_fields
        if self.random() < 0.4:
            schema.append((self.name(0.2), self.mostly(TYPES, RARE_TYPES, 0.4)))
        descriptions = ["", "text", "😀" * 512]
        entries = [
            {
                "name": name,
                "field_type": field_type,
                "nullable": self.random() < 0.7,
                "description": self.mostly(descriptions, ["x" * 513], error_rate),
            }
            for name, field_type in schema
        ]
        entries = [self.damaged(entry, error_rate) for entry in entries]
        return self.mostly([entries], [[], [*entries, 7], [None], {}], 6 * error_rate)

    def registry(self):
        vendors = (
            [*REGISTERED_VENDORS, "quiet"] * 2
            + ["hot"] * 15
            + self.choices(REGISTERED_VENDORS, k=30)
        )
        rows = [
            (
                vendor,
                self.choice([None, "Acme", "acme"]),
                self.mostly(VERSIONS, EDGE_CASE_VERSIONS, 0.2),
                self.mostly(["ACTIVE", "DEPRECATED"], ["DRAFT", "active", None], 0.2),
                self.mostly(
                    [json.dumps(self.entries(vendor, 0.004))],
                    [None, *MALFORMED_TEXTS],
                    0.06,
                ),
                self.choice([None, "feed"]),
                self.mostly(VALID_EMAILS, INVALID_EMAILS, 0.3),
                self.mostly(VALID_EMAILS, INVALID_EMAILS),
                self.mostly([self.moment(4)], [None]),
                self.mostly([self.moment(1)], [None], 0.3),
            )
            for vendor in vendors
        ]
        valid_fields = [
            {"name": name, "field_type": field_type}
            for name, field_type in self.usual_schema("hot").items()
        ]
        metadata = (
            None,
            VALID_EMAILS[0],
            None,
            START_TIME,
            START_TIME + timedelta(days=2),
        )
        return [
            *rows,
            ("hot", "Hot", "1.9.0", "ACTIVE", json.dumps(valid_fields), *metadata),
        ]

    def contract_file(self, number):
        vendor = self.mostly([self.vendor()], ["a" * 64, "a" * 65, "-a"])
        contract = {
            "vendor_id": vendor,
            "version": self.mostly(VERSIONS, EDGE_CASE_VERSIONS),
            "status": self.mostly(["active", "deprecated", "draft"], ["ACTIVE", ""]),
            "description": self.mostly(["", "😀" * 1024], ["x" * 1025]),
            "owner_email": self.mostly(VALID_EMAILS, INVALID_EMAILS),
            "created_at": self.choice(["2024-01-01T00:00:00Z", "soon"]),
            "fields": self.entries(vendor, 0.01),
        }
        text = json.dumps(self.damaged(contract, 0.02), indent=2)
        text = text.replace("\n", self.choice(["\n", "\r\n"]))
        path = f"contracts/{number}.json"
        return path, self.moment(1), self.mostly([text], [text + "}", *MALFORMED_TEXTS])

    def registration(self, number):
        body = {
            "vendor_id": self.mostly(
                [self.vendor()], ["fresh", "other", "a" * 70], 0.4
            ),
            "vendor_name": self.choice(["", "Acme"]),
            "contact_email": self.mostly(VALID_EMAILS, INVALID_EMAILS),
            "owner_email": self.mostly(VALID_EMAILS, INVALID_EMAILS),
            "description": "x" * 2000,
            "fields": self.entries("hot", 0.01),
        }
        text = json.dumps(self.damaged(body, 0.02))
        return number, self.moment(2), self.mostly([text], [None, *MALFORMED_TEXTS])

    def drift(self):
        """Return a random drift type, field name, old type and new type."""
        drift_type = self.mostly(DRIFT_TYPES, ["unknown", "TYPE_CHANGE"], 0.05)
        name = self.name()
        if drift_type == "column_rename":
            name += self.mostly([" → "], [" -> ", "→", " → a → "]) + self.name()
        types = [
            self.mostly(TYPES, [None, None, None, *RARE_TYPES], 0.15) for _ in range(2)
        ]
        return drift_type, name, *types

    def heal_request(self, number):
        drift = [self.mostly([value], [None], 0.02) for value in self.drift()]
        return number, self.moment(), self.vendor(), *drift, None

    def drift_message(self, number):
        keys = ["drift_type", "field_name", "old_type", "new_type"]
        drift = self.mostly([self.drift()], [("new_column", "id", None, "INT")], 0.3)
        event = dict(zip(keys, drift, strict=True))
        event["vendor_id"] = self.vendor()
        event["severity"] = self.mostly(["LOW", "LOW", "MEDIUM", "HIGH"], ["low", ""])
        event["is_safe_to_auto_heal"] = self.random() < 0.8
        attributes = {
            key: self.mostly([event[key]], [None])
            for key in ("vendor_id", "drift_type", "severity")
        }
        attributes["is_safe_to_auto_heal"] = self.choice(
            ["true", "false", "True", None]
        )
        data = self.mostly(
            [json.dumps(self.damaged(event, 0.03)).encode()], MALFORMED_BYTES, 0.05
        )
        return number - 100, self.moment(2), self.mostly([attributes], [None]), data

    def reply(self, number, messages):
        message_id, published_at, *_ = self.mostly(
            messages, [messages[0], (9999, START_TIME)], 0.3
        )
        decision = self.mostly(
            ["AUTO_HEAL"], ["auto_heal", " AUTO_HEAL", "ESCALATE", "IGNORE", "maß"], 0.4
        )
        reply_json = json.dumps(
            self.damaged({"decision": decision, "reasoning": "Looks fine."}, 0.05)
        )
        templates = [
            "```json\n%s\n```",
            " ```%s",
            "```JSON\n%s```",
            "Sure: %s",
            "%s ok",
            "```%s``` `",
        ]
        text = self.mostly(
            [self.mostly(["%s", " %s\n"], templates, 0.5) % reply_json],
            [None, "```", "[]"],
        )
        delay = self.choice([-1, 0, 0.0019, 2, 2, 60, 60.000001, 4000])
        return number, published_at + timedelta(seconds=delay), message_id, text

    def logged_event(self, number):
        drift_type, name, *types = self.drift()
        event_time = self.moment(6)
        statuses = ["AUTO_HEALED", "PENDING_APPROVAL", "APPROVED", "REJECTED"]
        severity = self.mostly(["LOW", "MEDIUM", "HIGH"], ["high", "CRITICAL"])
        outcome = (
            self.mostly(statuses, ["approved"], 0.03),
            self.choice([None, "Seen."]),
        )
        decision = (
            self.choice(VALID_EMAILS),
            None,
            self.mostly([self.moment(20), event_time], [None]),
        )
        return (
            f"e{number}",
            self.vendor(),
            drift_type,
            event_time,
            name,
            *types,
            severity,
            *outcome,
            *decision,
        )

    def approval(self, number, drift_log):
        event_id = self.mostly(
            drift_log[:250], [drift_log[0], ("E1",), ("missing",)], 0.3
        )[0]
        approver = self.mostly(VALID_EMAILS, INVALID_EMAILS, 0.2)
        approved = self.choice([True, True, True, False, None])
        return (
            number,
            self.moment(2),
            event_id,
            approved,
            approver,
            self.choice([None, "", "ok"]),
        )

    def run(self):
        flags = [self.random() < 0.6 for _ in range(3)]
        counts = (self.choice([0, 3, 10, 10, 11, 30, 100]), self.randrange(3))
        row = (
            f"r{self.randrange(5)}",
            self.vendor(),
            self.moment(25),
            *counts,
            self.choice(VERSIONS),
            *flags,
        )
        return tuple(self.mostly([value], [None]) for value in row)

    def consumer_fields(self):
        consumers = [f"c{number}" for number in range(12)]
        dependencies = [
            (
                self.choice(consumers),
                self.choice([self.vendor(), self.choice(consumers)]),
                self.name(),
                self.choice([None, *FIELD_NAMES]),
            )
            for _ in range(220)
        ]
        cycle = [(f"ring{(i + 1) % 11}", f"ring{i}", "x", "x") for i in range(11)]
        return (
            dependencies + cycle + [("ring0", "hot", name, "x") for name in FIELD_NAMES]
        )

    def plan(self, number):
        drift_type, name, _, new_type = (
            self.mostly([value], [None], 0.03) for value in self.drift()
        )
        date_bounds = [
            self.mostly([self.moment().date()], [None], 0.3) for _ in range(2)
        ]
        return (
            number,
            self.moment(),
            self.vendor(),
            drift_type,
            name,
            self.choice([None, new_type]),
            *date_bounds,
        )

    def product_event(self):
        props = self.mostly(
            [self.payload("hot", self.randrange(9))], [None, *MALFORMED_TEXTS], 0.3
        )
        return self.choice([None, "click", "view"]), props
