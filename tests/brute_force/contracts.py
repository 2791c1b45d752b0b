"""Queries over the registry, and healing."""

from collections import Counter
from itertools import combinations, pairwise
from types import SimpleNamespace

from tests.brute_force.terms import (
    RENAME_SEPARATOR,
    DRIFT_TYPES,
    CONTRACT_TYPES,
    broken_field_rules,
    diff_schemas,
    parse_contract_fields,
    group_by,
    is_valid_field_name,
    is_valid_version,
    matches,
    infer_common_type,
    newest,
    nulls_first_key,
    parse,
    parse_contract_entries,
    string,
    get_field_types,
    group_values_by_field,
)

VENDOR_ID_PATTERN = r"[a-z0-9][a-z0-9_-]*"
EMAIL_PATTERN = r"[^@\s]+@[^@\s]+\.[^@\s]+"
AUTO_ADDED_DESCRIPTION = "Auto-added by heal (detected as new_column drift)."

# Under this key, which no JSON object can have, an entry lists the names it had before.
FORMER_NAME_KEY = object()


class ContractHealer:
    """Applies requests one by one, rebuilding the whole field list each time."""

    def __init__(self, tables):
        self.contracts = {
            vendor: SimpleNamespace(
                version=row.version, entries=parse_contract_entries(row.contract_json)
            )
            for vendor, row in tables.active_rows.items()
        }

    def apply(self, vendor, request):
        """The status code and the new version."""
        kind, name, new_type = request.drift_type, request.field_name, request.new_type
        if (
            kind not in DRIFT_TYPES
            or name is None
            or {request.old_type, new_type} - {None, *CONTRACT_TYPES}
        ):
            return 422, None
        if vendor not in self.contracts:
            return 404, None
        contract = self.contracts[vendor]
        if contract.entries is None or any(map(broken_field_rules, contract.entries)):
            return 500, None
        change = {"field_type": new_type}
        if kind == "column_rename":
            if name.count(RENAME_SEPARATOR) != 1:
                return 422, None
            name, new_name = name.split(RENAME_SEPARATOR)
            change = {"name": new_name}
        entries = [dict(entry) for entry in contract.entries]
        named = [entry for entry in entries if entry["name"] == name]
        if bool(named) == (kind == "new_column"):
            return 409 if named else 404, None
        if kind == "new_column":
            entries.append(
                {"name": name, "description": AUTO_ADDED_DESCRIPTION, **change}
            )
        elif kind == "dropped_column":
            entries = [entry for entry in entries if entry["name"] != name]
        else:
            if kind == "column_rename":
                change[FORMER_NAME_KEY] = (name, *named[0].get(FORMER_NAME_KEY, ()))
            named[0].update(change)
        if (
            not entries
            or any(map(broken_field_rules, entries))
            or repeats_a_name(entries)
        ):
            return 422, None
        if not is_valid_version(contract.version):
            return 422, None
        major, minor, _ = parse_version(contract.version)
        is_minor = kind in ("type_change", "new_column")
        contract.version = f"{major}.{minor + 1}.0" if is_minor else f"{major + 1}.0.0"
        contract.entries = entries
        return 200, contract.version


def parse_version(version):
    return [int(part) for part in version.split(".")]


def repeats_a_name(entries):
    names = [string(entry.get("name")) for entry in entries if isinstance(entry, dict)]
    return any(name is not None and count > 1 for name, count in Counter(names).items())


def sort_by_received_at(rows):
    return sorted(rows, key=lambda row: (row.received_at, row.request_id))


def healed(tables):
    """The outcome of each heal request, and each healed contract with its ``updated_at``."""
    healer = ContractHealer(tables)
    outcomes = []
    contracts = {}
    for request in sort_by_received_at(tables.rows("heal_requests")):
        vendor = request.vendor_id
        status, version = healer.apply(vendor, request)
        outcomes.append((request.request_id, vendor, status, version))
        if status == 200:
            contracts[vendor] = healer.contracts[vendor]
            contracts[vendor].updated_at = request.received_at
    return outcomes, contracts


def heal_contracts(tables):
    return healed(tables)[0]


def with_defaults(entry):
    defaults = (entry.get("nullable", True), entry.get("description", ""))
    return entry["name"], entry["field_type"], *defaults


def healed_contract_fields(tables):
    for vendor, contract in healed(tables)[1].items():
        for position, entry in enumerate(contract.entries, 1):
            yield vendor, position, contract.version, contract.updated_at, *with_defaults(
                entry
            )


def get_contracts(tables):
    for vendor, fields in tables.contracts.items():
        row = tables.active_rows[vendor]
        ordered = sorted(fields.items(), key=lambda item: item[1].position)
        listed = [(name, f.type, f.nullable, f.description) for name, f in ordered]
        details = (
            row.description or "",
            row.owner_email,
            row.created_at,
            row.updated_at,
        )
        yield vendor, row.vendor_name, row.version, "ACTIVE", listed, *details


def active_contract_fields(tables):
    for vendor, fields in tables.contracts.items():
        version = tables.active_rows[vendor].version
        for name, f in fields.items():
            yield vendor, name, version, f.position, f.type, f.nullable, f.description


def registry_integrity(tables):
    for vendor, rows in tables.registry.items():
        active = sum(row.status == "ACTIVE" for row in rows)
        versions = Counter(row.version for row in rows if row.version is not None)
        lists = [
            entries
            for row in rows
            if (entries := parse_contract_entries(row.contract_json))
        ]
        issues = {
            "several_active": active if active > 1 else 0,
            "no_active": 0 if active else len(rows),
            "unknown_status": sum(
                r.status not in ("ACTIVE", "DEPRECATED", "DRAFT") for r in rows
            ),
            "bad_version": sum(not is_valid_version(row.version) for row in rows),
            "repeated_version": sum(count for count in versions.values() if count > 1),
            "unreadable_fields": len(rows) - len(lists),
            "invalid_field": sum(
                any(map(broken_field_rules, entries)) for entries in lists
            ),
            "duplicate_field": sum(map(repeats_a_name, lists)),
        }
        yield from ((vendor, issue, count) for issue, count in issues.items() if count)


def field_type_conflicts(tables):
    for name, rows in group_by(
        active_contract_fields(tables), lambda row: row[1]
    ).items():
        counts = Counter(row[4] for row in rows)
        usual = max(sorted(counts), key=counts.get)
        for kind, count in counts.items() if len(counts) > 1 else ():
            yield name, kind, count, count / len(rows), kind == usual


def group_released_versions(rows):
    released = [
        row for row in rows if is_valid_version(row.version) and row.status != "DRAFT"
    ]
    in_order = sorted(
        released, key=lambda row: (parse_version(row.version), row.version)
    )
    return group_by(in_order, lambda row: row.version)


def contract_version_history(tables):
    for vendor, rows in tables.registry.items():
        versions = group_released_versions(rows)
        active = [
            v for v, same in versions.items() if any(r.status == "ACTIVE" for r in same)
        ]
        dates = [
            [r.created_at for r in same if r.created_at] for same in versions.values()
        ]
        starts = [min(created, default=None) for created in dates] + [None]
        for rank, version in enumerate(versions, 1):
            status = "ACTIVE" if active[-1:] == [version] else "DEPRECATED"
            yield vendor, version, rank, status, starts[rank - 1], starts[rank]


def iter_version_diffs(tables):
    for vendor, rows in tables.registry.items():
        for before, after in pairwise(
            map(newest, group_released_versions(rows).values())
        ):
            old, new = parse_contract_fields(
                before.contract_json
            ), parse_contract_fields(after.contract_json)
            if old and new:
                changes = [
                    event.values
                    for event in diff_schemas(
                        get_field_types(old), get_field_types(new)
                    )
                ]
                for name in old.keys() & new.keys():
                    if old[name].nullable and not new[name].nullable:
                        changes.append(
                            ("type_change", name, "NULLABLE", "REQUIRED", "HIGH")
                        )
                yield vendor, before.version, after.version, changes


def contract_version_diff(tables):
    for *step, changes in iter_version_diffs(tables):
        yield from ((*step, *change) for change in changes)


def version_bump_audit(tables):
    bumps = ["patch", "minor", "major"]
    for vendor, old, new, changes in iter_version_diffs(tables):
        is_breaking = any(
            change[0] in ("dropped_column", "column_rename") for change in changes
        )
        required = 2 if is_breaking else int(bool(changes))
        actual = (
            2
            if parse_version(old)[0] != parse_version(new)[0]
            else int(parse_version(old)[1] != parse_version(new)[1])
        )
        mismatch = "understated" if actual < required else "overstated"
        verdict = "ok" if actual == required else mismatch
        yield vendor, new, old, len(changes), bumps[required], bumps[actual], verdict


def similar_contracts(tables, tenths=7):
    for a, b in combinations(sorted(tables.contracts), 2):
        one = tables.contracts[a].keys()
        other = tables.contracts[b].keys()
        if 10 * len(one & other) >= tenths * len(one | other):
            yield a, b, len(one & other), len(one & other) / len(one | other)


def contract_families(tables, tenths=7):
    family = {vendor: {vendor} for vendor in tables.contracts}
    for a, b, _, _ in similar_contracts(tables, tenths):
        merged = family[a] | family[b]
        family.update(dict.fromkeys(merged, merged))
    return [(vendor, min(members), len(members)) for vendor, members in family.items()]


def parse_file_entries(file):
    content = parse(file.content)
    entries = content.get("fields") if isinstance(content, dict) else None
    return entries if isinstance(entries, list) else []


def get_file_rule_violations(file):
    content = parse(file.content)
    entries = parse_file_entries(file)
    if not isinstance(content, dict):
        return ["unparseable"]
    vendor = content.get("vendor_id")
    description = content.get("description", "")
    checks = {
        "bad_vendor_id": matches(VENDOR_ID_PATTERN, vendor) and len(vendor) <= 64,
        "bad_version": is_valid_version(content.get("version")),
        "bad_status": content.get("status", "active")
        in ("active", "deprecated", "draft"),
        "bad_description": isinstance(description, str) and len(description) <= 1024,
        "bad_owner": isinstance(content.get("owner_email", ""), str),
        "no_fields": entries,
        "bad_field": not any(map(broken_field_rules, entries)),
        "duplicate_field": not repeats_a_name(entries),
    }
    return [rule for rule, holds in checks.items() if not holds]


def validate_contract_fields(tables):
    for file in tables.rows("contract_files"):
        for position, entry in enumerate(parse_file_entries(file), 1):
            name = string(entry.get("name")) if isinstance(entry, dict) else None
            yield from (
                (file.path, position, rule, name) for rule in broken_field_rules(entry)
            )


def validate_contract_files(tables):
    for file in tables.rows("contract_files"):
        yield from ((file.path, rule) for rule in get_file_rule_violations(file))


def iter_valid_files(tables):
    for file in sorted(
        tables.rows("contract_files"), key=lambda f: (f.modified_at, f.path)
    ):
        if not get_file_rule_violations(file):
            content = parse(file.content)
            file.key = (content["vendor_id"], content["version"])
            file.status = content.get("status", "active").upper()
            file.owner = content.get("owner_email", "")
            yield file


def load_contract_files(tables):
    for file in iter_valid_files(tables):
        for position, entry in enumerate(parse_file_entries(file), 1):
            yield file.path, position, *file.key, file.status, file.owner, *with_defaults(
                entry
            )


def sync_contract_files(tables):
    stored = group_by(
        tables.rows("vendor_contracts"), lambda row: (row.vendor_id, row.version)
    )
    merged = {}
    for key, row in zip(stored, map(newest, stored.values()), strict=True):
        count = (entries := parse_contract_entries(row.contract_json)) and len(entries)
        merged[key] = [row.status, "kept", None, row.owner_email, row.updated_at, count]
    for f in iter_valid_files(tables):
        action = "replaced" if f.key in stored else "inserted"
        merged[f.key] = [
            f.status,
            action,
            f.path,
            f.owner,
            f.modified_at,
            len(parse_file_entries(f)),
        ]
    active = [key for key, row in merged.items() if row[0] == "ACTIVE"]
    for keys in group_by(active, lambda key: key[0]).values():
        keys.sort(
            key=lambda key: nulls_first_key(
                parse_version(key[1]) if is_valid_version(key[1]) else None, key[1]
            )
        )
        for key in keys[:-1]:
            merged[key][0] = "DEPRECATED"
    return [(*key, *row) for key, row in merged.items()]


def is_valid_registration(body):
    def is_valid_field(entry):
        return (
            isinstance(entry, dict)
            and matches(r"[a-z][a-z0-9_]*", entry.get("name"))
            and entry.get("field_type") in CONTRACT_TYPES
            and isinstance(entry.get("nullable", True), bool)
            and isinstance(entry.get("description", ""), str)
        )

    return (
        matches(VENDOR_ID_PATTERN, body.get("vendor_id"))
        and isinstance(body.get("vendor_name"), str)
        and all(
            matches(EMAIL_PATTERN, body.get(key))
            for key in ("contact_email", "owner_email")
        )
        and isinstance(body.get("description", ""), str)
        and isinstance(body.get("fields"), list)
        and len(body["fields"]) > 0
        and all(map(is_valid_field, body["fields"]))
    )


def register_vendors(tables):
    taken = set(tables.active_rows)
    for request in sort_by_received_at(tables.rows("registration_requests")):
        body = parsed if isinstance(parsed := parse(request.body), dict) else {}
        vendor = string(body.get("vendor_id"))
        status = (
            422 if not is_valid_registration(body) else 409 if vendor in taken else 201
        )
        created = [None] * 4
        if status == 201:
            taken.add(vendor)
            created = ["1.0.0", "ACTIVE", request.received_at, len(body["fields"])]
        yield request.request_id, vendor, status, *created


def draft_contracts(tables):
    for vendor, messages in tables.by_vendor.items():
        if vendor not in tables.registry and matches(VENDOR_ID_PATTERN, vendor):
            values = group_values_by_field(messages)
            for position, name in enumerate(sorted(values), 1):
                nullable = any(m.payload.get(name) is None for m in messages)
                yield vendor, name, position, infer_common_type(
                    values[name]
                ), nullable, is_valid_field_name(name)
