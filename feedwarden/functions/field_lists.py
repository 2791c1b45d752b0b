"""SQL expressions to parse, validate and serialize a contract's JSON field list.

Registry rows, contract files and registration requests share the same format: an array of
``{name, field_type, nullable, description}``.
"""

from feedwarden.functions.text import all_matching_labels, full_match, is_in
from feedwarden.functions.variants import Json
from feedwarden.vocabulary import (
    CONTRACT_TYPES,
    FIELD_NAME_PATTERN,
    MAX_FIELD_DESCRIPTION_LENGTH,
    MAX_FIELD_NAME_LENGTH,
)


def parse_field_entries(json_array: Json) -> str:
    """Parse a JSON array into unvalidated field entries with defaults; null for non-arrays.

    ``name`` and ``field_type`` are null unless they are strings. The flags record type errors that
    the defaults would mask, so the entries can be validated later.
    """
    entry = Json("entry")
    return f"""transform({json_array.elements}, (entry, place) -> struct(
        place + 1 AS position,
        {entry["name"].string} AS name,
        {entry["field_type"].string} AS field_type,
        coalesce({entry["nullable"].boolean}, true) AS nullable,
        coalesce({entry["description"].string}, '') AS description,
        {entry.is_object} AS is_object,
        {entry["nullable"].is_other_than("BOOLEAN")} AS nullable_is_mistyped,
        {entry["description"].is_other_than("STRING")} AS description_is_mistyped
    ))"""


def is_valid_field_name(name: str) -> str:
    """Check whether a name is lower snake case and within the length limit; false for null."""
    return f"({full_match(name, FIELD_NAME_PATTERN)} AND length({name}) <= {MAX_FIELD_NAME_LENGTH})"


def field_rule_violations(entry: str) -> str:
    """Return an array of the validation rules that a parsed entry violates."""
    rules = {
        "bad_name": f"NOT {is_valid_field_name(f'{entry}.name')}",
        "bad_type": f"NOT {is_in(f'{entry}.field_type', CONTRACT_TYPES)}",
        "bad_nullable": f"{entry}.nullable_is_mistyped",
        "bad_description": (
            f"{entry}.description_is_mistyped"
            f" OR length({entry}.description) > {MAX_FIELD_DESCRIPTION_LENGTH}"
        ),
    }
    return f"IF({entry}.is_object, {all_matching_labels(rules)}, array('not_object'))"


def has_entries(entries: str) -> str:
    """Check whether the list is non-null and non-empty."""
    return f"coalesce(size({entries}) > 0, false)"


def has_invalid_entry(entries: str) -> str:
    """Check whether any entry violates a field rule."""
    return f"exists({entries}, entry -> size({field_rule_violations('entry')}) > 0)"


def has_duplicate_name(entries: str) -> str:
    """Check whether any non-null field name is duplicated."""
    names = f"array_compact({entries}.name)"
    return f"(size(array_distinct({names})) < size({names}))"


def has_names_and_types(entries: str) -> str:
    """Check that entries exist and each has a name and a type, as comparing a feed requires."""
    has_name_and_type = "entry.name IS NOT NULL AND entry.field_type IS NOT NULL"
    return (
        f"({has_entries(entries)} AND forall({entries}, entry -> {has_name_and_type}))"
    )


def effective_fields(entries: str) -> str:
    """Deduplicate a well-formed list by name, keeping the last entry, and uppercase the types."""
    is_overridden = f"exists({entries}, later -> later.position > entry.position AND later.name = entry.name)"
    deduplicated = f"filter({entries}, entry -> NOT {is_overridden})"
    return f"""transform(
        IF({has_duplicate_name(entries)}, {deduplicated}, {entries}),
        entry -> struct(
            entry.position AS position,
            entry.name AS name,
            upper(entry.field_type) AS field_type,
            entry.nullable AS nullable,
            entry.description AS description
        )
    )"""


def types_by_name(fields: str) -> str:
    """Convert the result of :func:`effective_fields` to a map from name to declared type."""
    return f"map_from_arrays({fields}.name, {fields}.field_type)"


def to_registry_fields(entries: str) -> str:
    """Project the entries to the four properties stored in the registry."""
    return f"""transform({entries}, entry -> struct(
        entry.name AS name,
        entry.field_type AS field_type,
        entry.nullable AS nullable,
        entry.description AS description
    ))"""


def encode_fields(entries: str) -> str:
    """Serialize the entries to the JSON string stored in a registry row."""
    return f"to_json({to_registry_fields(entries)})"
