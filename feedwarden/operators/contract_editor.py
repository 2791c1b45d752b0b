"""Mutable contract state for a fold over one vendor's change requests."""

import re
from itertools import count

from feedwarden.vocabulary import (
    BREAKING_DRIFT_TYPES,
    FIELD_NAME_PATTERN,
    MAX_FIELD_NAME_LENGTH,
    RENAME_SEPARATOR,
    VERSION_PATTERN,
)

ADDED_FIELD_DESCRIPTION = "Auto-added by heal (detected as new_column drift)."

# HTTP status code for each change request outcome.
STATUS_BY_OUTCOME = {
    "applied": 200,
    "invalid_request": 422,
    "no_active_contract": 404,
    "corrupt_contract": 500,
    "malformed_rename": 422,
    "field_not_found": 404,
    "field_exists": 409,
    "missing_new_type": 422,
    "malformed_version": 422,
    "no_fields_left": 422,
    "repeated_name": 422,
    "bad_name": 422,
    "registered": 201,
    "already_registered": 409,
    "invalid_registration": 422,
}


class ContractEditor:
    """Applies changes to one contract, each in constant time. Rejected changes have no effect."""

    def __init__(self, version: str | None, fields: list[dict] | None):
        """``fields`` is None if the stored field list is unparseable or violates a field rule."""
        self.version = version
        self._is_corrupt = fields is None
        self._fields = dict(enumerate(fields or []))
        self._free_places = count(len(self._fields))
        self._places: dict[str, list[int]] = {}
        for index, field in self._fields.items():
            self._places.setdefault(field["name"], []).append(index)

    @property
    def fields(self) -> list[dict]:
        return list(self._fields.values())

    def field(self, name: str) -> dict | None:
        """Return the first field with the given name, or None."""
        return self._fields[self._places[name][0]] if name in self._places else None

    def apply(self, drift_type: str, field_name: str, new_type: str | None) -> str:
        """Apply a change if valid and return its outcome, a key of :data:`STATUS_BY_OUTCOME`."""
        if self._is_corrupt:
            return "corrupt_contract"
        names = [field_name, None if drift_type == "dropped_column" else field_name]
        if drift_type == "column_rename":
            names = field_name.split(RENAME_SEPARATOR)
        if len(names) != 2:
            return "malformed_rename"
        error = self._check_request(
            drift_type, names[0], new_type
        ) or self._check_result(*names)
        if error:
            return error
        is_breaking = drift_type in BREAKING_DRIFT_TYPES
        self._edit(*names, new_type=None if is_breaking else new_type)
        major, minor, _ = map(int, self.version.split("."))
        self.version = f"{major + 1}.0.0" if is_breaking else f"{major}.{minor + 1}.0"
        return "applied"

    def _check_request(
        self, drift_type: str, name: str, new_type: str | None
    ) -> str | None:
        if drift_type != "new_column" and name not in self._places:
            return "field_not_found"
        if drift_type == "new_column" and name in self._places:
            return "field_exists"
        if drift_type not in BREAKING_DRIFT_TYPES and new_type is None:
            return "missing_new_type"
        if not re.fullmatch(VERSION_PATTERN, self.version or ""):
            return "malformed_version"
        return None

    def _check_result(self, name: str, new_name: str | None) -> str | None:
        """Validate the resulting field list; ``new_name=None`` drops all fields named ``name``.

        If the stored list has duplicate names, a change is accepted only if it leaves none.
        """
        occurrences = len(self._places.get(name, ()))
        duplicate_count = len(self._fields) - len(self._places)
        if new_name is None:
            if occurrences == len(self._fields):
                return "no_fields_left"
            duplicate_count -= occurrences - 1
        elif not _is_valid_field_name(new_name):
            return "bad_name"
        elif new_name != name:
            duplicate_count += (new_name in self._places) - (occurrences > 1)
        return "repeated_name" if duplicate_count else None

    def _edit(self, name: str, new_name: str | None, new_type: str | None) -> None:
        if new_name is None:
            for index in self._places.pop(name):
                del self._fields[index]
            return
        index, *duplicate_indices = self._places.pop(name, None) or [
            next(self._free_places)
        ]
        if duplicate_indices:
            self._places[name] = duplicate_indices
        self._places[new_name] = [index]
        field = self._fields.get(
            index, {"nullable": True, "description": ADDED_FIELD_DESCRIPTION}
        )
        if new_name != name:
            former_names = dict.fromkeys([name, *(field.get("former_names") or ())])
            field = {**field, "former_names": list(former_names)}
        field_type = new_type or field["field_type"]
        self._fields[index] = {**field, "name": new_name, "field_type": field_type}


def _is_valid_field_name(name: str) -> bool:
    return (
        len(name) <= MAX_FIELD_NAME_LENGTH
        and re.fullmatch(FIELD_NAME_PATTERN, name) is not None
    )
