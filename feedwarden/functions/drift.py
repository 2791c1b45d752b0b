"""SQL expressions for a drift event's severity and affected field names."""

from feedwarden.functions.text import quoted
from feedwarden.vocabulary import (
    DRIFT_TYPES,
    RENAME_SEPARATOR,
    SEVERITIES,
    SEVERITY_BY_DRIFT_TYPE,
    SEVERITY_BY_TYPE_CHANGE,
)

_ARROW = quoted(RENAME_SEPARATOR)


def severity(drift_type: str, old_type: str, new_type: str) -> str:
    """Classify a drift event's severity as LOW, MEDIUM or HIGH."""
    override_branches = [
        f"WHEN {old_type} = '{old}' AND {new_type} = '{new}' THEN '{level}'"
        for (old, new), level in SEVERITY_BY_TYPE_CHANGE.items()
    ]
    default_branches = [
        f"WHEN {drift_type} = '{type_name}' THEN '{level}'"
        for type_name, level in SEVERITY_BY_DRIFT_TYPE.items()
    ]
    return f"CASE {' '.join(override_branches + default_branches)} END"


def severity_rank(level: str) -> str:
    """Return the severity's rank, from 1 (LOW) to 3 (HIGH)."""
    return _array_position(SEVERITIES, level)


def drift_type_rank(drift_type: str) -> str:
    """Return the drift type's sort position in a batch report."""
    return _array_position(DRIFT_TYPES, drift_type)


def format_rename_label(old_name: str, new_name: str) -> str:
    """Combine the old and new names into the field name reported for a rename."""
    return f"concat({old_name}, {_ARROW}, {new_name})"


def split_rename_label(field_name: str) -> str:
    """Split a rename label into ``[old, new]``; null unless it has exactly two parts."""
    parts = f"split({field_name}, {_ARROW})"
    return f"IF(size({parts}) = 2, {parts}, NULL)"


def affected_field(drift_type: str, field_name: str) -> str:
    """Return the field name used by the contract and its consumers (the old name for renames)."""
    old_name = f"substring_index({field_name}, {_ARROW}, 1)"
    return f"IF({drift_type} = 'column_rename', {old_name}, {field_name})"


def _array_position(values: tuple[str, ...], value: str) -> str:
    return f"array_position(array({', '.join(map(quoted, values))}), {value})"
