"""SQL expression helpers for string literals, pattern matching and other common operations."""

from collections.abc import Iterable, Mapping

from feedwarden.vocabulary import EMAIL_PATTERN

# All Unicode whitespace characters; the highest code point is U+3000.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Check whether ``value`` is in ``choices``; false for null."""
    return f"coalesce({value} IN ({', '.join(map(quoted, choices))}), false)"


def full_match(value: str, pattern: str) -> str:
    """Check whether ``value`` fully matches ``pattern``; false for null."""
    anchored = quoted(rf"\A(?:{pattern})\z")
    return f"coalesce({value} RLIKE {anchored}, false)"


def is_email(value: str) -> str:
    """Check whether ``value`` is formatted as an email address, with no Unicode whitespace."""
    return full_match(value, f"(?U){EMAIL_PATTERN}")


def strip_whitespace(value: str) -> str:
    """Trim leading and trailing Unicode whitespace from ``value``."""
    return f"btrim({value}, {quoted(_WHITESPACE)})"


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Return the label of the first true condition, or ``otherwise`` if none match."""
    branches = " ".join(
        f"WHEN {cond} THEN {quoted(label)}" for label, cond in conditions.items()
    )
    return (
        f"CASE {branches} ELSE {'NULL' if otherwise is None else quoted(otherwise)} END"
    )


def all_matching_labels(conditions: Mapping[str, str]) -> str:
    """Return an array with the labels of all true conditions."""
    labels = ", ".join(
        f"IF({cond}, {quoted(label)}, NULL)" for label, cond in conditions.items()
    )
    return f"array_compact(array({labels}))"


def deterministic_id(namespace: str, *parts: str) -> str:
    """Hash ``namespace`` and ``parts`` into a UUID-formatted id that is stable across reruns."""
    hash_inputs = ", ".join(
        [quoted(namespace), *(f"CAST({part} AS STRING)" for part in parts)]
    )
    digest = f"sha2(to_json(array({hash_inputs})), 256)"
    return f"regexp_replace({digest}, '(.{{8}})(....)(....)(....)(.{{12}}).*', '$1-$2-$3-$4-$5')"


def bind(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``, like a let expression."""
    return f"transform(array({value}), {name} -> {body})[0]"
