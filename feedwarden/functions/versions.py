"""SQL expressions for ``major.minor.patch`` contract versions with arbitrary-precision parts."""

from feedwarden.functions.text import bind, full_match
from feedwarden.vocabulary import VERSION_PATTERN

VERSION_PARTS = ("major", "minor", "patch")


def is_valid_version(text: str) -> str:
    """Check whether the text is a well-formed version; false for null."""
    return full_match(text, VERSION_PATTERN)


def version_part(version: str, part: str) -> str:
    """Extract one of :data:`VERSION_PARTS` without leading zeros so equal numbers match as text."""
    return f"trim(LEADING '0' FROM split_part({version}, '.', {VERSION_PARTS.index(part) + 1}))"


def version_sort_key(version: str) -> str:
    """Build a sort key that orders 1.10.0 after 1.9.0; null (lowest) for malformed versions.

    Parts are compared by length and then lexicographically to avoid overflow.
    """
    digits = {part: version_part(version, part) for part in VERSION_PARTS}
    key = ", ".join(
        f"length({d}) AS {part}_length, {d} AS {part}" for part, d in digits.items()
    )
    return f"IF({is_valid_version(version)}, struct({key}), NULL)"


def bump_version(version: str, majors: str, minors: str) -> str:
    """Apply ``majors`` major bumps and then ``minors`` minor bumps to a well-formed version."""
    major = _add_to_digit_string(version_part(version, "major"), majors)
    minor = _add_to_digit_string(
        f"IF({majors} = 0, {version_part(version, 'minor')}, '')", minors
    )
    return f"concat({major}, '.', {minor}, '.0')"


def _add_to_digit_string(digits: str, amount: str) -> str:
    """Add ``amount`` to the low 18 digits of an arbitrary-length number, propagating any carry."""
    prefix = "trim(TRAILING '9' FROM head)"
    incremented = (
        f"left({prefix}, length({prefix}) - 1) || (int(right({prefix}, 1)) + 1)"
    )
    high = f"IF(low < {10**18}, head, rpad({incremented}, length(head), '0'))"
    total = f"regexp_replace({high} || lpad(string(low % {10**18}), 18, '0'), '^0+(?=.)', '')"
    body = bind("low", f"bigint('0' || right(digits, 18)) + {amount}", total)
    return bind(
        "digits", digits, bind("head", "'0' || left(digits, length(digits) - 18)", body)
    )
