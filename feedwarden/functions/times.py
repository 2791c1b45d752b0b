"""SQL expressions for timestamps and UTC dates, independent of the session time zone."""

from datetime import date

from feedwarden.functions.text import full_match, quoted

_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_UTC_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):?[0-5]\d"
_TIMESTAMP_PATTERN = rf"(?!0000)\d{{4}}-\d\d-\d\d[T ]{_TIME_PATTERN}(?:\.\d+)?(?:Z|{_UTC_OFFSET_PATTERN})?"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the UTC hour."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)"


def day_start(day: date) -> str:
    """Return midnight UTC on ``day`` as a literal that allows Parquet predicate pushdown."""
    return f"TIMESTAMP_LTZ '{day.isoformat()} 00:00:00Z'"


def micros_between(start: str, end: str) -> str:
    """Return the number of microseconds from ``start`` to ``end``."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def seconds_between(start: str, end: str) -> str:
    """Return the number of seconds from ``start`` to ``end``, including the fractional part."""
    return f"({micros_between(start, end)} / 1e6)"


def parse_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp; null unless it is a valid calendar date and time.

    Date and time are separated by ``T`` or a space. Fractional seconds are truncated to
    microseconds, and the offset (``Z``, ``+05:30`` or ``+0530``) defaults to UTC. The offset is
    applied manually because Spark's parser rejects offsets beyond 18 hours.
    """

    def extract(pattern: str) -> str:
        return f"regexp_extract({text}, {quoted(pattern)})"

    local_datetime = extract(r"\A(.{19}(?:\.\d{1,6})?)")
    offset = extract(r"\A.{19}[.\d]*+([+-].*)")
    hhmm = f"coalesce(CAST(nullif(replace({offset}, ':'), '') AS BIGINT), 0)"
    local_us = f"unix_micros(try_cast(concat({local_datetime}, 'Z') AS TIMESTAMP_LTZ))"
    offset_us = f"({hhmm} DIV 100 * 60 + {hhmm} % 100) * 60000000"
    return f"IF({full_match(text, _TIMESTAMP_PATTERN)}, timestamp_micros({local_us} - {offset_us}), NULL)"
