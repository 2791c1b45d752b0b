"""Serialize, route and deserialize drift topic messages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from feedwarden.functions.text import all_matching_labels, first_matching_label, quoted
from feedwarden.functions.variants import decode_utf8
from feedwarden.operators.documents import DOCUMENT, with_parsed_document
from feedwarden.operators.frames import project

# Each subscription receives the messages whose attributes exactly match these values.
SUBSCRIPTIONS = {
    "high_severity": {"severity": "HIGH"},
    "needs_review": {"is_safe_to_auto_heal": "false"},
    "auto_healable": {"is_safe_to_auto_heal": "true"},
}

UNREADABLE_SCHEMA = (
    "message_id BIGINT, published_at TIMESTAMP, data BINARY, reason STRING"
)

_DRIFT_KEY_SQL = "vendor_id, drift_type, field_name, old_type, new_type"
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


def to_messages(events: DataFrame, batch: str = "batch_date") -> DataFrame:
    """Serialize each event to a message with the columns the resolver reads from the topic.

    ``message_id`` is a hash of the drift key and ``batch``, so republishing counts as a redelivery.
    """
    options = ", ".join(
        f"{quoted(key)}, {quoted(value)}" for key, value in _JSON_OPTIONS.items()
    )
    body = f"struct({_DRIFT_KEY_SQL}, severity, is_safe_to_auto_heal, detected_at)"
    return project(
        events,
        "batch_date",
        "event_seq",
        message_id=f"xxhash64({batch}, {_DRIFT_KEY_SQL})",
        published_at="detected_at",
        attributes=(
            "struct(vendor_id, drift_type, severity,"
            " CAST(is_safe_to_auto_heal AS STRING) AS is_safe_to_auto_heal)"
        ),
        data=f"CAST(to_json({body}, map({options})) AS BINARY)",
    )


def route(
    messages: DataFrame, subscriptions: Mapping[str, Mapping[str, str]] = SUBSCRIPTIONS
) -> DataFrame:
    """Return one row per distinct message and matching ``subscription``; ``data`` is not parsed."""
    filters = {
        name: " AND ".join(
            f"attributes.{key} = {quoted(value)}" for key, value in attributes.items()
        )
        for name, attributes in subscriptions.items()
    }
    return messages.selectExpr(
        f"explode({all_matching_labels(filters)}) AS subscription", "*"
    ).distinct()


def get_readable_messages(messages: DataFrame) -> DataFrame:
    """Parse the readable deliveries and deduplicate redeliveries."""
    return parse_readable_deliveries(messages).distinct()


def parse_readable_deliveries(messages: DataFrame) -> DataFrame:
    """Extract the event fields from deliveries whose data is a JSON object.

    Values of the wrong JSON type are treated as missing. ``is_safe`` is true only for JSON true.
    """
    return project(
        with_parsed_document(messages, decode_utf8("data")).filter(DOCUMENT.is_object),
        "message_id",
        "published_at",
        vendor_id=f"coalesce({DOCUMENT['vendor_id'].string}, 'unknown')",
        drift_type=f"coalesce({DOCUMENT['drift_type'].string}, 'unknown')",
        field_name=f"coalesce({DOCUMENT['field_name'].string}, 'unknown')",
        old_type=f"nullif({DOCUMENT['old_type'].string}, '')",
        new_type=f"nullif({DOCUMENT['new_type'].string}, '')",
        severity=DOCUMENT["severity"].string,
        is_safe=f"coalesce({DOCUMENT['is_safe_to_auto_heal'].boolean}, false)",
    )


def unreadable_messages(messages: DataFrame) -> DataFrame:
    """Return distinct messages that are not JSON objects, with their raw bytes and a ``reason``."""
    reason = first_matching_label(
        {"not_utf8": "json_text IS NULL", "unparseable": "document IS NULL"},
        "not_object",
    )
    unreadable = with_parsed_document(messages, decode_utf8("data")).filter(
        f"NOT {DOCUMENT.is_object}"
    )
    return project(
        unreadable, "message_id", "published_at", "data", reason=reason
    ).distinct()
