"""Reference implementations of the feed profiling and monitoring queries."""

from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import groupby

from tests.brute_force.terms import (
    distinct,
    group_by,
    infer_common_type,
    parse,
    infer_schema,
    get_time_range,
    value_type,
    group_values_by_field,
)

HOUR = timedelta(hours=1)


def parse_envelopes(tables):
    for m in tables.valid:
        header = (m.schema_version, m.sequence, m.emitted_at)
        yield m.message_id, m.published_at, m.vendor, *header, len(m.payload)


def dead_letters(tables):
    for m, *duplicates in group_by(tables.deliveries, lambda m: m.message_id).values():
        if m.reason:
            preview = (len(m.data), m.data[:100].hex().upper())
            yield m.message_id, m.published_at, m.reason, m.vendor, *preview, 1 + len(
                duplicates
            )


def payload_value_types(tables):
    for m in distinct(tables.valid):
        for name, value in m.payload.items():
            yield m.message_id, name, m.vendor, value_type(value)


def infer_live_schema(tables):
    for batch, messages in tables.batches.items():
        for name, values in group_values_by_field(messages).items():
            non_null_count = sum(value is not None for value in values)
            yield *batch, name, infer_common_type(values), len(
                values
            ), non_null_count, non_null_count < len(messages)


def infer_json_column_schema(tables):
    for producer, rows in group_by(
        tables.rows("events"), lambda row: row.event_type
    ).items():
        records = [
            record for row in rows if isinstance(record := parse(row.props), dict)
        ]
        for name in {name for record in records for name in record}:
            values = [record[name] for record in records if name in record]
            totals = (len(records), len(rows) - len(records))
            yield producer, name, infer_common_type(values), len(values), *totals


def batch_inference_stats(tables):
    vendor_messages = [m for m in tables.deliveries if m.vendor]
    for (day, vendor), rows in group_by(
        vendor_messages, lambda m: (m.day, m.vendor)
    ).items():
        skipped = sum(bool(m.reason) for m in rows)
        field_count = len(infer_schema(rows))
        outcome = "compared" if field_count else "empty_schema"
        counts = (
            len(rows),
            len(rows) - skipped,
            skipped,
            len(rows) - len(distinct(rows)),
            field_count,
        )
        yield day, vendor, *counts, (
            outcome if vendor in tables.contracts else "no_contract"
        )


def live_schema_history(tables):
    for vendor, messages in tables.by_vendor.items():
        daily_schemas = {
            day: infer_schema(rows)
            for day, rows in group_by(messages, lambda m: m.day).items()
        }
        days = [day for day in daily_schemas if daily_schemas[day]]
        next_observed_day = dict(zip(days, days[1:], strict=False))
        for name in infer_schema(messages):
            for field_type, period in groupby(
                days, lambda day, name=name: daily_schemas[day].get(name)
            ):
                period = list(period)
                valid_to = next_observed_day.get(period[-1])
                end_reason = valid_to and (
                    "type_change" if name in daily_schemas[valid_to] else "absent"
                )
                if field_type:
                    yield vendor, name, period[0], valid_to, field_type, len(
                        period
                    ), end_reason


def masked_field_loss(tables):
    def compute_fill_rate(messages, name):
        return Fraction(
            sum(m.payload.get(name) is not None for m in messages), len(messages)
        )

    for (day, vendor), messages in tables.batches.items():
        baseline = [m for m in tables.by_vendor[vendor] if 1 <= (day - m.day).days <= 7]
        for name in (
            infer_schema(messages) if min(len(messages), len(baseline)) >= 5 else ()
        ):
            current_rate = compute_fill_rate(messages, name)
            baseline_rate = compute_fill_rate(baseline, name)
            if current_rate < baseline_rate / 2:
                yield day, vendor, name, len(messages), float(current_rate), float(
                    baseline_rate
                )


def payload_shapes(tables):
    for vendor_version, messages in group_by(
        tables.valid, lambda m: (m.vendor, m.schema_version)
    ).items():
        for shape, rows in group_by(
            messages, lambda m: tuple(sorted(m.payload))
        ).items():
            yield *vendor_version, shape, len(rows), len(rows) / len(
                messages
            ), *get_time_range(rows)


def nested_schema_paths(tables):
    occurrences = defaultdict(list)

    def walk(message, path, value):
        occurrences[message.vendor, path].append((message, value))
        for key, member in value.items() if isinstance(value, dict) else ():
            walk(message, f"{path}.{key}", member)
        for element in value if isinstance(value, list) else ():
            walk(message, f"{path}[]", element)

    for m in tables.valid:
        for name, value in m.payload.items():
            if isinstance(value, dict | list):
                walk(m, name, value)
    for key, pairs in occurrences.items():
        messages, values = zip(*pairs, strict=True)
        scalars = [
            v for v in values if v is not None and not isinstance(v, dict | list)
        ]
        container_counts = [
            sum(isinstance(v, cls) for v in values) for cls in (dict, list)
        ]
        scalar_type = infer_common_type(scalars) if scalars else None
        yield *key, len(values), *container_counts, scalar_type, *get_time_range(
            messages
        )


def sequence_gaps(tables):
    for vendor, messages in tables.by_vendor.items():
        by_sequence = group_by(
            [m for m in messages if m.sequence is not None], lambda m: m.sequence
        )
        sequence_numbers = sorted(by_sequence)
        for low, high in zip(sequence_numbers, sequence_numbers[1:], strict=False):
            if high - low > 1:
                yield vendor, low + 1, high - 1, high - low - 1, get_time_range(
                    by_sequence[high]
                )[0]


def silent_vendors(tables):
    for vendor, row in tables.active_rows.items():
        if vendor not in tables.by_vendor:
            yield vendor, row.version, row.contact_email, None, None
            continue
        latest_message = tables.by_vendor[vendor][-1]
        if (idle_days := (tables.deliveries[-1].day - latest_message.day).days) >= 7:
            yield vendor, row.version, row.contact_email, latest_message.published_at, idle_days


def stream_schema_catalog(tables):
    for vendor, messages in tables.by_vendor.items():
        for name, values in group_values_by_field(messages).items():
            contract_field = tables.contracts.get(vendor, {}).get(name)
            time_range = get_time_range([m for m in messages if name in m.payload])
            yield vendor, name, infer_common_type(
                values
            ), None in values, *time_range, contract_field and contract_field.type


def truncate_to_hour(timestamp):
    return timestamp.replace(minute=0, second=0, microsecond=0)


def left_out_as(message):
    if message.reason or not message.emitted_at:
        return "dead_letter" if message.reason else "no_time"
    if message.published_at > truncate_to_hour(message.emitted_at) + 2 * HOUR:
        return "late"
    return "early" if message.emitted_at > message.published_at + HOUR else None


def stream_windowed_schema(tables):
    on_time_messages = [m for m in tables.valid if not left_out_as(m)]
    for window, messages in group_by(
        on_time_messages, lambda m: (truncate_to_hour(m.emitted_at), m.vendor)
    ).items():
        for name, field_type in infer_schema(messages).items():
            yield *window, name, field_type, max(
                m.emitted_at for m in messages if name in m.payload
            )


def stream_dead_letter_rates(tables):
    hourly_deliveries = group_by(
        tables.deliveries,
        lambda m: (truncate_to_hour(m.published_at), m.attr_vendor_id),
    )
    for key, rows in hourly_deliveries.items():
        if dead_letter_count := sum(bool(m.reason) for m in rows):
            yield *key, len(rows), dead_letter_count, dead_letter_count / len(rows)


def stream_dedup_messages(tables):
    def get_dedup_key(m):
        return m.message_id if m.sequence is None else (m.vendor, m.sequence)

    for m, *_ in group_by(tables.valid, get_dedup_key).values():
        yield m.message_id, m.vendor, m.sequence, m.published_at, m.emitted_at
