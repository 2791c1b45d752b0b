"""Helpers for building small tables and comparing results."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedwarden.sources.tables import Table

# Force small tables through the large-input code paths: salted joins and many slices per group.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def at(day: int, hour: int = 0, minute: int = 0, second: int = 0) -> datetime:
    """Return a UTC timestamp in March 2025."""
    return datetime(2025, 3, day, hour, minute, second, tzinfo=UTC)


def delivery(
    message_id: int, published_at: datetime, vendor: str, payload, **envelope_fields
) -> tuple:
    """Build a feed row with the payload wrapped in a JSON envelope."""
    data = json.dumps(
        {"vendor_id": vendor, "payload": payload, **envelope_fields}
    ).encode()
    return message_id, published_at, vendor, None, data


def make_contract_row(
    vendor: str, version: str = "1.0.0", status: str = "ACTIVE", **types: str
) -> tuple:
    """Build a registry row. A type ending in ``!`` marks the field as non-nullable."""
    fields = [
        {
            "name": name,
            "field_type": type_spec.rstrip("!"),
            "nullable": not type_spec.endswith("!"),
        }
        for name, type_spec in types.items()
    ]
    # The email address is a placeholder.
    metadata = ("", "owner@intake.example", None, at(1), at(1))
    return vendor, vendor.title(), version, status, json.dumps(fields), *metadata


def make_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_dataframe(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_rows(table: Table, rows, path) -> str:
    """Write tuples as one Parquet file with the table's schema, and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table.schema, rows), path)
    return str(path)


def to_tuples(rows) -> list[tuple]:
    """Convert a DataFrame, Arrow table or row iterable to hashable tuples with UTC timestamps."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    return [_normalise_value(row) for row in rows]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point rounding."""
    actual = Counter(to_tuples(actual))
    expected = Counter(to_tuples(expected))
    extra = sorted((actual - expected).elements(), key=_sort_key_without_floats)
    missing = sorted((expected - actual).elements(), key=_sort_key_without_floats)
    if len(extra) != len(missing) or not all(map(_rows_are_close, extra, missing)):
        raise AssertionError(
            f"{len(extra)} unexpected rows: {extra[:3]}\n{len(missing)} missing rows: {missing[:3]}"
        )


def _normalise_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalise_value, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key_without_floats(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _rows_are_close(one: tuple, other: tuple) -> bool:
    return all(
        math.isclose(a, b) if isinstance(a, float) and isinstance(b, float) else a == b
        for a, b in zip(one, other, strict=True)
    )
