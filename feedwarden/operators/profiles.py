"""Profile vendor data to help write contracts and assess schema changes.

Distinct counts, quantiles and frequent values come from mergeable sketches. Each task reduces its
partition of a field to a sketch of bounded size, so fields of any size are profiled without
sampling.
"""

from pyspark.sql import DataFrame

from feedwarden.functions.times import seconds_between
from feedwarden.functions.value_types import NUMBER_BITS, fits_int32
from feedwarden.operators.envelopes import with_header
from feedwarden.operators.frames import with_columns_no_pushdown, project, aggregate_by
from feedwarden.operators.inference import explode_field_values
from feedwarden.operators.skew import skew_aware_join
from feedwarden.scratch import materialize

_FIELD_KEY = ["vendor_id", "field_name"]

# 2**13 registers give a standard error of about 1.2%; small counts are nearly exact.
_HLL_BITS = 13

# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000

# Tracking this many values bounds the count error to 0.4% of the field's total.
_MAX_TRACKED_VALUES = 768


def extract_comparable_values(messages: DataFrame) -> DataFrame:
    """Extract each field's strings and 64-bit integers as ``text``, so that 7 equals "7"."""
    values = explode_field_values(messages, "vendor_id").filter(
        "kind IN ('STRING', 'BIGINT')"
    )
    return project(values, *_FIELD_KEY, text="CAST(value AS STRING)")


def estimate_distinct_counts(messages: DataFrame) -> DataFrame:
    """Estimate each field's cardinality, to distinguish identifiers from categorical fields."""
    # Hash the values first because the sketch skips empty strings.
    estimate = f"hll_sketch_estimate(hll_sketch_agg(xxhash64(text), {_HLL_BITS}))"
    return aggregate_by(
        extract_comparable_values(messages),
        _FIELD_KEY,
        value_count="count(*)",
        distinct_estimate=f"least({estimate}, count(*))",
    )


def compute_numeric_quantiles(messages: DataFrame) -> DataFrame:
    """Compute each numeric field's range, quantiles and count of values that do not fit in int32."""
    values = explode_field_values(messages, "vendor_id")
    numbers = with_columns_no_pushdown(
        values,
        number=f"IF((type_bit & {NUMBER_BITS}) != 0, CAST(value AS DOUBLE), NULL)",
    )
    return aggregate_by(
        numbers.filter("number IS NOT NULL"),
        _FIELD_KEY,
        value_count="count(*)",
        beyond_int_count=f"count_if(NOT {fits_int32('number')})",
        min_value="min(number)",
        max_value="max(number)",
        **_build_quantile_aggregates("number", p01=0.01, p50=0.5, p99=0.99),
    )


def compute_delivery_lags(
    messages: DataFrame, late_after_seconds: int = 3600
) -> DataFrame:
    """Summarize each vendor's latency from its own event time to the broker's publish time."""
    lags = with_columns_no_pushdown(
        with_header(messages), lag=seconds_between("emitted_at", "published_at")
    )
    return aggregate_by(
        lags.filter("lag IS NOT NULL"),
        ["vendor_id"],
        message_count="count(*)",
        late_count=f"count_if(lag > {late_after_seconds})",
        **_build_quantile_aggregates(
            "lag", p50_seconds=0.5, p95_seconds=0.95, p99_seconds=0.99
        ),
    )


def find_frequent_values(messages: DataFrame, min_percent: int = 20) -> DataFrame:
    """Find the values that make up at least ``min_percent`` of a field's strings.

    The sketch never underestimates a count, so there are no false negatives.
    """
    strings = explode_field_values(messages, "vendor_id").filter("kind = 'STRING'")
    top_values = aggregate_by(
        project(strings, *_FIELD_KEY, text="CAST(value AS STRING)"),
        _FIELD_KEY,
        value_count="count(*)",
        leaders=f"approx_top_k(text, {100 // min_percent + 1}, {_MAX_TRACKED_VALUES})",
    )
    value_counts = top_values.selectExpr(
        "*", "inline(leaders) AS (value, count_estimate)"
    )
    frequent = value_counts.filter(
        f"count_estimate * 100 >= value_count * {min_percent}"
    )
    return frequent.select(*_FIELD_KEY, "value", "value_count", "count_estimate")


def summarize_payload_shapes(messages: DataFrame) -> DataFrame:
    """Summarize the distinct payload key sets per vendor and declared schema version."""
    shapes = materialize(
        aggregate_by(
            with_header(messages),
            [
                "struct(vendor_id, schema_version) AS sender",
                "sort_array(payload_keys) AS field_names",
            ],
            message_count="count(*)",
            first_seen="min(published_at)",
            last_seen="max(published_at)",
        )
    )
    totals = aggregate_by(shapes, ["sender"], total="sum(message_count)")
    return skew_aware_join(
        shapes, totals, ["sender"], spread_by="field_names"
    ).selectExpr(
        "sender.*",
        "field_names",
        "message_count",
        "message_count / total AS share",
        "first_seen",
        "last_seen",
    )


def _build_quantile_aggregates(column: str, **quantiles: float) -> dict[str, str]:
    """Build one aggregate per named quantile; Spark computes their shared sketch only once."""
    quantiles_sql = ", ".join(map(str, quantiles.values()))
    sketch = (
        f"percentile_approx({column}, array({quantiles_sql}), {_QUANTILE_ACCURACY})"
    )
    return {name: f"{sketch}[{index}]" for index, name in enumerate(quantiles)}
