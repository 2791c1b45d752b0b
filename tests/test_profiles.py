"""Tests that sketch estimates stay within their error bounds and accompanying counts are exact."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from feedwarden.plans import feed
from feedwarden.sources.tables import FEED
from tests.brute_force import terms
from tests.expectations import load_tables
from tests.support import at, delivery, to_tuples, write_rows


@pytest.fixture(scope="module")
def busy_folder(spark, tmp_path_factory):
    """Write a single-vendor feed whose cardinality far exceeds the capacity of any sketch."""
    rng = random.Random(0)
    folder = tmp_path_factory.mktemp("busy")
    codes = ["common"] * 200 + ["almost"] * 189
    rows = [
        delivery(
            i,
            at(4),
            "busy",
            {
                "code": codes[i % 1000] if i % 1000 < len(codes) else f"c{i}",
                "price": rng.lognormvariate(20, 2),
            },
            emitted_at=at(3, rng.randrange(24), rng.randrange(60)).isoformat(),
        )
        for i in range(40000)
    ]
    write_rows(FEED, rows, FEED.inside(folder))
    return str(folder)


@pytest.fixture(params=["sample_folder", "awkward_folder", "busy_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def values_per_field(folder, convert):
    return {
        (vendor, name): converted
        for vendor, messages in load_tables(folder).by_vendor.items()
        for name, values in terms.group_values_by_field(messages).items()
        if (converted := [value for value in map(convert, values) if value is not None])
    }


def index_by_vendor_and_field(df):
    return {row[:2]: row[2:] for row in to_tuples(df)}


def assert_quantiles(sorted_values, estimates, probabilities):
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = 0.005 * len(sorted_values) + 1
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= probability * len(sorted_values)
            <= max_rank + tolerance
        )


def test_distinct_estimates(spark, folder):
    texts = values_per_field(folder, terms.comparable_text)
    actual = index_by_vendor_and_field(feed.field_distinct_estimates(spark, folder))
    assert actual.keys() == texts.keys()
    for key, (count, estimate) in actual.items():
        exact = len(set(texts[key]))
        assert count == len(texts[key])
        assert estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)


def test_numeric_quantiles(spark, folder):
    def as_number(value):
        return (
            float(value.text)
            if terms.value_type(value) in terms.NUMERIC_TYPES
            else None
        )

    numbers = values_per_field(folder, as_number)
    actual = index_by_vendor_and_field(feed.numeric_field_quantiles(spark, folder))
    assert actual.keys() == numbers.keys()
    for key, row in actual.items():
        sorted_values = sorted(numbers[key])
        overflow_count = sum(
            not -(2**31) <= number <= 2**31 - 1 for number in sorted_values
        )
        assert row[:4] == (
            len(sorted_values),
            overflow_count,
            sorted_values[0],
            sorted_values[-1],
        )
        assert_quantiles(sorted_values, row[4:], [0.01, 0.5, 0.99])


def test_frequent_values(spark, folder):
    counts = {
        key: Counter(texts)
        for key, texts in values_per_field(folder, terms.string).items()
    }
    actual = {
        row[:3]: row[3:] for row in to_tuples(feed.frequent_field_values(spark, folder))
    }
    for key, counter in counts.items():
        heavy_hitters = {
            (*key, text)
            for text, count in counter.most_common(5)
            if 5 * count >= counter.total()
        }
        assert heavy_hitters <= actual.keys()
    for (vendor, name, text), (total, estimate) in actual.items():
        counter = counts[vendor, name]
        assert total == counter.total()
        assert (
            counter[text] >= 0.19 * total
            and abs(estimate - counter[text]) <= 0.01 * total
        )


def test_delivery_lags(spark, folder):
    messages_by_vendor = terms.group_by(
        [m for m in load_tables(folder).valid if m.emitted_at], lambda m: m.vendor
    )
    actual = to_tuples(feed.delivery_lag_quantiles(spark, folder))
    assert sorted(row[0] for row in actual) == sorted(messages_by_vendor)
    for vendor, count, late_count, *quantiles in actual:
        lags = sorted(
            (m.published_at - m.emitted_at).total_seconds()
            for m in messages_by_vendor[vendor]
        )
        assert (count, late_count) == (len(lags), sum(lag > 3600 for lag in lags))
        assert_quantiles(lags, quantiles, [0.5, 0.95, 0.99])
