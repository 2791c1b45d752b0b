"""Tests that compare every exact query with its independent reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from feedwarden.plans import get_named_queries
from tests import awkward
from tests.columns import COLUMNS, format_schema
from tests.expectations import (
    NONDETERMINISTIC_COLUMNS,
    compute_expected_rows,
    has_exact_reference,
)
from tests.support import LARGE_INPUT_CONF, assert_same_rows

QUERIES = get_named_queries()
EXACT_QUERIES = [name for name in QUERIES if has_exact_reference(name)]


@pytest.fixture(scope="module")
def folders(sample_folder, awkward_folder, tmp_path_factory):
    sparse_folder = tmp_path_factory.mktemp("sparse")
    awkward.write_tables(sparse_folder, seed=12, density=0.04)
    return {
        "sample": sample_folder,
        "awkward": awkward_folder,
        "sparse": str(sparse_folder),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries concurrently, because one small query leaves most cores idle.

    The edge-case ("awkward") tables use the large-input configuration.
    """
    sessions = {"sample": spark, "awkward": spark.newSession(), "sparse": spark}
    for key, value in LARGE_INPUT_CONF.items():
        sessions["awkward"].conf.set(key, value)

    def run_query(name, tables):
        df = QUERIES[name](sessions[tables], folders[tables])
        assert format_schema(df) == COLUMNS[name]
        return df.drop(*NONDETERMINISTIC_COLUMNS.get(name, [])).toArrow()

    selected = [
        item.callspec.params for item in request.session.items if item.obj is test_query
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
@pytest.mark.parametrize("tables", ["sample", "awkward", "sparse"])
def test_query(results, folders, tables, name):
    expected = compute_expected_rows(name, folders[tables])
    assert (
        len(expected) > 0 or tables == "sparse"
    ), "the tables give this query nothing to find"
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - EXACT_QUERIES))
def test_schema_of_queries_without_exact_reference(spark, test_data, name):
    assert format_schema(QUERIES[name](spark, f"{test_data}/sf0.001")) == COLUMNS[name]


@pytest.mark.parametrize(
    "other", [[], [(1, 0.5)] * 2, [(2, 0.5)], [(1, 0.5001)], [(1, None)]]
)
def test_assert_same_rows_detects_mismatches(other):
    assert_same_rows([(1, 0.1 + 0.2)], [(1, 0.3)])
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 0.5)], other)
