"""Test Poisson quantiles against the CDF and source mixtures against their target weights."""

import math
import re
from collections import Counter
from itertools import accumulate, count, product

import pytest
from pyspark.sql.functions import col

from feedwarden.llm.mixing import mix_sources, poisson_quantile, compute_source_rates
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_same_rows, make_dataframe, get_physical_plan, to_tuples

ADDED_COLUMNS = ["copy", "copies", "rate", "shuffle_key"]


@pytest.fixture
def docs(spark):
    source = "decode(id DIV 1000, 9, 'books', 10, 'x', 11, NULL, 'web') AS source"
    return spark.range(12000).selectExpr("id AS doc_id", "'nine byte' AS text", source)


def test_poisson_quantile_inverts_cdf(spark):
    def expected_quantile(probability, mean):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)

    means = [0.001, 0.7, 1.0, 12.5, 239.0, 240.0, 2000.0, 50_000.5]
    cases = list(product([1e-9, 0.1, 0.5, 0.9, 1 - 1e-9], means))
    df = make_dataframe(spark, "p DOUBLE, mean DOUBLE", [*cases, (0.99, 0.0)])
    assert_same_rows(
        df.withColumn("count", poisson_quantile(col("p"), col("mean"))),
        [*((*case, expected_quantile(*case)) for case in cases), (0.99, 0.0, 0)],
    )


def test_mixture_matches_target_weights(docs, as_if_large):
    mixed = mix_sources(docs, {"web": 2, "books": 5, None: 3, "absent": 9}, epochs=2)
    source_counts = dict(to_tuples(mixed.groupBy("source").count()))
    assert source_counts == pytest.approx(
        {"web": 4800, "books": 12000, None: 7200}, rel=0.04
    )
    books = mixed.filter("source = 'books' AND copy = 0")
    assert books.selectExpr("variance(copies)").first()[0] == pytest.approx(
        12, rel=0.15
    )


def test_temperature_sampling_rebalances_sources(docs):
    rates = dict(to_tuples(compute_source_rates(docs).select("source", "rate")))
    assert rates == pytest.approx({"web": 2 / 3, "books": 2, "x": 2, None: 2})


def test_shuffle_order_is_global_and_depends_only_on_seed(docs):
    mixed = to_tuples(mix_sources(docs))
    assert mixed == sorted(mixed, key=lambda row: row[-1])
    assert mixed == to_tuples(mix_sources(docs.repartition(3)))
    assert len({row[2] for row in mixed[:100]}) == 4
    assert mixed != to_tuples(mix_sources(docs, seed=1))


def test_distributed_upsampling_matches_local_upsampling(docs):
    skewed_docs = docs.filter("source = 'web' OR doc_id = 9000")
    weights = {"web": 1, "books": 2}
    distributed = mix_sources(skewed_docs, weights, max_local_bytes=0)
    assert re.search(
        r"hashpartitioning\(draw#\d+L, first#", get_physical_plan(distributed)
    )
    assert to_tuples(distributed) == to_tuples(mix_sources(skewed_docs, weights))


@pytest.mark.parametrize("max_local_bytes", [0, 2**30])
def test_edge_case_rows_are_replicated_unchanged(spark, max_local_bytes):
    docs = documents(spark, make_edge_case_rows())
    mixed = mix_sources(docs, epochs=20, max_local_bytes=max_local_bytes)
    assert mixed.columns == [*docs.drop(*ADDED_COLUMNS).columns, *ADDED_COLUMNS]
    assert_same_rows(
        mixed.filter("copy = 0").drop(*ADDED_COLUMNS), docs.drop(*ADDED_COLUMNS)
    )
    counts = to_tuples(mixed.filter("copy = 0").select("copies"))
    expected = Counter((copy,) for (copies,) in counts for copy in range(copies))
    assert Counter(to_tuples(mixed.select("copy"))) == expected


def test_empty_input_or_weights_return_no_rows(spark, docs):
    assert (
        mix_sources(documents(spark, [])).isEmpty() and mix_sources(docs, {}).isEmpty()
    )


def test_rejects_negative_weights(docs):
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, {"web": -1})
