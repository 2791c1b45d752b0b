"""Logistic regression over low-cardinality features."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from feedwarden.operators.frames import aggregate_by
from feedwarden.scratch import materialize


@dataclass(frozen=True)
class Classifier:
    """A fitted model and a mapping of its feature names to numeric SQL expressions."""

    features: Mapping[str, str]
    model: LogisticRegressionModel

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Mapping[str, str], label: str
    ) -> "Classifier":
        """Fit a model for the SQL predicate ``label``; it predicts 0.5 unless both classes occur.

        Features are binary or bucketed, so one aggregation reduces any number of examples to a
        bounded set of weighted rows with the same likelihood. The optimizer iterates over only
        these rows, in a fixed order, which keeps training cheap and deterministic.
        """
        features_sql = ", ".join(
            f"CAST({expr} AS DOUBLE)" for expr in features.values()
        )
        group_keys = [
            f"array({features_sql}) AS values",
            f"CAST({label} AS DOUBLE) AS label",
        ]
        weighted_df = materialize(aggregate_by(examples, group_keys, weight="count(*)"))
        if weighted_df.select("label").distinct().count() < 2:
            weighted_df = examples.sparkSession.range(2).selectExpr(
                f"array_repeat(0D, {len(features)}) AS values",
                "id * 1D AS label",
                "1 AS weight",
            )
        sorted_df = weighted_df.coalesce(1).sortWithinPartitions("values", "label")
        estimator = LogisticRegression(weightCol="weight", regParam=0.001, tol=1e-4)
        model = estimator.fit(
            sorted_df.withColumn("features", array_to_vector("values"))
        )
        return cls(features, model)

    @classmethod
    def load(cls, features: Mapping[str, str], path: str) -> "Classifier":
        """Load a saved model, which must have been trained with the same features."""
        return cls(features, LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(path)

    @property
    def probability(self) -> str:
        """The predicted probability as a SQL expression, so scoring is a plain projection."""
        weights = self.model.coefficients.toArray().tolist()
        terms = [
            f"{weight!r}D * CAST({expr} AS DOUBLE)"
            for weight, expr in zip(weights, self.features.values(), strict=True)
        ]
        return f"1 / (1 + exp(-({self.model.intercept!r}D + {' + '.join(terms)})))"
