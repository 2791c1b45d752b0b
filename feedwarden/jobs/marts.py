"""Jobs that build data marts and models from the stored history."""

from pyspark.sql import DataFrame, SparkSession

from feedwarden.learning import decisions
from feedwarden.learning.logistic import Classifier
from feedwarden.operators.run_audit import vendor_health
from feedwarden.scratch import materialize
from feedwarden.sources.sinks import replace_table, require_disjoint_paths
from feedwarden.sources.tables import DRIFT_LOG, RUN_AUDIT


def build_vendor_health(spark: SparkSession, run_audit: str, output: str) -> DataFrame:
    """Rebuild the ``vendor_health`` mart from the run summaries and return it."""
    require_disjoint_paths(spark, output, run_audit)
    return replace_table(
        vendor_health(RUN_AUDIT.read(spark, run_audit)), f"{output}/vendor_health"
    )


def train_auto_heal_model(spark: SparkSession, log: str, output: str) -> DataFrame:
    """Train ``auto_heal_model`` on resolver decisions, save it, and score the holdout events."""
    require_disjoint_paths(spark, output, log)
    examples = decisions.build_auto_heal_examples(DRIFT_LOG.read(spark, log))
    classifier = decisions.fit_auto_heal(examples)
    classifier.save(f"{output}/auto_heal_model")
    return decisions.score_auto_heal(examples, classifier)


def train_approval_model(spark: SparkSession, log: str, output: str) -> DataFrame:
    """Train ``approval_model`` on manual reviews, save it, and score pending and holdout events."""
    require_disjoint_paths(spark, output, log)
    examples = materialize(
        decisions.build_approval_examples(DRIFT_LOG.read(spark, log))
    )
    classifier = decisions.fit_approval(examples)
    classifier.save(f"{output}/approval_model")
    return decisions.score_approval(examples, classifier)


def score_pending_approvals(
    spark: SparkSession, log: str, saved_model: str, output: str
) -> DataFrame:
    """Score the pending events with a saved approval model and write ``approval_scores``."""
    require_disjoint_paths(spark, output, log, saved_model)
    examples = decisions.build_approval_examples(DRIFT_LOG.read(spark, log))
    classifier = Classifier.load(decisions.APPROVAL_FEATURES, saved_model)
    pending_df = decisions.score_approval(examples, classifier).filter(
        "split = 'pending'"
    )
    return replace_table(pending_df.drop("split"), f"{output}/approval_scores")
