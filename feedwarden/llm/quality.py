"""Quality filtering with two heuristic rules and boosted trees over document statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from feedwarden.llm.boosting import BoostingConfig, Forest, fit_forest
from feedwarden.llm.corpus import select_texts
from feedwarden.llm.tasks import make_text_udf
from feedwarden.llm.text_statistics import COUNT_NAMES, text_counts
from feedwarden.operators.frames import aggregate_by
from feedwarden.operators.skew import repartition_if_small

MAX_TRAINING_ROWS = 20_000
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

RISING, FALLING, FREE = 1, -1, 0

# Each feature is a ratio of counts: (numerator, denominator, monotonic constraint on the score).
FEATURES = (
    ("n_symbols", "word_chars", FALLING),
    ("n_punctuation", "word_chars", FALLING),
    ("n_digits", "word_chars", FALLING),
    ("n_dup_lines", "n_lines", FALLING),
    ("n_repeat_words", "n_words", FALLING),
    ("n_top_word", "n_words", FALLING),
    ("n_upper_words", "n_words", FALLING),
    ("n_letter_words", "n_words", RISING),
    ("n_distinct_words", "n_words", FREE),
    ("n_short_words", "n_words", FREE),
    ("word_chars", "n_words", FREE),
    ("n_words", "n_lines", FREE),
)

_COUNT_COLUMNS = ", ".join(f"{name} BIGINT" for name in COUNT_NAMES)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train a ``quality`` (0 or 1) classifier on at most ``max_training_rows`` labelled documents.

    Documents are sampled by a hash of ``doc_id``, and the driver collects their counts rather than
    their texts. Null labels and ids are ignored, and conflicting labels resolve to the minimum.
    Unless both classes are present, the model always predicts 0.5, which rejects nothing.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    doc_labels = aggregate_by(valid_labels, ["doc_id"], label="min(quality)")
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_training_rows
    )
    counts_col = make_text_udf(text_counts, _COUNT_COLUMNS)(col("text"))
    examples = (
        select_texts(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("counts", counts_col)
    )
    examples = examples.select("doc_id", "label", "counts.*")
    sample = examples.orderBy(*examples.columns).limit(max_training_rows).toArrow()
    features = _build_feature_matrix(
        {name: sample[name].to_numpy() for name in COUNT_NAMES}
    )
    constraints = [constraint for _, _, constraint in FEATURES]
    return fit_forest(features, sample["label"].to_numpy(), constraints, config)


def score_quality(docs: DataFrame, model: Forest, min_score: float = 0.5) -> DataFrame:
    """Return ``doc_id``, text counts and the quality verdict for each row, without a shuffle.

    ``base_failed`` means the text has fewer than ten words, or more than 20% of its words are in
    repeated 5-grams. A document is ``kept`` if it passes both rules and its ``score`` is at least
    ``min_score``.

    Null and empty texts have no words and fail; long texts are not truncated. Null ids and duplicate
    rows pass through, other columns are ignored, and empty input returns an empty result.
    """
    scored = select_texts(docs).withColumn(
        "verdict", _quality_verdict_column(model, min_score)
    )
    return scored.select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame, model: Forest, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as kept, with all columns unchanged."""
    return repartition_if_small(docs).filter(
        _quality_verdict_column(model, min_score)["kept"]
    )


def _build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    ratios = [counts[num] / np.maximum(counts[denom], 1) for num, denom, _ in FEATURES]
    return np.column_stack(ratios)


def _quality_verdict_column(model: Forest, min_score: float) -> Column:
    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        counts = text_counts(texts)
        num_words = counts["n_words"]
        num_repeated = counts["n_repeat_words"]
        fails_rules = (num_words < MIN_WORDS) | (
            100 * num_repeated > MAX_REPEAT_PERCENT * num_words
        )
        score = model.probability(_build_feature_matrix(counts))
        keep_mask = ~fails_rules & (score >= min_score)
        return {**counts, "base_failed": fails_rules, "score": score, "kept": keep_mask}

    schema = f"{_COUNT_COLUMNS}, base_failed BOOLEAN, score DOUBLE, kept BOOLEAN"
    return make_text_udf(score_batch, schema)(col("text"))
