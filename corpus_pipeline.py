"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the table directory. All stages but
the last pass their input columns through unchanged, regardless of column names. Long texts are
never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from feedwarden.llm import exact_dedup, mixing, near_dedup, quality, queries
from feedwarden.llm.corpus import DOCUMENTS, LABELS, wrap_rows, unwrap_rows
from feedwarden.scratch import materialize
from feedwarden.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents using fixed rules and a tree model trained on the labels in ``sf_dir``.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    model = quality.fit_quality_model(
        DOCUMENTS.load(spark, sf_dir), LABELS.load(spark, sf_dir)
    )
    return quality.drop_low_quality(docs, model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the smallest id.

    Null texts are treated as empty, duplicate rows collapse to one, and null ids sort last.
    """
    return exact_dedup.drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, similarity threshold 0.8).

    Texts without words never match, duplicate rows collapse to one, and null ids sort last.
    """
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Null is treated as its own source, null and empty texts count as one byte, and duplicate rows
    are sampled independently.
    """
    wrapped_df = wrap_rows(docs, doc_id="doc_id", text="text", source="source")
    return unwrap_rows(mixing.mix_sources(wrapped_df))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every document copy into 2048-token sequences.

    A null or empty text counts as one token, and duplicate rows are each packed.
    """
    return queries.build_packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = DOCUMENTS.load(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("folder", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output", help="a new Parquet folder for the packing manifest")
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        run(spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
