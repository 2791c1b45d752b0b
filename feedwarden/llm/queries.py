"""Queries that run each operator with production settings on a folder of ``<table>.parquet`` files.

The queries return digests instead of large outputs, so that two runs are cheap to compare.
"""

from pyspark.sql import DataFrame, SparkSession

from feedwarden.llm import (
    exact_dedup,
    language,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    quality,
    secret_scan,
    sharding,
    tokens,
)
from feedwarden.llm.corpus import DOCUMENTS, LABELS
from feedwarden.operators.frames import project, with_columns

VOCABULARY_FILE = "word_bpe_49k.json"
NUM_SHARDS = 24
IS_HOLDOUT = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each piece's placement in 2048-token sequences, with a checksum of its token ids."""
    pieces = tokens.tokenize_into_pieces(
        docs, tokens.get_tokenizer_path(VOCABULARY_FILE), word_by_word=True
    )
    return packing.pack_pieces(with_columns(pieces, ids_crc32="crc32(ids)").drop("ids"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the packing manifest for all documents."""
    return build_packing_manifest(DOCUMENTS.load(spark, folder))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match counts per secret pattern, their digest, and all spans."""

    def serialize_spans(spans_expr: str) -> str:
        return f"concat_ws(',', transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)))"

    def filter_spans(*kinds: str) -> str:
        return f"filter(spans, s -> s.kind IN ({', '.join(map(repr, kinds))}))"

    pattern_kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]
    return project(
        secret_scan.find_secrets(DOCUMENTS.load(spark, folder)),
        "doc_id",
        **{
            f"n_{kind}": f"bigint(size({filter_spans(kind)}))" for kind in pattern_kinds
        },
        base_sha256=f"sha2({serialize_spans(filter_spans(*pattern_kinds))}, 256)",
        spans=serialize_spans("spans"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main statistics and whether it passes the quality rules and model."""
    docs = DOCUMENTS.load(spark, folder)
    model = quality.fit_quality_model(docs, LABELS.load(spark, folder))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "score")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace differences."""
    duplicates = exact_dedup.find_exact_duplicates(DOCUMENTS.load(spark, folder))
    return duplicates.drop("recipe", "key")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding a 20% holdout set from training."""
    docs = DOCUMENTS.load(spark, folder)
    model = language.fit_language_model(docs.filter(f"NOT {IS_HOLDOUT}"))
    return language.identify_languages(docs, model).selectExpr(
        "doc_id",
        f"{IS_HOLDOUT} AS held_out",
        "nearest AS lang_pred",
        "score",
        "rejected",
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 24 shards balanced by row count, co-locating identical texts."""
    doc_metadata = project(
        DOCUMENTS.load(spark, folder),
        "doc_id",
        size="coalesce(octet_length(text), 0) + 8L",
        text_crc32="crc32(coalesce(text, ''))",
        law="'rows'",
        digest=sharding.TEXT_HASH_EXPR,
    )
    assigned = sharding.assign_shards(doc_metadata, NUM_SHARDS, group="digest")
    return with_columns(assigned.drop("digest"), grown_shard="int(NULL)")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's removed boilerplate line count and a digest of the remaining text."""
    cleaned = line_dedup.drop_repeated_lines(DOCUMENTS.load(spark, folder))
    return with_columns(cleaned, kept_sha256="sha2(text, 256)").drop("text")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return one shuffled epoch with each source weighted by the square root of its size."""
    return mixing.mix_sources(DOCUMENTS.load(spark, folder))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group (three-word shingles, Jaccard threshold 0.85)."""
    config = near_dedup.SimilarityConfig(shingle_words=3, similarity=0.85)
    return near_dedup.find_near_duplicates(DOCUMENTS.load(spark, folder), config).drop(
        "key"
    )
