"""Language identification with a nearest-centroid classifier over TF-IDF vectors.

Each text is represented as a unit vector of hashed character n-grams of its lowercased letters.
Spherical k-means fits a few centroids per language to cover its scripts, registers and text
lengths. A text is assigned the language of the centroid with the highest cosine similarity, unless
it falls outside that centroid's radius.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from feedwarden.llm.corpus import select_texts
from feedwarden.llm.tasks import map_blocks
from feedwarden.operators.frames import project, aggregate_by
from feedwarden.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 16
MAX_CENTROIDS = 1024

# The radius is this quantile of in-cluster distances, plus this fraction of the gap to cosine 0.
_RADIUS_QUANTILE = 0.99
_RADIUS_MARGIN = 0.25

_CLUSTERING_PASSES = 10
_HASH_FACTOR = np.uint32(0x9E3779B1)

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier with one unit-norm ``centroids`` column per ``languages``/``radii`` entry."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    radii: np.ndarray

    def nearest(self, counts: SparseVector) -> tuple[str, float, bool]:
        """Return the nearest language, its cosine similarity, and whether the radius is exceeded."""
        if not len(counts[0]) or not self.languages:
            return UNDETERMINED, 0.0, True
        buckets, weights = _tfidf_unit_vector(counts, self.idf)
        similarities = weights @ self.centroids[buckets]
        best_idx = similarities.argmax()
        similarity = min(float(similarities[best_idx]), 1.0)
        return (
            self.languages[best_idx],
            similarity,
            bool(1 - similarity > self.radii[best_idx]),
        )


def fit_language_model(
    docs: DataFrame, examples_per_language: int = 500, centroids_per_language: int = 4
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows with no language or no letters.

    Document frequencies are computed over all remaining rows. Each language is clustered in its
    own task, on at most ``examples_per_language`` documents sampled by a hash of id and text.
    """
    labelled = docs.filter(r"lang IS NOT NULL AND text RLIKE '\\p{L}'")
    doc_counts = materialize(aggregate_by(labelled, ["lang"], documents="count(*)"))
    num_languages, num_docs = doc_counts.selectExpr(
        "count(*)", "coalesce(sum(documents), 0)"
    ).first()
    if num_languages * centroids_per_language > MAX_CENTROIDS:
        raise ValueError(
            f"{num_languages} languages would need over {MAX_CENTROIDS} centroids."
        )
    frequencies = _compute_document_frequencies(select_texts(labelled))
    idf = (1 + np.log((1 + num_docs) / (1 + frequencies))).astype(np.float32)

    def fit_centroids(examples: pa.Table) -> pa.Table:
        ngram_counts = map(
            _NgramCounter(), examples.sort_by("draw")["text"].to_pylist()
        )
        vectors = [
            _tfidf_unit_vector(counts, idf) for counts in ngram_counts if len(counts[0])
        ]
        clusters = list(_fit_spherical_clusters(vectors, centroids_per_language))
        return pa.table(
            {
                "lang": examples["lang"][: len(clusters)],
                "centroid": pa.array(
                    [centroid.tobytes() for centroid, _ in clusters], pa.binary()
                ),
                "radius": pa.array([radius for _, radius in clusters], pa.float64()),
            }
        )

    by_language = _sample_per_language(
        labelled, doc_counts, examples_per_language
    ).groupBy("lang")
    centroid_rows = by_language.applyInArrow(
        fit_centroids, "lang STRING, centroid BINARY, radius DOUBLE"
    )
    centroid_rows = sorted(centroid_rows.collect())
    centroids = np.frombuffer(
        b"".join(row.centroid for row in centroid_rows), np.float32
    )
    return LanguageModel(
        idf=idf,
        languages=[row.lang for row in centroid_rows],
        centroids=np.ascontiguousarray(centroids.reshape(-1, len(idf)).T),
        radii=np.array([row.radius for row in centroid_rows]),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row of ``docs`` from its text alone, without a shuffle.

    Returns ``doc_id``, the ``nearest`` language, the cosine similarity ``score`` (0 to 1),
    ``rejected`` (true outside the centroid's radius), and ``language`` (``und`` if rejected).

    Null texts and texts without letters get ``und`` in both language columns and a score of 0, as
    do all texts if the model is empty. Long texts are not truncated, and ties go to the language
    that sorts first. Null ids and duplicate rows are passed through, other columns are ignored,
    and empty input produces empty output.
    """

    def predict(blocks: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        count_ngrams = _NgramCounter()
        for block in blocks:
            predictions = (
                model.nearest(count_ngrams(text)) for text in block["text"].to_pylist()
            )
            columns = zip(("nearest", "score", "rejected"), zip(*predictions))
            yield {"doc_id": block["doc_id"], **dict(columns)}

    schema = "doc_id BIGINT, nearest STRING, score DOUBLE, rejected BOOLEAN"
    scored_docs = map_blocks(select_texts(docs), predict, schema)
    return project(
        scored_docs, "*", language=f"IF(rejected, '{UNDETERMINED}', nearest)"
    )


class _NgramCounter:
    """Counts character n-grams per hash bucket, treating each run of non-letters as one separator."""

    def __init__(self):
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self.letters = np.where(
            np.strings.isalpha(code_points.view("U1")), code_points, 0
        )

    def __call__(self, text: str) -> SparseVector:
        symbols = self.letters.take(
            np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        )
        is_letter = symbols > 0
        symbols = symbols[
            is_letter | np.concatenate([[True], is_letter[:-1]])
        ] + np.uint32(1)
        hashes = symbols * _HASH_FACTOR
        ngrams = [hashes[symbols > 1]]
        for offset in range(1, MAX_NGRAM_LENGTH):
            hashes = (
                (hashes[:-1] ^ hashes[:-1] >> 15) + symbols[offset:]
            ) * _HASH_FACTOR
            ngrams.append(hashes)
        return np.unique(
            np.concatenate(ngrams) >> (32 - BUCKET_BITS), return_counts=True
        )


def _tfidf_unit_vector(counts: SparseVector, idf: np.ndarray) -> SparseVector:
    buckets, term_frequencies = counts
    weights = (1 + np.log(term_frequencies, dtype=np.float32)) * idf[buckets]
    return buckets, weights / np.linalg.norm(weights)


def _compute_document_frequencies(texts: DataFrame) -> np.ndarray:
    def count_docs_per_bucket(blocks: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        count_ngrams = _NgramCounter()
        doc_counts = np.zeros(2**BUCKET_BITS, np.int64)
        for block in blocks:
            for text in block["text"].to_pylist():
                doc_counts[count_ngrams(text)[0]] += 1
        yield {
            "bucket": np.flatnonzero(doc_counts),
            "holders": doc_counts[doc_counts > 0],
        }

    partial_counts = map_blocks(
        texts, count_docs_per_bucket, "bucket BIGINT, holders BIGINT"
    )
    totals = aggregate_by(partial_counts, ["bucket"], holders="sum(holders)").toArrow()
    frequencies = np.zeros(2**BUCKET_BITS)
    frequencies[totals["bucket"].to_numpy()] = totals["holders"].to_numpy()
    return frequencies


def _sample_per_language(
    labelled: DataFrame, doc_counts: DataFrame, limit: int
) -> DataFrame:
    """Sample the ``limit`` lowest-hash documents per language, prefiltering before the shuffle."""
    hashed = project(
        labelled, "lang", "text", draw="xxhash64(doc_id, text) / pow(2, 64) + 0.5"
    )
    candidates = hashed.join(broadcast(doc_counts), "lang").filter(
        f"draw * documents <= {2 * limit + 20}"
    )
    ranked = project(
        candidates, "*", place="row_number() OVER (PARTITION BY lang ORDER BY draw)"
    )
    return ranked.filter(f"place <= {limit}").select("lang", "text", "draw")


def _fit_spherical_clusters(
    vectors: list[SparseVector], max_clusters: int
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield up to ``max_clusters`` centroids, each with its radius in cosine distance."""
    if not vectors:
        return
    assignments = np.arange(len(vectors)) % max_clusters
    for _ in range(_CLUSTERING_PASSES):
        clusters, assignments = np.unique(assignments, return_inverse=True)
        centroids = np.zeros((2**BUCKET_BITS, len(clusters)), np.float32)
        for (buckets, weights), cluster in zip(vectors, assignments):
            centroids[buckets, cluster] += weights
        centroids /= np.linalg.norm(centroids, axis=0)
        similarities = np.array(
            [weights @ centroids[buckets] for buckets, weights in vectors]
        )
        assignments = similarities.argmax(axis=1)
    for cluster in np.unique(assignments):
        base_radius = 1 - np.quantile(
            similarities[assignments == cluster, cluster], 1 - _RADIUS_QUANTILE
        )
        yield centroids[:, cluster], float(
            base_radius + _RADIUS_MARGIN * (1 - base_radius)
        )
