"""Test that each corpus pipeline stage applies to the output of the previous stage."""

from collections import Counter

import pytest

import corpus_pipeline
from feedwarden.llm.corpus import DOCUMENTS, LABELS
from feedwarden.scratch import materialize
from tests.llm.corpora import documents, apply_random_edits, make_edge_case_rows, prose
from tests.support import to_tuples, write_rows


def test_drops_low_quality_and_duplicate_docs_and_keeps_clean_docs(spark, tmp_path):
    clean = [
        (n, prose(n, 200), "aa", "large" if n % 10 else "small") for n in range(100)
    ]
    low_quality = [(n, prose(n).upper().replace(" ", "!! ")) for n in range(100, 130)]
    exact_dups = [(200 + n, prose(n, 200).replace(" ", "  ")) for n in range(10)]
    near_dups = [
        (300 + n, apply_random_edits(prose(n, 200), n, 2)) for n in range(5, 15)
    ]
    labels = [(n, int(n < 100), 0) for n in range(50, 120)]
    write_rows(LABELS, labels, LABELS.inside(tmp_path))
    docs = documents(
        spark, [*clean, *low_quality, *exact_dups, *near_dups, *make_edge_case_rows()]
    )
    docs.write.parquet(DOCUMENTS.inside(tmp_path))
    columns, id_counts = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, str(tmp_path)))
        id_counts[name] = Counter(
            doc_id for (doc_id,) in to_tuples(docs.select("doc_id"))
        )

    assert id_counts["near_dedup"] == Counter(
        [*range(100), 9004, 9005, 9006, 9007, 9007]
    )
    assert id_counts["exact_dedup"] == id_counts["near_dedup"] + Counter(
        range(305, 315)
    )
    assert id_counts["quality_rules"] == id_counts["exact_dedup"] + Counter(
        [*range(200, 210), 9006, None]
    )
    assert set(id_counts["source_mixing"]) < set(id_counts["near_dedup"])
    assert max(id_counts["source_mixing"].values()) > 1
    packed = to_tuples(docs.filter("piece = 0").select("doc_id"))
    assert Counter(doc_id for (doc_id,) in packed) == id_counts["source_mixing"]


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    for table in (DOCUMENTS, LABELS):
        write_rows(table, [], table.inside(tmp_path))
    docs = documents(spark, make_edge_case_rows())
    stages = dict(corpus_pipeline.STAGES).values()
    *filtered_dfs, mixed, packed = (
        stage(spark, docs, str(tmp_path)) for stage in stages
    )
    assert [df.count() for df in filtered_dfs] == [7, 8, 10]
    assert set(to_tuples(mixed)) <= set(to_tuples(docs))
    assert packed.filter("piece = 0").count() == docs.count()


@pytest.mark.parametrize("rows", [[], [(None,) * 5]])
def test_corpus_without_usable_text_returns_no_pieces(spark, tmp_path, rows):
    write_rows(DOCUMENTS, rows, DOCUMENTS.inside(tmp_path))
    write_rows(LABELS, [], LABELS.inside(tmp_path))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
