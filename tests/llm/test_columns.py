"""Test the output schema of each corpus query."""

import pytest

from feedwarden.llm import queries

EXPECTED_SCHEMAS = {
    queries.packed_sequences: "doc_id bigint, piece int, start bigint, length bigint,"
    " ids_crc32 bigint, sequence_id bigint, offset bigint",
    queries.secret_findings: "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint,"
    " base_sha256 string, spans string",
    queries.quality_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint,"
    " n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean, score double",
    queries.exact_copies: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean,"
    " text_sha256 string",
    queries.language_predictions: "doc_id bigint, held_out boolean, lang_pred string,"
    " score double, rejected boolean",
    queries.shard_assignment: "doc_id bigint, size bigint, text_crc32 bigint, law string,"
    " shard int, slot bigint, grown_shard int",
    queries.repeated_lines: "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
    queries.source_mixture: "doc_id bigint, text string, lang string, source string,"
    " n_chars bigint, copy int, copies int, rate double, shuffle_key double",
    queries.near_copies: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_query_returns_expected_schema(spark, test_data, query):
    dtypes = query(spark, f"{test_data}/sf0.001").dtypes
    assert ", ".join(map(" ".join, dtypes)) == EXPECTED_SCHEMAS[query]
