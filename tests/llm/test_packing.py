"""Test token pieces against the tokenizer, and packing plans against best-fit decreasing."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedwarden.llm import queries, tokens
from feedwarden.llm.corpus import DOCUMENTS
from feedwarden.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_pieces,
    plan_packing,
)
from feedwarden.llm.tokens import tokenize_into_pieces, get_tokenizer_path
from tests.llm.corpora import documents, make_edge_case_rows, prose
from tests.support import assert_same_rows, to_tuples


def expected_pieces(rows, vocabulary=queries.VOCABULARY_FILE, max_length=2048):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(vocabulary)))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), max_length)):
            piece_tokens = ids[start : start + max_length]
            yield doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes()


def pack_best_fit(lengths, capacity):
    bins = []
    for length in sorted(lengths, reverse=True):
        demand = np.array([length, 1, length**2])
        remaining = [
            capacity.limits - [sum(b), len(b), sum(n**2 for n in b)] for b in bins
        ]
        candidates = [
            (capacity.slack(r, demand), i)
            for i, r in enumerate(remaining)
            if (r >= demand).all()
        ]
        if candidates:
            bins[min(candidates)[1]].append(length)
        else:
            bins.append([length])
    return bins


def collect_sequence_lengths(packed) -> list[list[int]]:
    """Return the piece lengths per sequence, asserting that IDs and offsets are contiguous."""
    sequences = defaultdict(list)
    placements = packed.select("sequence_id", "offset", "length")
    for sequence_id, offset, length in sorted(to_tuples(placements)):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    assert list(sequences) == list(range(len(sequences)))
    return list(sequences.values())


@pytest.mark.parametrize(
    ("vocabulary", "word_by_word"),
    [(queries.VOCABULARY_FILE, True), ("byte_bpe_50k.json", False)],
)
def test_pieces_match_tokenizer_output(spark, vocabulary, word_by_word):
    rows = [*make_edge_case_rows(), (1, "a " * 2047), (2, "a " * 2048)]
    docs = documents(spark, rows)
    actual = tokenize_into_pieces(
        docs, get_tokenizer_path(vocabulary), word_by_word=word_by_word
    )
    assert_same_rows(actual, expected_pieces(rows, vocabulary))


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.VOCABULARY_FILE)))
    word_encoder = tokens._WordEncoder(tokenizer)
    text_encoder = tokens._TextEncoder(tokenizer)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.text() | st.text("aB's. \n,é<|>1") | st.integers().map(prose), min_size=1
        )
    )
    def assert_same_token_ids(texts):
        for actual, expected in zip(
            word_encoder.encode(pa.array(texts)), text_encoder.encode(pa.array(texts))
        ):
            assert actual.tolist() == expected.tolist()

    assert_same_token_ids()


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 12), max_size=60),
    st.builds(
        SequenceCapacity,
        tokens=st.integers(12, 30),
        documents=st.integers(1, 8),
        attention=st.integers(144, 400),
        weights=st.sampled_from([(1.0, 0.01, 0.01), (1.0, 1.0, 1.0), (0.0, 0.0, 1.0)]),
        rule=st.sampled_from(["norm", "dot"]),
    ),
)
def test_plan_matches_best_fit_decreasing(lengths, capacity):
    bins = defaultdict(list)
    for step in plan_packing(Counter(lengths), capacity):
        for sequence_id in range(step.first, step.first + step.sequences):
            assert step.offset == sum(bins[sequence_id])
            bins[sequence_id] += [step.length] * step.each
    assert [bins[sequence_id] for sequence_id in sorted(bins)] == pack_best_fit(
        lengths, capacity
    )


def test_plan_stays_small_for_trillions_of_pieces():
    histogram = {length: 10**12 // length for length in range(1, 2049)}
    plan = plan_packing(histogram, SequenceCapacity())
    assert len(plan) < 50_000
    assert sum(step.sequences * step.each for step in plan) == sum(histogram.values())


def test_packing_satisfies_constraints_and_preserves_columns(spark, as_if_large):
    rows = [(n % 400 or None, "x" * (40 if n % 3 else n % 60 + 1)) for n in range(600)]
    pieces = documents(spark, rows).selectExpr("*", "0 AS piece", "n_chars AS length")
    capacity = SequenceCapacity(tokens=128, documents=5, attention=5000, rule="dot")
    packed = pack_pieces(pieces, capacity)
    assert collect_sequence_lengths(packed) == pack_best_fit(
        [len(text) for _, text in rows], capacity
    )
    assert_same_rows(*(df.drop("sequence_id", "offset") for df in (packed, pieces)))


def test_pieces_round_trip_through_assembled_sequences(spark):
    rows = make_edge_case_rows()
    pieces = tokenize_into_pieces(
        documents(spark, rows), get_tokenizer_path(queries.VOCABULARY_FILE)
    )
    actual = [
        (doc_id, ids[4 * start : 4 * end])
        for _, ids, doc_ids, offsets in to_tuples(
            assemble_sequences(pack_pieces(pieces))
        )
        for doc_id, start, end in zip(
            doc_ids, offsets, [*offsets[1:], len(ids)], strict=True
        )
    ]
    assert_same_rows(actual, [(piece[0], piece[-1]) for piece in expected_pieces(rows)])


@pytest.mark.parametrize("length", [-1, 2049])
def test_rejects_out_of_range_piece_length(spark, length):
    with pytest.raises(ValueError, match="exceeds"):
        pack_pieces(
            spark.range(1).selectExpr(
                "id AS doc_id", "0 AS piece", f"{length} AS length"
            )
        )


def test_empty_input_returns_no_pieces(spark):
    assert queries.build_packing_manifest(documents(spark, [])).isEmpty()


def test_sample_corpus_packs_within_one_sequence_of_lower_bound(spark, sample_folder):
    packed = queries.packed_sequences(spark, sample_folder)
    rows = to_tuples(DOCUMENTS.load(spark, sample_folder).select("doc_id", "text"))
    expected = [(*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows)]
    assert_same_rows(packed.drop("sequence_id", "offset"), expected)
    token_counts = [sum(lengths) for lengths in collect_sequence_lengths(packed)]
    assert (
        max(token_counts) <= 2048
        and len(token_counts) <= -(-sum(token_counts) // 2048) + 1
    )
