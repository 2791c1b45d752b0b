"""Tokenize documents and split the token ids into pieces that each fit one training sequence."""

import os
from collections.abc import Iterator
from itertools import chain
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from feedwarden.llm.corpus import select_texts
from feedwarden.llm.tasks import map_blocks
from feedwarden.llm.words import Words, sizes_to_offsets

TOKEN_ID = np.dtype("<u4")

_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 256


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | Path,
    *,
    max_tokens: int = 2048,
    end_id: int = 0,
    word_by_word: bool = False,
) -> DataFrame:
    """Encode each text, append ``end_id``, and split into ``max_tokens`` pieces plus a remainder.

    Returns one row per piece: ``doc_id``, ``piece`` (0-based), ``start`` (token offset within the
    document), ``length``, and ``ids`` as little-endian unsigned 32-bit integers. ``tokenizer_path``
    is a JSON file for the tokenizers library, and its contents are sent to the executors. If the
    tokenizer drops whitespace and never merges across it, ``word_by_word`` produces the same ids
    several times faster.

    A null or empty text yields one piece containing only ``end_id``. Null ids are preserved,
    duplicate rows each get their own pieces, other columns are ignored, and empty input produces
    empty output.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def encode_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder = (_WordEncoder if word_by_word else _TextEncoder)(
            Tokenizer.from_str(tokenizer_json)
        )
        for block in blocks:
            ids, offsets = encoder.encode(block["text"])
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            yield _split_into_pieces(
                block["doc_id"], terminated_ids, np.diff(offsets) + 1, max_tokens
            )

    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return map_blocks(select_texts(docs), encode_blocks, schema)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> dict:
    piece_counts = -(-doc_lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - sizes_to_offsets(piece_counts)[doc_indices]
    )
    lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_tokens, max_tokens
    )
    offsets = (sizes_to_offsets(lengths) * TOKEN_ID.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return {
        "doc_id": doc_ids.take(doc_indices),
        "piece": piece_indices.astype(np.int32),
        "start": piece_indices * max_tokens,
        "length": lengths,
        "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
    }


class _TextEncoder:
    """Encodes each text with a single tokenizer call."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        encode = self.tokenizer.encode
        ids_per_text = [
            encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
        ]
        return np.fromiter(
            chain.from_iterable(ids_per_text), TOKEN_ID
        ), sizes_to_offsets([*map(len, ids_per_text)])


class _WordEncoder(_TextEncoder):
    """Caches token ids per word and calls the tokenizer only for cache misses."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self.words = pa.array([], pa.string())
        self.ids = np.empty(0, TOKEN_ID)
        self.bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        cache_indices = self._places(words.vocabulary.cast(pa.string()))
        starts = self.bounds[cache_indices]
        starts, sizes = (
            starts[words.codes],
            (self.bounds[cache_indices + 1] - starts)[words.codes],
        )
        offsets = sizes_to_offsets(sizes)
        token_indices = np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
        return self.ids[token_indices], offsets[words.bounds]

    def _places(self, vocabulary: pa.Array) -> np.ndarray:
        if len(self.words) > _REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so evict the newer half.
            half = _REMEMBERED_WORDS // 2
            self.words, self.bounds = self.words[:half], self.bounds[: half + 1]
            self.ids = self.ids[: self.bounds[-1]]
        vocab_indices = pc.index_in(self.words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        self._learn(vocabulary.take(misses))
        return cache_indices

    def _learn(self, new_words: pa.Array) -> None:
        word_list = new_words.to_numpy(zero_copy_only=False).tolist()
        widths = pc.utf8_length(new_words).to_numpy() + 1
        ids, offsets = [self.ids], [self.bounds]
        for batch_start in range(0, len(word_list), _WORDS_PER_CALL):
            batch = slice(batch_start, batch_start + _WORDS_PER_CALL)
            encoded = self.tokenizer.encode(
                " ".join(word_list[batch]), add_special_tokens=False
            )
            starts = np.fromiter(map(itemgetter(0), encoded.offsets), np.int64)
            ids.append(np.array(encoded.ids, TOKEN_ID))
            offsets.append(
                offsets[-1][-1] + np.searchsorted(starts, widths[batch].cumsum())
            )
        self.words = pa.concat_arrays([self.words, new_words])
        self.ids, self.bounds = np.concatenate(ids), np.concatenate(offsets)
