"""Per-text word, line and character statistics, computed one batch at a time."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedwarden.llm.words import Words, mix64, window_hashes

REPEAT_WINDOW = 5
SHORT_WORD_LENGTH = 3

# Maps each count name to the characters it counts.
CHARACTER_SETS = {
    "n_symbols": "#*$%&|<>",
    "n_punctuation": string.punctuation,
    "n_digits": string.digits,
}

COUNT_NAMES = (
    "n_words",
    "word_chars",
    *CHARACTER_SETS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_top_word",
    "n_upper_words",
    "n_letter_words",
    "n_short_words",
)


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the counts in ``COUNT_NAMES`` for each text. Blank lines are not counted."""
    words = Words.of(texts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    vocab_stats = {
        "word_chars": lengths,
        "n_short_words": lengths <= SHORT_WORD_LENGTH,
        "n_upper_words": pc.utf8_is_upper(words.vocabulary).to_numpy(
            zero_copy_only=False
        ),
        "n_letter_words": pc.utf8_is_alpha(
            pc.ascii_trim(words.vocabulary, string.punctuation)
        ).to_numpy(zero_copy_only=False),
    }
    return {
        "n_words": words.counts,
        "n_repeat_words": _count_repeated_words(words),
        **{
            name: words.sum_per_text(values[words.codes])
            for name, values in vocab_stats.items()
        },
        **_count_characters(texts),
        **_count_lines(texts),
        **_compute_word_frequencies(words),
    }


def _count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    histograms = np.array(
        [np.bincount(np.frombuffer(x, np.uint8), minlength=256) for x in encoded]
    )
    return {
        name: histograms[:, list(characters.encode())].sum(axis=1)
        for name, characters in CHARACTER_SETS.items()
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    text_indices = pc.list_parent_indices(lines_per_text).to_numpy()[has_word]
    codes = pc.dictionary_encode(lines).indices.to_numpy()[has_word]
    total = np.bincount(text_indices, minlength=len(texts))
    distinct = np.bincount(_count_pairs(text_indices, codes)[0], minlength=len(texts))
    return {"n_lines": total, "n_dup_lines": total - distinct}


def _compute_word_frequencies(words: Words) -> dict[str, np.ndarray]:
    text_indices, counts = _count_pairs(words.owners(), words.codes)
    max_counts = np.zeros_like(words.counts)
    np.maximum.at(max_counts, text_indices, counts)
    return {
        "n_distinct_words": np.bincount(text_indices, minlength=len(max_counts)),
        "n_top_word": max_counts,
    }


def _count_pairs(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, code) pair."""
    pairs, counts = np.unique(
        text_indices.astype(np.int64) << 32 | codes, return_counts=True
    )
    return pairs >> 32, counts


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by n-grams repeated within a text, including the first occurrence.

    Hashes only select candidates, which are then compared word by word.
    """
    text_indices = words.owners()
    word_keys = mix64((text_indices << 32 | words.codes).view(np.uint64))
    hashes = window_hashes(word_keys, REPEAT_WINDOW)
    starts = np.flatnonzero(
        text_indices[: len(hashes)] == text_indices[REPEAT_WINDOW - 1 :]
    )
    starts = starts[np.argsort(hashes[starts])]
    positions = starts[_is_adjacent_duplicate(hashes[starts, None]), None] + np.arange(
        REPEAT_WINDOW
    )
    positions = positions[np.lexsort(word_keys[positions].T)]
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[positions[_is_adjacent_duplicate(word_keys[positions])]] = True
    return words.sum_per_text(is_repeated)


def _is_adjacent_duplicate(rows: np.ndarray) -> np.ndarray:
    equals_next = (rows[1:] == rows[:-1]).all(axis=1)
    is_duplicate = np.zeros(len(rows), bool)
    is_duplicate[1:] |= equals_next
    is_duplicate[:-1] |= equals_next
    return is_duplicate
