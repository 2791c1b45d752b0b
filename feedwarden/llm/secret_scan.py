"""Detect credentials in text using known regex patterns and sliding-window entropy.

The scan is a single SQL expression over the text column, so it needs no Python UDF or shuffle.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    get,
    instr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from feedwarden.llm.arrays import bind, cumulative_sum
from feedwarden.llm.corpus import select_texts


@dataclass(frozen=True)
class SecretPattern:
    """A match of ``pattern`` is a secret if its ``group`` is at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule for ``window`` consecutive characters from ``alphabet``.

    A window is a secret if its entropy is at least ``min_bits`` per character.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float


# An assignment to a credential-like name, a cloud access key id, and a long hexadecimal number.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)

# Random windows of these classes average 3.6, 3.8 and 4.0 bits per character.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 32, 3.1),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass(
        "entropy_mixed", string.ascii_letters + string.digits + "+/_-", 20, 3.75
    ),
)

# Common false positives: words, identifiers and paths made of words, UUIDs, placeholders and
# sequential letters or digits.
ALLOW_LIST = (
    r"^[A-Z/_-]+$",
    r"^(?:[A-Z]?[a-z]{2,}+|[/_-][0-9]{0,4}+)++$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i:example|placeholder|changeme|redacted)",
    r"(?i:abcdefghij|0123456789)",
)

# Fixed-point scale for sums of count * log2(count), which avoids floating-point drift.
_UNITS_PER_BIT = 2**24

# A fold copies its accumulator at every step, so the windows of a long run are folded in chunks.
_WINDOWS_PER_FOLD = 128


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` (``kind``, ``start``, ``end``) for each row.

    Each pattern yields its full leftmost non-overlapping matches. Each character class yields its
    high-entropy windows, merged where they overlap. Candidates (runs of characters from any class)
    that match ``allow_list`` skip the entropy scan; pattern matches are never suppressed. Offsets
    are 0-based code points with exclusive ends. Spans are sorted by start, then by kind in the
    order given.

    Null and empty texts have no spans, and long texts are scanned in full. Null ids and duplicate
    rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    text = col("text")
    span_arrays = [
        _find_pattern_spans(text, rule, rank) for rank, rule in enumerate(patterns)
    ]
    if classes:
        span_arrays.append(
            _find_entropy_spans(text, classes, allow_list, first_rank=len(patterns))
        )
    spans = transform(
        sort_array(concat(*span_arrays)),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    # Emit the spans through a generator so that a downstream filter does not recompute them.
    return select_texts(docs).select("doc_id", explode(array(spans)).alias("spans"))


def _make_span(kind: str, rank: int, start: Column, end: Column) -> Column:
    return struct(
        start.alias("start"),
        lit(rank).alias("rank"),
        end.alias("end"),
        lit(kind).alias("kind"),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``text``, ``start`` and ``end``, with offsets from cumulative lengths."""

    def make_match(match: Column, end: Column) -> Column:
        start = end - length(match)
        return struct(match.alias("text"), start.alias("start"), end.alias("end"))

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern, -1), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        with_offsets = zip_with(matches, cumulative_sum(lengths), make_match)
        return when(size(matches) > 0, with_offsets).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _runs(text: Column, alphabet: str, min_length: int) -> Column:
    char_pattern = f"[{_to_regex_ranges(alphabet)}]"
    return _find_matches(text, f"(?<!{char_pattern}){char_pattern}{{{min_length},}}")


def _to_regex_ranges(alphabet: str) -> str:
    codes = set(map(ord, alphabet))
    starts = sorted(code for code in codes if code - 1 not in codes)
    ends = sorted(code for code in codes if code + 1 not in codes)
    return "".join(
        f"{re.escape(chr(a))}-{re.escape(chr(b))}" for a, b in zip(starts, ends)
    )


def _find_pattern_spans(text: Column, rule: SecretPattern, rank: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        value = regexp_extract(match["text"], rule.pattern, rule.group)
        return length(value) >= rule.min_length

    matches = F.filter(_find_matches(text, rule.pattern), meets_min_length)
    return transform(
        matches, lambda match: _make_span(rule.kind, rank, match["start"], match["end"])
    )


def _find_entropy_spans(
    text: Column,
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    first_rank: int,
) -> Column:
    alphabet = "".join(char_class.alphabet for char_class in classes)
    candidates = _runs(text, alphabet, min(char_class.window for char_class in classes))
    if allow_list:
        allow_regex = "|".join(f"(?:{pattern})" for pattern in allow_list)
        candidates = F.filter(
            candidates, lambda candidate: ~candidate["text"].rlike(allow_regex)
        )

    def scan_candidate(candidate: Column) -> Column:
        ranked = enumerate(classes, first_rank)
        return concat(
            *(
                _find_character_class_spans(candidate, char_class, rank)
                for rank, char_class in ranked
            )
        )

    return flatten(transform(candidates, scan_candidate))


def _find_character_class_spans(
    candidate: Column, char_class: CharacterClass, rank: int
) -> Column:
    """Merge overlapping or adjacent high-entropy windows in a candidate's runs of one class."""

    def scan_run(run: Column) -> Column:
        offset = candidate["start"] + run["start"]

        def merge_windows(window_starts: Column) -> Column:
            def find_boundaries(direction: int) -> Column:
                def is_boundary(start: Column, index: Column) -> Column:
                    distance = F.abs(get(window_starts, index + direction) - start)
                    return coalesce(distance > char_class.window, lit(True))

                return F.filter(window_starts, is_boundary)

            def to_span(first: Column, last: Column) -> Column:
                return _make_span(
                    char_class.kind,
                    rank,
                    offset + first,
                    offset + last + char_class.window,
                )

            return zip_with(find_boundaries(-1), find_boundaries(1), to_span)

        return bind(_find_high_entropy_windows(run["text"], char_class), merge_windows)

    return flatten(
        transform(
            _runs(candidate["text"], char_class.alphabet, char_class.window), scan_run
        )
    )


def _find_high_entropy_windows(run: Column, char_class: CharacterClass) -> Column:
    """Return the ascending start offsets of windows in ``run`` that meet the entropy threshold."""

    def scan_in_chunks(symbols: Column) -> Column:
        def scan_chunk(offset: Column) -> Column:
            chunk_expr = F.slice(
                symbols, offset + 1, _WINDOWS_PER_FOLD + char_class.window - 1
            )
            return bind(
                chunk_expr,
                lambda chunk: _scan_window_entropy(chunk, offset, char_class),
            )

        starts = sequence(
            lit(0), size(symbols) - char_class.window, lit(_WINDOWS_PER_FOLD)
        )
        return flatten(transform(starts, scan_chunk))

    symbols = transform(
        split(run, ""), lambda char: instr(lit(char_class.alphabet), char) - 1
    )
    return bind(symbols, scan_in_chunks)


def _scan_window_entropy(
    symbols: Column, offset: Column, char_class: CharacterClass
) -> Column:
    """Find high-entropy windows by sliding one symbol at a time and updating per-symbol counts.

    The entropy is log2(window) - weight / window, where weight sums count * log2(count). Each step
    updates only the terms of the incoming and outgoing symbols.
    """
    window = char_class.window
    terms = [round(n * math.log2(n or 1) * _UNITS_PER_BIT) for n in range(window + 1)]
    increments = lit([after - before for before, after in zip(terms, terms[1:])])
    max_weight = math.floor(
        (math.log2(window) - char_class.min_bits) * window * _UNITS_PER_BIT
    )

    def slide_window(state: Column, index: Column) -> Column:
        counts, starts = state["counts"], state["found"]
        incoming = symbols[index]
        outgoing = get(symbols, index - window)
        decrement = when(index >= window, increments[counts[outgoing] - 1]).otherwise(0)
        delta = when(incoming == outgoing, 0).otherwise(
            increments[counts[incoming]] - decrement
        )
        weight = state["weight"] + delta
        is_high_entropy = (index >= window - 1) & (weight <= max_weight)

        def update_count(count: Column, symbol: Column) -> Column:
            return (
                count
                + (incoming == symbol).cast("int")
                - outgoing.eqNullSafe(symbol).cast("int")
            )

        updated_starts = array_append(starts, offset + index - (window - 1))
        return struct(
            transform(counts, update_count).alias("counts"),
            weight.alias("weight"),
            when(is_high_entropy, updated_starts).otherwise(starts).alias("found"),
        )

    initial_state = struct(
        array_repeat(lit(0), len(char_class.alphabet)).alias("counts"),
        lit(0).cast("bigint").alias("weight"),
        array().cast("array<int>").alias("found"),
    )
    return aggregate(sequence(lit(0), size(symbols) - 1), initial_state, slide_window)[
        "found"
    ]
