"""Classify field renames as cosmetic or semantic changes."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from feedwarden.functions.text import first_matching_label, full_match, is_in, quoted
from feedwarden.operators.frames import project, aggregate_by, with_columns
from feedwarden.operators.registry import explode_contract_fields
from feedwarden.operators.skew import skew_aware_join
from feedwarden.scratch import materialize

# Version markers and generic words that say nothing about a field's content.
STOP_WORDS = r"v\d+|std|ext|raw|tmp|val|value|field|col|is|"

# Adding or removing one of these only marks a version; substituting it changes the meaning.
AGE_WORDS = ("new", "old", "legacy")

# Replacing a word with another from the same group changes the field's meaning.
CONTRAST_GROUPS = (
    "new old current previous former next",
    "first last start end finish",
    "min max avg mean peak total",
    "net gross",
    "source target origin destination",
    "buyer seller sender receiver",
    "hourly daily weekly monthly yearly",
    "usd eur gbp chf jpy cents",
    "millis seconds minutes hours days",
    "km miles",
    "kg lb",
)

# Word order is significant in names that contain one of these.
DIRECTION_WORDS = ("to", "from", "per", "over", "by", "vs")

# Common abbreviations in field names, mapped to their expansions.
ABBREVIATIONS = {
    "acct": "account",
    "addr": "address",
    "amt": "amount",
    "cnt": "count",
    "desc": "description",
    "dt": "date",
    "no": "number",
    "num": "number",
    "qty": "quantity",
    "ts": "timestamp",
}

MIN_PRECEDENTS = 3
MIN_AGREEMENT = 0.8

# Maps each evidence label to (verdict, condition), in priority order.
_EVIDENCE_RULES = {
    "unreadable_names": ("unclear", "new_name IS NULL"),
    "both_names_declared": ("meaning_changed", "old_is_declared AND new_is_declared"),
    "rejected_before": ("meaning_changed", f"rejection_rate >= {MIN_AGREEMENT}"),
    "contrasting_words": ("meaning_changed", "has_contrast"),
    "same_words": ("cosmetic", "word_overlap = 1 AND old_words = new_words"),
    "direction_changed": ("meaning_changed", "word_overlap = 1 AND has_direction"),
    "name_implies_other_type": ("meaning_changed", "new_usual_type != old_usual_type"),
    "approved_before": ("cosmetic", f"1 - rejection_rate >= {MIN_AGREEMENT}"),
    "no_word_in_common": ("unclear", "word_overlap = 0"),
    "words_reordered": ("unclear", "word_overlap = 1"),
    "some_words_differ": ("unclear", "true"),
}


def assess_renames(drift_log: DataFrame, contracts: DataFrame) -> DataFrame:
    """Give each pending rename a ``verdict`` (cosmetic, meaning_changed, unclear) with evidence.

    Evidence comes from the words in both names, the vendor's own contract, the most common type for
    each name across contracts, and past review decisions on the same rename.
    """
    name_cols = ["old_name", "new_name"]
    contracts = materialize(contracts.select("vendor_id", "version", "fields"))
    renames = _with_old_and_new_names(drift_log.filter("drift_type = 'column_rename'"))
    precedents = aggregate_by(
        renames.filter("resolution_status IN ('APPROVED', 'REJECTED')"),
        name_cols,
        precedents="count(*)",
        rejections="count_if(resolution_status = 'REJECTED')",
    )
    type_counts = aggregate_by(
        explode_contract_fields(contracts),
        ["field_name", "field_type"],
        vendors="count(*)",
    )
    dominant_types = aggregate_by(
        type_counts,
        ["field_name"],
        kind="max_by(field_type, struct(vendors, field_type))",
    )

    pending = renames.filter("resolution_status = 'PENDING_APPROVAL'")
    for lookup, join_keys in (
        (precedents, name_cols),
        (project(contracts, "vendor_id", declared="fields.name"), ["vendor_id"]),
        (
            project(dominant_types, old_name="field_name", old_usual_type="kind"),
            ["old_name"],
        ),
        (
            project(dominant_types, new_name="field_name", new_usual_type="kind"),
            ["new_name"],
        ),
    ):
        pending = skew_aware_join(
            pending, lookup, join_keys, "left", spread_by="event_id"
        )

    tokenized = with_columns(
        with_columns(
            pending,
            old_words=tokenize_name("old_name"),
            new_words=tokenize_name("new_name"),
        ),
        has_contrast=has_contrast("old_words", "new_words"),
        old_words=f"array_except(old_words, {_array_literal(AGE_WORDS)})",
        new_words=f"array_except(new_words, {_array_literal(AGE_WORDS)})",
    )
    features = with_columns(
        tokenized,
        has_direction=f"arrays_overlap(old_words, {_array_literal(DIRECTION_WORDS)})",
        word_overlap=word_overlap("old_words", "new_words"),
        old_is_declared="array_contains(declared, old_name)",
        new_is_declared="array_contains(declared, new_name) AND new_name != old_name",
        rejection_rate=f"IF(precedents >= {MIN_PRECEDENTS}, rejections / precedents, NULL)",
    )
    evidence = first_matching_label(
        {name: condition for name, (_, condition) in _EVIDENCE_RULES.items()}
    )
    verdict_conditions = {
        verdict: is_in(
            "evidence",
            [
                name
                for name, (rule_verdict, _) in _EVIDENCE_RULES.items()
                if rule_verdict == verdict
            ],
        )
        for verdict in ("cosmetic", "meaning_changed")
    }
    return with_columns(features, evidence=evidence).selectExpr(
        "event_id",
        "vendor_id",
        *name_cols,
        f"{first_matching_label(verdict_conditions, 'unclear')} AS verdict",
        "evidence",
        "word_overlap",
        "coalesce(precedents, 0) AS precedents",
    )


def split_rename(field_name: str) -> str:
    """Split a rename into ``[old, new]`` on a Unicode or hand-typed ASCII arrow; null if malformed."""
    parts = f"split({field_name}, ' *(?:→|->) *')"
    return f"IF(size({parts}) = 2, {parts}, NULL)"


def tokenize_name(name: str) -> str:
    """Split a snake, kebab or camel case name into distinct lowercase words.

    Stop words are removed and abbreviations are expanded.
    """
    boundary = quoted(r"[^\p{L}\p{N}]+|(?<=\p{Ll})(?=\p{Lu})")
    abbreviation_pairs = ", ".join(
        f"'{abbrev}', '{word}'" for abbrev, word in ABBREVIATIONS.items()
    )
    words = f"transform(split({name}, {boundary}), word -> lower(word))"
    filtered_words = f"filter({words}, word -> NOT {full_match('word', STOP_WORDS)})"
    expanded_word = f"coalesce(try_element_at(map({abbreviation_pairs}), word), word)"
    return f"array_distinct(transform({filtered_words}, word -> {expanded_word}))"


def word_overlap(old_words: str, new_words: str) -> str:
    """Compute the Jaccard similarity of two word arrays; null if both are empty."""
    operands = f"{old_words}, {new_words}"
    return f"try_divide(array_size(array_intersect({operands})), array_size(array_union({operands})))"


def has_contrast(old_words: str, new_words: str) -> str:
    """Check whether a removed word and an added word share a group in ``CONTRAST_GROUPS``."""
    groups = ", ".join(_array_literal(group.split()) for group in CONTRAST_GROUPS)
    return f"""exists(array({groups}), words ->
        arrays_overlap(words, array_except({old_words}, {new_words}))
        AND arrays_overlap(words, array_except({new_words}, {old_words}))
    )"""


def _array_literal(words: Iterable[str]) -> str:
    return f"array({', '.join(map(quoted, words))})"


def _with_old_and_new_names(renames: DataFrame) -> DataFrame:
    name_pair = split_rename("field_name")
    return with_columns(renames, old_name=f"{name_pair}[0]", new_name=f"{name_pair}[1]")
