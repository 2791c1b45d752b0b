"""Token-based JSON parsing in SQL, for the rare documents that VARIANT cannot represent.

The JVM parser rejects numbers over 1,000 digits, keys over 50,000 characters and nesting beyond
1,000 levels, and VARIANT rounds numbers over 38 digits. These expressions have no such limits and
preserve every value verbatim. They are several times slower, so they are only used as a fallback.
"""

from feedwarden.functions.text import bind, quoted
from feedwarden.functions.variants import (
    STRING_TOKEN_PATTERN,
    has_long_number,
    replace_lone_surrogates,
)

# Text shorter than this cannot exceed any parser limit.
MIN_OVER_LIMIT_LENGTH = 1000

_MAX_PARSE_DEPTH = 100
_MAX_PARSE_STRING_LENGTH = 20_000_000

_TOKEN_PATTERN = (
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"|[\[\]{},:]'
    r"|-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false|null"
)

# Pushdown automaton for the JSON grammar. Each key is the current state plus the input token (s for
# a string, x for any other scalar); its value replaces that state on the stack. V expects a value,
# A and O follow an opening bracket, a and o follow an element or a member, K expects a key and C
# expects a colon.
_VALUE_START_STATES = {"s": "", "x": "", "[": "A", "{": "O"}
_STATE_TRANSITIONS = {
    **{f"V{token}": next_state for token, next_state in _VALUE_START_STATES.items()},
    **{
        f"A{token}": f"{next_state}a"
        for token, next_state in _VALUE_START_STATES.items()
    },
    **{"A]": "", "a]": "", "a,": "Va"},
    **{"O}": "", "Os": "C", "o}": "", "o,": "K", "Ks": "C", "C:": "Vo"},
}


def tokens(text: str) -> str:
    """Tokenize JSON text, ending with an empty token if the remainder cannot be tokenized."""
    pattern = quoted(rf"\G[ \t\n\r]*+(?:({_TOKEN_PATTERN})|(?s:.++))")
    return f"regexp_extract_all({text}, {pattern}, 1)"


def is_valid_json(text: str) -> str:
    """Check whether the text is exactly one strict JSON value."""
    transitions = ", ".join(
        f"'{key}', '{states}'" for key, states in _STATE_TRANSITIONS.items()
    )
    symbol = (
        """IF(startswith(token, '"'), 's', IF(contains('[]{},:', token), token, 'x'))"""
    )
    next_states = (
        f"try_element_at(map({transitions}), concat(left(expected, 1), {symbol}))"
    )
    update_stack = f"(expected, token) -> concat({next_states}, substr(expected, 2))"
    return f"(aggregate({tokens(text)}, 'V', {update_stack}) <=> '')"


def is_within_max_depth(text: str, max_depth: int) -> str:
    """Check whether valid JSON is nested at most ``max_depth`` levels deep."""
    flat_pattern = rf'[^"\[\]{{}}]++|{STRING_TOKEN_PATTERN}'
    pattern = f"(?:{flat_pattern})*+"
    for _ in range(max_depth):
        pattern = rf"(?:{flat_pattern}|[\[{{]{pattern}[\]}}])*+"
    anchored = quoted(rf"\A{pattern}\z")
    return f"({text} RLIKE {anchored})"


def parse_with_placeholders(text: str) -> str:
    """Parse valid JSON into the ``parse_document`` format, using placeholders beyond parser limits.

    Placeholders preserve the JSON type and whether a number is zero, so the result is usable for
    inspecting ordinary members. Use :func:`extract_raw_members` to get all values in full.
    """
    sanitized = f"""CASE
        WHEN depths[i] > {_MAX_PARSE_DEPTH} THEN NULL
        WHEN length(token) < {MIN_OVER_LIMIT_LENGTH} THEN token
        WHEN NOT startswith(token, '"') THEN IF(token RLIKE '^[-0.]*[1-9]', '1e0', '0e0')
        WHEN get(tokens, i + 1) = ':' OR octet_length(token) > {_MAX_PARSE_STRING_LENGTH}
            THEN concat('"', md5(token), '"')
        ELSE token
    END"""
    joined = _bind_tokens(
        text, f"concat_ws('', transform(tokens, (token, i) -> {sanitized}))"
    )
    return bind(
        "kept",
        joined,
        f"try_parse_json('[' || {replace_lone_surrogates('kept')} || ']')",
    )


def extract_raw_members(text: str) -> str:
    """Convert a valid JSON object to a map from key to raw value text; null for non-objects.

    Only whitespace between tokens is dropped. Duplicate keys keep their last value.
    """
    colon_indices = (
        "filter(sequence(0, size(tokens) - 1), i -> depths[i] = 1 AND tokens[i] = ':')"
    )
    value_token_count = "coalesce(get(colons, i + 1) - 2, size(tokens) - 1) - colon - 1"
    member = f"""struct(
        {bind("name", "tokens[colon - 1]", _decode_string_token("name"))} AS key,
        colon,
        concat_ws('', slice(tokens, colon + 2, {value_token_count})) AS value
    )"""
    members = bind(
        "colons",
        colon_indices,
        f"sort_array(transform(colons, (colon, i) -> {member}))",
    )
    deduped = (
        "filter(members, (member, i) -> NOT member.key <=> get(members, i + 1).key)"
    )
    as_map = f"map_from_entries(transform({deduped}, member -> struct(member.key, member.value)))"
    return _bind_tokens(
        text, f"IF(tokens[0] = '{{', {bind('members', members, as_map)}, NULL)"
    )


def to_variant(literal: str) -> str:
    """Convert a JSON literal to a VARIANT that ``type_bit`` classifies correctly.

    Oversized integers and containers that cannot be parsed losslessly keep their text as BINARY.
    """
    raw_binary = f"CAST(CAST({literal} AS BINARY) AS VARIANT)"
    return rf"""CASE
        WHEN {literal} RLIKE r'\A-?\d++[.eE]' THEN CAST(CAST({literal} AS DOUBLE) AS VARIANT)
        WHEN NOT startswith({literal}, '"') AND {has_long_number(literal)} THEN {raw_binary}
        ELSE coalesce(try_parse_json({replace_lone_surrogates(literal)}), {raw_binary})
    END"""


def to_variant_map(raw_members: str) -> str:
    """Apply :func:`to_variant` to each value returned by :func:`extract_raw_members`."""
    return f"transform_values({raw_members}, (key, literal) -> {to_variant('literal')})"


def _decode_string_token(token: str) -> str:
    decoded = f"CAST(try_parse_json({replace_lone_surrogates(token)}) AS STRING)"
    return f"coalesce({decoded}, substr({token}, 2, length({token}) - 2))"


def _bind_tokens(text: str, body: str) -> str:
    """Evaluate ``body`` with the text's ``tokens`` and their nesting ``depths`` in scope.

    ``aggregate`` copies its accumulator at every step, so the prefix sums are computed in blocks.
    """
    deltas = "transform(tokens, token -> int(token IN ('[', '{')) - int(token IN (']', '}')))"
    block_size = "int(sqrt(size(steps)) + 16)"
    start_depth = (
        "aggregate(slice(steps, 1, skipped), 0, (total, step) -> total + step)"
    )
    append_sum = (
        "(totals, step) -> concat(totals, array(element_at(totals, -1) + step))"
    )
    prefix_sums = f"""flatten(transform(
        sequence(0, size(steps) - 1, {block_size}),
        skipped -> slice(
            aggregate(slice(steps, skipped + 1, {block_size}), array({start_depth}), {append_sum}), 2, {block_size}
        )
    ))"""
    depths = (
        f"zip_with({prefix_sums}, steps, (total, step) -> total - greatest(step, 0))"
    )
    return bind(
        "tokens", tokens(text), bind("depths", bind("steps", deltas, depths), body)
    )
