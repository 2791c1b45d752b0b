"""Strict JSON parsing into VARIANT, and typed access to the parsed values.

``try_parse_json`` alone is too lenient to validate vendor payloads: it ignores trailing content
after the first value, and it cannot distinguish integers from decimals once they have many digits.
:func:`parse_document` fixes the first problem, and :func:`has_long_number` detects the second.
"""

from dataclasses import dataclass

from feedwarden.functions.text import quoted

STRING_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_TOKEN_PATTERN = r"\d[\d.eE+-]*+"

# Matches 19 digits before a decimal point, or 39 consecutive digits. This runs on every payload,
# and skipping between digit runs takes a third of the time of searching at each position.
_LONG_NUMBER_PATTERN = r"\A(?:(?>\D*)(?>\d*)(?<!\d{19}(?=\.))(?<!\d{39}))*+(?!\z)"

# Matches a number outside strings that has at least 38 characters or an exponent.
_INEXACT_NUMBER_PATTERN = (
    rf'\A(?:{STRING_TOKEN_PATTERN}|[^"\d]++|[\d.]{{1,37}}+(?![\d.eE]))*+(?!\z)'
)

_SURROGATE_DIGITS_PATTERN = r"[dD][89a-fA-F]\p{XDigit}{2}"
_SURROGATE_PATTERN = rf"\\u{_SURROGATE_DIGITS_PATTERN}"
_SURROGATE_PAIR_PATTERN = r"\\u[dD][89abAB]..\\u[dD][c-fC-F].."
_LONE_SURROGATE_PATTERN = rf"\G((?:[^\\]++|{_SURROGATE_PAIR_PATTERN}|(?!{_SURROGATE_PATTERN})\\.)*+)\\u({_SURROGATE_DIGITS_PATTERN})"


def decode_utf8(data: str) -> str:
    """Decode bytes to a string; null unless they are valid UTF-8."""
    return f"try_validate_utf8(CAST({data} AS STRING))"


def parse_document(text: str) -> str:
    """Parse exactly one JSON value, or return null. Access the result with :func:`document_root`.

    The text is wrapped in an array with its own hash appended as a sentinel. The sentinel is the
    second element only if the text was a single value with no trailing content.
    """
    sentinel = f"xxhash64({text})"
    wrapped = f"try_parse_json(concat('[', {replace_lone_surrogates(text)}, ',', {sentinel}, ']'))"
    is_single_value = f"try_variant_get(sealed, '$[1]', 'bigint') = {sentinel}"
    return f"get(filter(array({wrapped}), sealed -> {is_single_value}), 0)"


def document_root(column: str) -> "Json":
    """Return the root value of a column produced by :func:`parse_document`."""
    return Json(column, "$[0]")


def has_long_number(text: str) -> str:
    """Check whether parsing could confuse integers and decimals; may give false positives."""
    return f"({text} RLIKE {quoted(_LONG_NUMBER_PATTERN)})"


def may_parse_lossily(text: str) -> str:
    """Check whether parsing could lose precision or alter an escape; may give false positives."""
    return f"({text} RLIKE {quoted(_INEXACT_NUMBER_PATTERN)} OR {_has_surrogate(text)})"


def extract_number_literal(text: str, key: str) -> str:
    """Extract the raw number literal at ``key`` in a JSON object, such as ``1.50`` or ``1e2``."""
    pattern = quoted(
        rf'\G((?:{STRING_TOKEN_PATTERN}|[^"\d-])*+)(-?{_NUMBER_TOKEN_PATTERN})'
    )
    with_quoted_numbers = f"""regexp_replace({text}, {pattern}, '$1"$2"')"""
    return Json(f"try_parse_json({with_quoted_numbers})")[key].text


def replace_lone_surrogates(text: str) -> str:
    """Replace each lone surrogate escape with U+FFFD followed by its four hex digits.

    UTF-8 cannot encode lone surrogates. Keeping the digits ensures distinct keys stay distinct.
    """
    replaced = (
        rf"regexp_replace({text}, {quoted(_LONE_SURROGATE_PATTERN)}, r'$1\\ufffd$2')"
    )
    return f"IF({_has_surrogate(text)}, {replaced}, {text})"


def _has_surrogate(text: str) -> str:
    return rf"(contains({text}, r'\u') AND {text} RLIKE {quoted(_SURROGATE_PATTERN)})"


@dataclass(frozen=True)
class Json:
    """Accessor for a JSON path in a VARIANT column. Every property returns a SQL expression.

    The typed properties never coerce: ``string`` is null for the number 7, and ``integer`` is
    null for the string "7".
    """

    column: str
    path: str = "$"

    def __getitem__(self, key: str) -> "Json":
        return Json(self.column, f"{self.path}.{key}")

    def cast(self, sql_type: str) -> str:
        """Cast the value to ``sql_type``; null if the cast fails."""
        return f"try_variant_get({self.column}, '{self.path}', '{sql_type}')"

    @property
    def kind(self) -> str:
        """The value's Spark type name, such as VOID, BIGINT or DECIMAL(3,1)."""
        return f"schema_of_variant({self.column if self.path == '$' else self.cast('variant')})"

    @property
    def is_present(self) -> str:
        """Whether the key exists; a JSON null counts as present."""
        return f"({self.cast('variant')} IS NOT NULL)"

    @property
    def is_object(self) -> str:
        return f"({self.cast('struct<>')} IS NOT NULL)"

    @property
    def is_array(self) -> str:
        return f"({self.cast('array<struct<>>')} IS NOT NULL)"

    @property
    def text(self) -> str:
        """A string's content, or the JSON text of any other value."""
        return self.cast("string")

    @property
    def string(self) -> str:
        return self._exactly("STRING")

    @property
    def boolean(self) -> str:
        return self._exactly("BOOLEAN")

    @property
    def integer(self) -> str:
        """The value if it is an integer literal that fits in 64 bits, otherwise null."""
        return self._exactly("BIGINT")

    @property
    def members(self) -> str:
        """An object's members as a map from key to VARIANT."""
        return self.cast("map<string,variant>")

    @property
    def keys(self) -> str:
        """An object's keys; cheaper to compute than ``members``."""
        return f"map_keys({self.cast('map<string,struct<>>')})"

    @property
    def elements(self) -> str:
        """A JSON array's elements as an array of VARIANT."""
        return self.cast("array<variant>")

    def is_other_than(self, sql_type: str) -> str:
        """Check whether the key exists with a type other than ``sql_type``, including JSON null."""
        return f"coalesce({self.kind} != '{sql_type}', false)"

    def _exactly(self, sql_type: str) -> str:
        return f"IF({self.kind} = '{sql_type}', {self.cast(sql_type)}, NULL)"
