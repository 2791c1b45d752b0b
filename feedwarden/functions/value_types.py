"""Type inference for individual JSON values and for fields across many values.

Each value type is one bit, so the types seen in a field are aggregated with ``bit_or``. This allows
partial aggregation before the shuffle and merging across micro-batches, and is insensitive to
ordering and duplicates.
"""

from enum import IntEnum

from feedwarden.functions.text import first_matching_label, full_match, is_in

# A date with an optional time. Only the format is checked, so 2024-99-99 also matches.
TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:?\d\d)?)?\n?"
)

_OVERSIZED_INTEGER_TYPES = [f"DECIMAL({precision},0)" for precision in range(19, 39)]


class TypeBit(IntEnum):
    """Bit flag for each value type."""

    NULL = 1
    BOOLEAN = 2
    INT = 4
    BIGINT = 8
    DOUBLE = 16
    TIMESTAMP = 32
    STRING = 64


INTEGER_BITS = TypeBit.INT | TypeBit.BIGINT
NUMBER_BITS = INTEGER_BITS | TypeBit.DOUBLE
ALL_BITS = sum(TypeBit)

# Value types compatible with each declared type; unlisted declared types accept any value.
COMPATIBLE_TYPE_BITS = {
    "INT": TypeBit.INT,
    "BIGINT": INTEGER_BITS,
    "FLOAT": NUMBER_BITS,
    "DOUBLE": NUMBER_BITS,
    "NUMERIC": NUMBER_BITS,
    "BOOLEAN": TypeBit.BOOLEAN,
    "TIMESTAMP": TypeBit.TIMESTAMP,
    "DATE": TypeBit.TIMESTAMP,
}


def fits_int32(number: str) -> str:
    """Check whether a number is in [-2**31, 2**31 - 1], using the range's symmetry around -0.5."""
    return f"(abs(CAST({number} AS DOUBLE) + 0.5D) <= 2147483647.5D)"


def type_bit(value: str, schema: str) -> str:
    """Return the type bit of a VARIANT ``value``, given its ``schema_of_variant`` as ``schema``.

    Arrays, objects and integers beyond 64 bits are classified as strings.
    """
    is_timestamp = full_match(f"CAST({value} AS STRING)", TIMESTAMP_PATTERN)
    return f"""CASE
        WHEN {schema} = 'STRING' THEN IF({is_timestamp}, {TypeBit.TIMESTAMP}, {TypeBit.STRING})
        WHEN {schema} = 'BIGINT' THEN IF({fits_int32(value)}, {TypeBit.INT}, {TypeBit.BIGINT})
        WHEN {schema} = 'BOOLEAN' THEN {TypeBit.BOOLEAN}
        WHEN {schema} = 'VOID' THEN {TypeBit.NULL}
        WHEN {is_in(schema, _OVERSIZED_INTEGER_TYPES)} THEN {TypeBit.STRING}
        WHEN {schema} = 'DOUBLE' OR startswith({schema}, 'DECIMAL') THEN {TypeBit.DOUBLE}
        ELSE {TypeBit.STRING}
    END"""


def type_name(bit: str) -> str:
    """Return the type name for a single type bit."""
    return first_matching_label(
        {member.name: f"{bit} = {member}" for member in TypeBit}
    )


def merged_type(mask: str) -> str:
    """Return the narrowest common type for the type bits set in ``mask``.

    Nulls are ignored. Numbers widen from INT to BIGINT to DOUBLE. Any other combination resolves
    to STRING, as does an all-null field.
    """
    candidates = {"STRING": f"{mask} = {TypeBit.NULL}"}
    for name in ("BOOLEAN", "TIMESTAMP", "INT", "BIGINT", "DOUBLE"):
        candidates[name] = (
            f"({mask} & ~{COMPATIBLE_TYPE_BITS[name] | TypeBit.NULL}) = 0"
        )
    return first_matching_label(candidates, otherwise="STRING")


def incompatible_type_bits(declared_type: str) -> str:
    """Return the bitmask of non-null value types that are incompatible with ``declared_type``."""
    branches = " ".join(
        f"WHEN '{name}' THEN {ALL_BITS & ~(bits | TypeBit.NULL)}"
        for name, bits in COMPATIBLE_TYPE_BITS.items()
    )
    return f"CASE {declared_type} {branches} ELSE 0 END"
