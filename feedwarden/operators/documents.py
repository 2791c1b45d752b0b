"""Parse a JSON string column exactly once per row."""

from pyspark.sql import DataFrame

from feedwarden.functions import json_text
from feedwarden.functions.text import bind
from feedwarden.functions.variants import document_root, has_long_number, parse_document
from feedwarden.operators.frames import with_columns_no_pushdown, with_columns
from feedwarden.operators.skew import repartition_if_small

DOCUMENT = document_root("document")


def with_parsed_document(
    df: DataFrame, json_expr: str, **fallback_columns: str
) -> DataFrame:
    """Add ``json_text`` and its parsed form ``document``, accessed through :data:`DOCUMENT`.

    ``document`` is null unless the text is a single, strictly valid JSON value. Parsing is lossy if
    the text exceeds a parser limit or contains a very long number. ``fallback_columns`` are computed
    only for those rows, from ``written``, a map of top-level keys to their raw JSON text.
    """
    json_df = with_columns(repartition_if_small(df), json_text=json_expr)
    exceeds_parser_limits = (
        f"octet_length(json_text) > {json_text.MIN_OVER_LIMIT_LENGTH}"
        f" AND {json_text.is_valid_json('json_text')}"
    )
    parsed = parse_document("json_text")
    parsed_with_placeholders = json_text.parse_with_placeholders("json_text")
    if not fallback_columns:
        fallback_document = (
            f"IF({exceeds_parser_limits}, {parsed_with_placeholders}, NULL)"
        )
        return with_columns_no_pushdown(
            json_df, document=f"coalesce({parsed}, {fallback_document})"
        )

    def build_struct(**expressions: str) -> str:
        return f"struct({', '.join(f'{sql} AS {name}' for name, sql in expressions.items())})"

    fallback_struct = build_struct(
        document=f"coalesce(parsed, {parsed_with_placeholders})", **fallback_columns
    )
    result_struct = f"""IF(
        IF(parsed IS NULL, {exceeds_parser_limits}, {has_long_number("json_text")}),
        {bind("written", json_text.extract_raw_members("json_text"), fallback_struct)},
        {build_struct(document="parsed", **dict.fromkeys(fallback_columns, "NULL"))}
    )"""
    return json_df.selectExpr(
        "*", f"inline(transform(array({parsed}), parsed -> {result_struct}))"
    )
