"""Render conversations as training text with loss spans."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame

from feedwarden.llm.templates import OutputBuffer, Template, compile_template
from feedwarden.operators.folding import fold_in_order, map_batches
from feedwarden.operators.frames import project, union_by_name, aggregate_by
from feedwarden.operators.ordering import with_rank
from feedwarden.operators.skew import skew_aware_join
from feedwarden.scratch import materialize

TURNS_PER_PART = 256

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

CHAT_MARKUP_TEMPLATE = r"""
{%- for message in messages -%}
    {{ turn_start + message.role + '\n' }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.content }}{% endgeneration %}
    {%- else -%}
        {{ message.content }}
    {%- endif -%}
    {{ turn_end + '\n' }}
{%- endfor -%}
{%- if add_generation_prompt %}{{ turn_start + 'assistant\n' }}{% endif -%}
"""

_TURN_ORDER = ["unnumbered", "turn", "role", "text"]


def build_chat_markup_template(add_generation_prompt: bool = False) -> Template:
    """Build the default template, with markers around each turn and loss on assistant text."""
    markers = {"turn_start": TURN_START, "turn_end": TURN_END}
    return compile_template(
        CHAT_MARKUP_TEMPLATE, add_generation_prompt=add_generation_prompt, **markers
    )


def escape(text: str, control_prefixes: Iterable[str] = ("<|",)) -> str:
    """Double each backslash, then insert a backslash into every control token prefix."""
    text = text.replace("\\", "\\\\")
    for prefix in control_prefixes:
        text = re.sub(
            f"(?<={re.escape(prefix[0])})(?={re.escape(prefix[1:])})", r"\\", text
        )
    return text


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_conversations(
    turns: DataFrame,
    template: Template | None = None,
    *,
    control_prefixes: tuple[str, ...] = ("<|",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``, by default as chat markup.

    Returns one row per ``conv_id`` and ``part`` (zero-based, out of ``parts``), with ``text`` and
    its ``loss_spans`` as end-exclusive code point offsets. Conversations with more than
    ``turns_per_part`` turns are split into parts that are rendered in parallel; concatenating the
    parts gives the full conversation. Roles and texts are escaped before rendering to prevent
    control token injection.

    Null roles and texts are treated as empty, and long texts are not truncated. Turns are ordered
    by number (nulls last), then by role and text; duplicate rows produce duplicate turns. A null
    ``conv_id`` is treated as a regular id. Other columns are ignored, and empty input produces
    empty output.
    """
    if any(len(prefix) < 2 or "\\" in prefix for prefix in control_prefixes):
        raise ValueError(
            "A control prefix needs two characters or more, and no backslash."
        )
    template = template or build_chat_markup_template()

    def render_part(rows: Iterator[dict]) -> Iterator[dict]:
        rows, output = list(rows), OutputBuffer()
        part_key = rows[0]["piece"]
        num_turns = rows[0]["length"] or len(rows)
        for index, row in enumerate(rows, part_key["part"] * turns_per_part):
            role = escape(row["role"], control_prefixes).replace("\n", "\\\n")
            template.write_turn(
                output, role, escape(row["text"], control_prefixes), index, num_turns
            )
        num_parts = -(-num_turns // turns_per_part)
        yield {
            **part_key,
            "parts": num_parts,
            "text": "".join(output.pieces),
            "loss_spans": output.spans,
        }

    schema = """conv_id BIGINT, part BIGINT, parts BIGINT, text STRING,
        loss_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"""
    return fold_in_order(
        _split_into_parts(turns, turns_per_part),
        "piece",
        _TURN_ORDER,
        render_part,
        schema,
    )


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add the grouping key ``piece``. Only long conversations are ranked and have a ``length``."""
    rows = project(
        turns,
        "turn",
        talk="struct(conv_id)",
        unnumbered="turn IS NULL",
        role="coalesce(role, '')",
        text="coalesce(text, '')",
    )
    turn_counts = aggregate_by(rows, ["talk"], length="count(*)")
    long_conversations = materialize(turn_counts.filter(f"length > {turns_per_part}"))
    rows = skew_aware_join(
        rows, long_conversations, ["talk"], "left", spread_by="turn, text"
    )
    turn_dfs = [project(rows.filter("length IS NULL"), "*", place="1L")]
    if not long_conversations.isEmpty():
        turn_dfs.append(
            with_rank(rows.filter("length IS NOT NULL"), ["talk"], _TURN_ORDER, "place")
        )
    part_key_expr = f"struct(talk.conv_id, (place - 1) DIV {turns_per_part} AS part)"
    return project(union_by_name(turn_dfs), "length", *_TURN_ORDER, piece=part_key_expr)


def parse_turns(text: str) -> Iterator[tuple[str, str]]:
    """Yield unescaped (role, text) pairs from chat markup, ignoring an open generation prompt."""
    for turn in text.split(f"{TURN_END}\n")[:-1]:
        match = re.fullmatch(
            rf"{re.escape(TURN_START)}((?:\\.|[^\\\n])*)\n(.*)", turn, re.DOTALL
        )
        yield unescape(match[1]), unescape(match[2])


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Hash the content of conversations in chat markup, to audit them against their source.

    Returns one row per ``conv_id`` with ``n_turns``, ``turns_sha256`` (over each role and text,
    both newline-terminated), ``loss_chars`` and ``loss_sha256`` (over the unescaped loss spans),
    and ``formatted_chars``. Single-part conversations are hashed map-side. SHA-256 is sequential,
    so multi-part conversations are streamed through a single task, one part at a time.
    """
    digest_schema = """conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT,
        loss_sha256 STRING, formatted_chars BIGINT"""
    spans_type = formatted.schema["loss_spans"].dataType.simpleString()

    def hash_single_part(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for part in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield _hash_conversation([part]) if part["parts"] == 1 else part

    def hash_multi_part(parts: Iterator[dict]) -> Iterator[dict]:
        first = next(parts)
        yield (
            first
            if first["part"] is None
            else _hash_conversation(chain([first], parts))
        )

    intermediate_schema = (
        f"{digest_schema}, part BIGINT, text STRING, loss_spans {spans_type}"
    )
    partially_hashed = map_batches(formatted, hash_single_part, intermediate_schema)
    return fold_in_order(
        partially_hashed, "conv_id", ["part"], hash_multi_part, digest_schema
    )


def _hash_conversation(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    row = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        text = part["text"]
        row["conv_id"] = part["conv_id"]
        row["formatted_chars"] += len(text)
        for role, content in parse_turns(text):
            row["n_turns"] += 1
            turns_hash.update(f"{role}\n{content}\n".encode())
        for span in part["loss_spans"]:
            content = unescape(text[span["start"] : span["end"]])
            row["loss_chars"] += len(content)
            loss_hash.update(content.encode())
    return {
        **row,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
