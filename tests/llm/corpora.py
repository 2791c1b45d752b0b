"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
import re
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from feedwarden.llm.corpus import DOCUMENTS
from tests.support import assert_same_rows, make_dataframe

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Column names that the operators use internally, plus some that need special quoting.
CONFLICTING_COLUMN_NAMES = """row row_id key kept copies copy rate draw rank node shard slot score tokens
    spans recipe chunks verdict digest family origin offset sequence_id a.b `c`""".split()


def prose(
    seed, words: int = 80, syllables: str = "ta ren mo li sun ka pe dor vi an"
) -> str:
    """Generate sentences of synthetic words built from random syllables."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    separators = [" "] * 20 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        + rng.choice(separators)
        for _ in range(words)
    ).strip()


def apply_random_edits(text: str, seed, num_edits: int) -> str:
    """Return the text with words randomly replaced, deleted or inserted."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_word = f"edit{rng.randrange(50)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [new_word], [], [words[index], new_word]]
        )
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return (id, text) pairs with nulls, blanks, very long text, and duplicate rows and IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "ÄÖÜ straße 😀 日本語 İ é \x00   <|endoftext|> it's \x1c ΟΔΟΣ"),
        (9005, prose("long", 60_000)),
        (9006, prose("repeated")),
        (9006, prose("repeated")),
        (9007, prose("one of two")),
        (9007, prose("the other")),
        (None, prose("repeated")),
        (None, None),
        (-(2**62), "word"),
    ]


def documents(spark, rows, add_conflicting_columns: bool = True) -> DataFrame:
    """Build documents from (id, text[, lang, source]), adding conflicting columns by default."""
    full_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or None,) for row in rows
    ]
    docs = make_dataframe(spark, DOCUMENTS.schema, full_rows)
    extra_columns = [
        lit("mine").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if add_conflicting_columns
    ]
    return docs.select("*", *extra_columns)


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def assert_matches_sql(actual: DataFrame, statement: str, folder: str) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(folder, "documents.parquet"))).create_view(
            "documents"
        )
        expected = connection.sql(statement).to_arrow_table()
    actual = actual.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
