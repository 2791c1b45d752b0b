"""Expected output column names and types for each named query."""

from pathlib import Path

from pyspark.sql import DataFrame

_LINES = Path(__file__).with_suffix(".txt").read_text().splitlines()

COLUMNS = dict(line.split(": ", 1) for line in _LINES)


def format_schema(df: DataFrame) -> str:
    return ", ".join(map(" ".join, df.dtypes))
