"""Independent DuckDB SQL implementations of some of the named queries.

The statements expect each table to be registered as a view with the same name.
"""

from importlib import resources


def get_sql_statement(query_name: str) -> str:
    """Return the SQL statement for the named query."""
    return (
        resources.files(__name__)
        .joinpath(f"{query_name}.sql")
        .read_text(encoding="utf-8")
    )


def names() -> set[str]:
    """Return the names of the queries that have a SQL implementation."""
    filenames = (resource.name for resource in resources.files(__name__).iterdir())
    return {
        filename.removesuffix(".sql")
        for filename in filenames
        if filename.endswith(".sql")
    }
