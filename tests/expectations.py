"""Expected results for queries that have an exact SQL or brute-force reference."""

from functools import cache
from pathlib import Path

import duckdb

from feedwarden.plans import sql
from tests.brute_force import contracts, decisions, drift, feed
from tests.brute_force.terms import Tables

# IDs that only need to be stable and values with no fixed format. The job tests cover these.
NONDETERMINISTIC_COLUMNS = {
    "resolve_drift": ["event_id"],
    "stream_resolve_drift": ["event_id"],
    "stream_shared_drift_log": ["event_id"],
    "backfill_healed_records": ["record"],
    "build_run_audit": ["run_id"],
}

load_tables = cache(Tables)


def find_brute_force_reference(query: str):
    modules = (contracts, decisions, drift, feed)
    return next(
        (getattr(module, query) for module in modules if hasattr(module, query)), None
    )


def has_exact_reference(query: str) -> bool:
    return query in sql.names() or find_brute_force_reference(query) is not None


def compute_expected_rows(query: str, folder: str):
    if query not in sql.names():
        return list(find_brute_force_reference(query)(load_tables(folder)))
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql.get_sql_statement(query)).to_arrow_table()
