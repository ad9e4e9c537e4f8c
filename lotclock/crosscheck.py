"""Reference SQL for cross-checking query results with DuckDB.

A query's reference SQL is in a ``.sql`` file named after the query, next to its module. It reads
the warehouse tables by name, and may use the relations defined in ``listing_relations.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

RELATIONS_SQL_PATH = Path(__file__).with_name("listing_relations.sql")


def prepend_shared_relations(sql: str) -> str:
    """Wrap ``sql`` in a complete statement that defines the shared relations."""
    return f"{RELATIONS_SQL_PATH.read_text()}SELECT * FROM (\n{sql}\n)"


def get_crosscheck_sql(query: Callable) -> str | None:
    """Return a query function's reference SQL, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return prepend_shared_relations(sql_path.read_text()) if sql_path.exists() else None
