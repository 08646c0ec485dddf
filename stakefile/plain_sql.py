"""Reference implementations of the built-in queries in plain DuckDB SQL.

Each statement is stored in the `sql` folder next to its query and assumes the query's default
arguments. The statements are not meant to scale; tests and auditors use them to verify the Spark
jobs.
"""

from collections.abc import Callable
from importlib import resources


def get_plain_sql(query: Callable[..., object]) -> str | None:
    """Return the reference SQL for a query function, or None if it has no SQL equivalent."""
    sql_file = resources.files(query.__module__) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text("utf-8") if sql_file.is_file() else None
