"""Reference SQL definitions of the queries.

Every query with an exactly defined result has a ``.sql`` file in its package. The statements use
DuckDB's dialect, favour readability over speed, and build on the views in ``shared_views.sql``.
"""

import inspect
from collections.abc import Callable
from importlib import resources


def get_sql_definition(query: Callable) -> str | None:
    """Return the query's self-contained SQL over the input tables, or None if it has none."""
    sql_file = (
        resources.files(inspect.getmodule(query).__package__) / f"{query.__name__}.sql"
    )
    return (
        inline_shared_views(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def inline_shared_views(select_sql: str) -> str:
    """Prepend the shared view definitions so that a statement depends only on the input tables."""
    views_sql = (resources.files(__package__) / "shared_views.sql").read_text(
        encoding="utf-8"
    )
    return f"{views_sql}\nSELECT * FROM (\n{select_sql}\n)"
