"""DuckDB SQL definitions for the corpus query columns that have an exact specification."""

from importlib import resources


def read_corpus_sql(name: str) -> str:
    """Read the SQL statement from the package resource ``<name>.sql``."""
    return (resources.files(__package__) / f"{name}.sql").read_text(encoding="utf-8")
