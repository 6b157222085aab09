"""Equivalent DuckDB queries for some of the jobs, returning the same rows from the same tables.

Most jobs decode or write shapefiles, which can't be expressed in SQL.
"""

from importlib.resources import files


def load_statement(name: str) -> str:
    """Return the contents of ``<name>.sql`` in this package."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
