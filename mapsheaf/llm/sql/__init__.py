"""DuckDB queries equivalent to some of the reports, for tables where doc_id is a primary key."""

from importlib.resources import files


def load_sql(name: str) -> str:
    """Return the contents of ``<name>.sql`` from this package."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
