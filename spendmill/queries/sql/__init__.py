"""Reference DuckDB SQL for the queries, as run on an extract with the default settings.

These statements are an independent implementation that tests compare query results against. No job
runs them. Each expects the extract's tables as views and may use the views in `shared_views.sql`.
"""

from importlib.resources import files

_SHARED_VIEWS_NAME = "shared_views"


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    filenames = (
        file.name for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return sorted(
        {name.removesuffix(".sql") for name in filenames} - {_SHARED_VIEWS_NAME}
    )


def statement(query_name: str) -> str:
    return with_shared_views(_read_sql(query_name))


def with_shared_views(select_sql: str) -> str:
    """Prepend the shared view definitions to make a SELECT statement self-contained."""
    return f"{_read_sql(_SHARED_VIEWS_NAME)}SELECT * FROM (\n{select_sql}\n)"


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
