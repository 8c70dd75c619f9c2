"""Independent DuckDB SQL reference implementations, used by tests to verify query results.

``<query>.sql`` defines one query. It may reference the landed tables by name, and the views in
``views/<view>.sql``. A view in ``views/<query>/`` takes precedence for that query.
"""

import re
from importlib.resources import files

_FOLDER = files(__package__)
_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")


def _add_view_dependencies(query_name: str, sql: str, views: dict[str, str]) -> None:
    """Recursively add the views referenced by ``sql`` to ``views``, in dependency order."""
    for name in _TABLE_NAME_PATTERN.findall(sql):
        for path in (
            _FOLDER / f"views/{query_name}/{name}.sql",
            _FOLDER / f"views/{name}.sql",
        ):
            if name not in views and path.is_file():
                definition = path.read_text(encoding="utf-8")
                _add_view_dependencies(query_name, definition, views)
                views[name] = definition


def duckdb_sql(query_name: str) -> str:
    """Return a self-contained SQL statement for ``query_name``, with its views as CTEs."""
    sql = (_FOLDER / f"{query_name}.sql").read_text(encoding="utf-8")
    views = {}
    _add_view_dependencies(query_name, sql, views)
    ctes = ",\n".join(
        f"{name} AS (\n{definition})" for name, definition in views.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if views else sql


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    names = (entry.name for entry in _FOLDER.iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))
