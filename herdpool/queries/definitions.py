"""Reference SQL definitions of the queries, for DuckDB. They specify expected results and are not tuned for scale.

``sql/<query>.sql`` may start with a ``-- uses: a, b`` line declaring dependencies on shared views in ``sql/views``.
"""

from importlib import resources

_SQL_FOLDER = resources.files("herdpool.queries") / "sql"
_USES_PREFIX = "-- uses:"


def load_sql_definition(name: str) -> str:
    """Load a query's SQL as a single self-contained statement over the tables in a data directory."""
    return with_views((_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8"))


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have an SQL definition."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_FOLDER.iterdir()
        if file.name.endswith(".sql")
    )


def with_views(sql: str) -> str:
    """Prepend a statement's direct and transitive view dependencies as CTEs."""
    views = _resolve_view_dependencies(sql)
    ctes = ",\n".join(f"{name} AS (\n{view_sql}\n)" for name, view_sql in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if views else sql


def _resolve_view_dependencies(sql: str) -> dict[str, str]:
    first_line = sql.lstrip().partition("\n")[0]
    views = {}
    for name in (
        first_line.removeprefix(_USES_PREFIX).replace(",", " ").split()
        if first_line.startswith(_USES_PREFIX)
        else []
    ):
        view_sql = (_SQL_FOLDER / "views" / f"{name}.sql").read_text(encoding="utf-8")
        views |= _resolve_view_dependencies(view_sql) | {name: view_sql}
    return views
