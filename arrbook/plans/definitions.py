"""Reference SQL definitions of the queries, in the DuckDB dialect.

They favor readability over performance, and the tests validate the Spark plans against them. In a file's
header, ``uses`` lists the SQL files it depends on and ``returns`` declares the result schema. In its body,
``{{name}}`` inlines another file as a subquery, so that it reads any tables redefined by the preceding CTEs.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def list_defined_queries() -> list[str]:
    """Return the sorted names of the queries that have an exact SQL definition."""
    names = (
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )
    return sorted(name for name in names if result_columns(name))


def result_columns(name: str) -> list[tuple[str, str]]:
    """Return a query's result schema as (column name, type) pairs."""
    return re.findall(r"(\w+) (\w+)", _read_header_field(name, "returns"))


def build_query_sql(name: str) -> str:
    """Build a single SQL statement that evaluates the named file against views named after the source tables."""
    columns = ", ".join(
        f'{_cast(column, sql_type)} AS "{column}"'
        for column, sql_type in result_columns(name)
    )
    return f"SELECT {columns or '*'} FROM {_subquery(name)}"


def _cast(column: str, sql_type: str) -> str:
    return (
        f'make_timestamp(epoch_us("{column}"))'
        if sql_type == "timestamp"
        else f'CAST("{column}" AS {sql_type})'
    )


def _subquery(name: str) -> str:
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    expanded = re.sub(r"\{\{(\w+)\}\}", lambda match: _subquery(match.group(1)), ctes)
    return f"(WITH {expanded}\nSELECT * FROM {name})"


def _resolve_dependencies(name: str) -> list[str]:
    """Return ``name`` and its transitive dependencies in topological order."""
    direct_deps = re.findall(r"\w+", _read_header_field(name, "uses"))
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in direct_deps
                    for cte_name in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


def _read_header_field(name: str, field: str) -> str:
    match = re.search(
        rf"^-- {field}:(.*\n(?:--  .*\n)*)", _read_sql(name), re.MULTILINE
    )
    return match.group(1) if match else ""


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
