"""Reference DuckDB queries for the reports and rehearsals, run against views named after the tables.

The queries favor readability over scalability, and the tests compare the Spark results against them. Each is
stored in the ``sql`` folder next to its Spark implementation. A first line such as ``-- with: a, b`` declares its
dependencies, which become common table expressions (CTEs). Statements in ``plans/sql`` are used only as CTEs.
"""

from collections import ChainMap
from functools import cache
from importlib.resources import files

_CTE_DIRECTIVE = "-- with:"
_RESULT_PACKAGES = ("larder.reports", "larder.rehearsals")


def list_sql_queries() -> list[str]:
    """Return the names of the reports and rehearsals that have a reference query."""
    return sorted(
        name for package in _RESULT_PACKAGES for name in _load_statements(package)
    )


def get_equivalent_sql(name: str) -> str:
    """Return the named query with its dependencies included as CTEs."""
    return prepend_ctes(_get_statement(name))


def prepend_ctes(statement: str) -> str:
    """Prepend the dependencies declared on the statement's first line as CTEs."""
    ctes: dict[str, str] = {}
    query = _collect_ctes(statement, ctes)
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body}\n)" for name, body in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query}\n)" if ctes else query


def _collect_ctes(statement: str, ctes: dict[str, str]) -> str:
    """Add dependencies to ``ctes`` in topological order and return the statement without its directive."""
    if statement.startswith(_CTE_DIRECTIVE):
        header, _, statement = statement.partition("\n")
        for name in map(str.strip, header.removeprefix(_CTE_DIRECTIVE).split(",")):
            ctes.setdefault(name, _collect_ctes(_get_statement(name), ctes))
    return statement.strip()


def _get_statement(name: str) -> str:
    return ChainMap(*map(_load_statements, ("larder.plans", *_RESULT_PACKAGES)))[name]


@cache
def _load_statements(package: str) -> dict[str, str]:
    sql_files = (
        entry
        for entry in (files(package) / "sql").iterdir()
        if entry.name.endswith(".sql")
    )
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text(encoding="utf-8")
        for sql_file in sql_files
    }
