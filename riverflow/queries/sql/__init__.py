"""Brute-force DuckDB SQL reference implementations of the queries, not intended to scale.

The tests compare each query with its reference SQL. Each ``<name>.sql`` is a single ``SELECT`` over the input
tables and the dependencies listed on its ``-- uses:`` line.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PREFIX = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of all SQL statements, including shared dependencies."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the transitive dependencies of ``sql``, keyed by name, in topological order."""
    dependencies = {}
    for line in sql.splitlines():
        for name in (
            line.removeprefix(_USES_PREFIX).split()
            if line.startswith(_USES_PREFIX)
            else ()
        ):
            dependency_sql = (_SQL_DIR / f"{name}.sql").read_text()
            dependencies |= resolve_dependencies(dependency_sql) | {
                name: dependency_sql
            }
    return dependencies


def compose_query(sql: str) -> str:
    """Build a self-contained query from ``sql``, with its dependencies as materialised CTEs."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{cte_sql})"
        for name, cte_sql in resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def load_query(name: str) -> str:
    """Load the named SQL statement as a self-contained query."""
    return compose_query((_SQL_DIR / f"{name}.sql").read_text())
