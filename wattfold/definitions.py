"""Reference SQL definitions used to verify query results with DuckDB.

Each definition is a ``.sql`` file next to its query's code. An optional first line,
``-- uses: a, b``, lists the other definitions that it references as tables.
"""

from functools import cache
from pathlib import Path

USES_DIRECTIVE = "-- uses:"


@cache
def definition_files() -> dict[str, Path]:
    """Return the path of each SQL definition, keyed by name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_definition(name: str) -> str:
    """Load a definition as a SQL statement that depends only on the input tables."""
    return inline_dependencies(definition_files()[name].read_text())


def inline_dependencies(sql: str) -> str:
    """Prepend a statement's transitive dependencies as CTEs."""
    ctes = _resolve_dependencies(sql) | {"result": sql}
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
        + "\nSELECT * FROM result"
    )


def _resolve_dependencies(sql: str) -> dict[str, str]:
    ctes = {}
    if sql.startswith(USES_DIRECTIVE):
        for name in (
            sql.splitlines()[0].removeprefix(USES_DIRECTIVE).replace(",", " ").split()
        ):
            body = definition_files()[name].read_text()
            ctes |= _resolve_dependencies(body) | {name: body}
    return ctes
