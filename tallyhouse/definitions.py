"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each definition is stored in the `sql` directory of the package that implements the query. They
are written for clarity, not speed, and the tests compare the Spark results against them.

A `-- uses: a, b` line declares dependencies on other definitions. An entry `a as t` substitutes
definition `a` for the table or definition `t` in subsequent entries.
"""

from pathlib import Path

_USES_PREFIX = "-- uses: "
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _SQL_FILES


def load_definition(name: str, provided: frozenset[str] = frozenset()) -> str:
    """Load the named SQL definition and its dependencies, except those already `provided`."""
    return with_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"), provided)


def with_dependencies(statement: str, provided: frozenset[str] = frozenset()) -> str:
    """Prepend the dependencies of `statement` as common table expressions."""
    directives = [
        line.removeprefix(_USES_PREFIX)
        for line in statement.splitlines()
        if line.startswith(_USES_PREFIX)
    ]
    ctes = []
    for entry in (entry for directive in directives for entry in directive.split(", ")):
        name, _, alias = entry.partition(" as ")
        if name not in provided:
            ctes.append(f"{alias or name} AS (\n{load_definition(name, provided)})")
        provided |= {alias}
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"
        if ctes
        else statement
    )
