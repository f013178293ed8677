"""Reference implementations of each job in plain DuckDB SQL over the input tables, used to verify results in tests.

The statements favour clarity over performance. A statement can reference another by its
file name; `get_statement` prepends these dependencies as common table expressions (CTEs).
"""

import re
from importlib.resources import files

_SQL_BY_NAME = {
    entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
    for entry in files(__name__).iterdir()
    if entry.name.endswith(".sql")
}
STATEMENT_NAMES = frozenset(_SQL_BY_NAME)


def get_statement(name: str) -> str:
    """Return the named SQL statement with its dependencies included."""
    return prepend_dependencies(_SQL_BY_NAME[name])


def prepend_dependencies(sql: str) -> str:
    """Prepend the statements that ``sql`` depends on as CTEs."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_SQL_BY_NAME[name]})"
        for name in dict.fromkeys(_find_dependencies(sql))
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _find_dependencies(sql: str) -> list[str]:
    direct_deps = (
        name
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql)
        if name in STATEMENT_NAMES
    )
    return [
        dep
        for name in direct_deps
        for dep in (*_find_dependencies(_SQL_BY_NAME[name]), name)
    ]
