"""Reference SQL statements that define each query's expected result.

A query's statement is the ``.sql`` file of the same name next to its module, written in DuckDB's
dialect against the dataset's tables. A first line such as ``-- uses: outcomes`` includes shared CTEs
from the ``.sql`` files in ``probelake/operators``. No job runs these statements: they document the
queries, and the tests compare the results of both.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "operators"


def _resolve_definitions(statement: str) -> dict[str, str]:
    """Return the shared definitions that ``statement`` requires, in dependency order."""
    definitions: dict[str, str] = {}
    uses_match = re.match(r"-- uses: (.+)", statement)
    for name in uses_match.group(1).split(", ") if uses_match else ():
        sql = (_SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
        definitions |= _resolve_definitions(sql) | {name: sql}
    return definitions


def with_definitions(statement: str) -> str:
    """Return ``statement`` as runnable SQL, with its shared definitions prepended as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_definitions(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def get_query_sql(query: Callable) -> str | None:
    """Return the complete reference SQL for ``query``, or None if it has none."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return with_definitions(path.read_text(encoding="utf-8")) if path.exists() else None
