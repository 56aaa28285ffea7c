"""Discovery of named queries and loading of their reference SQL."""

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PLANS_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def named_queries() -> dict[str, Query]:
    """Return the public functions of every topic's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"{__package__}.{path.parent.name}.queries")
        for path in sorted(_PLANS_DIR.glob("*/queries.py"))
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_query_sql(query: Query) -> str | None:
    """Load the DuckDB reference SQL for `query`, or return None if it has none. The SQL expects the input tables as views.

    A `-- uses: a, b` line includes `common/a.sql` and `common/b.sql` as CTEs named `a` and `b`.
    """
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not path.exists():
        return None
    statement = path.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{cte_sql})"
        for name, cte_sql in _resolve_sql_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_sql_dependencies(statement: str) -> dict[str, str]:
    """Return the transitive dependencies of `statement` as a name-to-SQL mapping, in topological order."""
    dependencies = {}
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            cte_sql = (_PLANS_DIR / "common" / f"{name}.sql").read_text(
                encoding="utf-8"
            )
            dependencies |= _resolve_sql_dependencies(cte_sql) | {name: cte_sql}
    return dependencies
