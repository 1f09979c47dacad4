"""Reference SQL for each query, used as documentation and as a test oracle.

A query's SQL is stored in ``sql/<query name>.sql`` next to its module and uses the DuckDB dialect.
It is written for clarity, not for scale. A ``-- uses: a, b`` line includes the named shared views
as CTEs.
"""

import inspect
import re
from pathlib import Path

from shelfrank.registry import Query

SHARED_VIEWS_DIR = Path(__file__).parent / "plans" / "sql" / "shared"


def build_query_sql(query: Query) -> str | None:
    """Build a self-contained statement over the input tables, or None if the query has no SQL."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not path.exists():
        return None
    body = path.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{view_sql})"
        for name, view_sql in _resolve_view_dependencies(body).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if ctes else body


def _resolve_view_dependencies(sql: str) -> dict[str, str]:
    """Return the shared views that ``sql`` transitively depends on, in dependency order."""
    views = {}
    for names in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in names.split(", "):
            view_sql = (SHARED_VIEWS_DIR / f"{name}.sql").read_text(encoding="utf-8")
            views |= _resolve_view_dependencies(view_sql) | {name: view_sql}
    return views
