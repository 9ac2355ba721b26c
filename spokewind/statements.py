"""Reference SQL queries for validating jobs that produce exact results.

Each query is named after its job and stored in the ``sql`` folder of the job's package. Queries
run on DuckDB over the six input tables and favor simplicity over scalability. Shared views are
stored in ``sources/sql`` and declared on a query's first line as ``-- uses: a, b``.
"""

import re
from collections.abc import Callable
from importlib.resources import files

_USES_PATTERN = re.compile(r"\A-- uses: (.*)\n")


def has_statement(job: Callable) -> bool:
    """Return whether the job has a reference SQL file."""
    return _statement_file(job).is_file()


def load_statement(job: Callable) -> str:
    """Load the job's reference SQL as a self-contained query."""
    return with_views(_statement_file(job).read_text(encoding="utf-8"))


def with_views(query: str) -> str:
    """Prepend the query's direct and transitive view dependencies as CTEs."""
    views: dict[str, str] = {}

    def resolve_views(sql: str) -> str:
        uses_match = _USES_PATTERN.match(sql)
        for name in uses_match.group(1).split(", ") if uses_match else ():
            view_file = files("spokewind.sources") / "sql" / f"{name}.sql"
            views[name] = resolve_views(view_file.read_text(encoding="utf-8"))
        return _USES_PATTERN.sub("", sql).strip()

    body = resolve_views(query)
    if not views:
        return body
    ctes = ",\n".join(f"{name} AS (\n{view}\n)" for name, view in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def _statement_file(job: Callable):
    return files(job.__module__) / "sql" / f"{job.__name__}.sql"
