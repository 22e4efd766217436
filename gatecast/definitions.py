"""Reference SQL statements used to validate query results.

Each package stores them in its `sql` directory. They use the DuckDB dialect, read from views named
after the input tables, and favor clarity over performance. `{{name}}` references another statement.
"""

import re
from functools import cache
from pathlib import Path

_REFERENCE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def names() -> list[str]:
    """Return the sorted names of all reference statements."""
    return sorted(_find_sql_files())


def render_sql(name: str) -> str:
    """Render a statement, recursively inlining its references as subqueries."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return _REFERENCE_PATTERN.sub(lambda match: f"(\n{render_sql(match[1])})", template)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}
