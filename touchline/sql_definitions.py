"""Reference SQL queries that define each job's expected output, in DuckDB's dialect.

The queries live in the `sql` directories next to the jobs, and the tests compare each job against its query. They
are written for clarity rather than scale. A `{{name}}` placeholder expands to the query in `name.sql` as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path


def get_sql_definitions() -> dict[str, str]:
    """Return all queries keyed by file stem, with placeholders expanded."""
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }

    def render_template(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: f"(\n{render_template(match[1])})",
            templates[name],
        )

    return {name: render_template(name) for name in templates}
