"""Reference implementations of the jobs in DuckDB SQL, over views named after the input tables.

The queries live in the ``sql`` directories next to the jobs. They favour readability over speed, and
the tests compare job output against them. They assume that no input table is empty. A ``{{name}}``
placeholder expands to the query of that name as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_SUBQUERY_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def has_specification(name: str) -> bool:
    """Return whether ``name`` has a reference query. Fitted models and sketches cannot be expressed in SQL."""
    return name in _SQL_FILES


def render_specification(name: str) -> str:
    """Return the SQL for a job or intermediate table, with subquery placeholders expanded recursively."""
    return _SUBQUERY_PATTERN.sub(
        lambda match: f"(\n{render_specification(match[1])})",
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
