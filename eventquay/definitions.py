"""Reference SQL that specifies each job's expected output and is not optimized for scale.

A job's definition is a SQL file with the job's name, next to its module. It uses the DuckDB
dialect and queries views named after the datasets. Tests compare each job's output against it.
Processing-time columns are excluded.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

# A `{{name}}` placeholder expands to the subquery in this directory's `name.sql`.
_SUBQUERY_DIR = Path(__file__).parent / "operators"
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def get_sql_definition(job: Callable) -> str | None:
    """Return the reference SQL for `job`, or None if its result can't be expressed in SQL."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return _expand_sql_template(path) if path.exists() else None


def _expand_sql_template(path: Path) -> str:
    sql = path.read_text(encoding="utf-8")
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: f"(\n{_expand_sql_template(_SUBQUERY_DIR / f'{match[1]}.sql')})",
        sql,
    )
