"""Reference SQL implementations of the jobs, in DuckDB's dialect.

The queries are stored in `sql` folders next to the jobs and share no code with them, so running
both on the same tables cross-checks the results. They favour readability over performance. In a
file, `{{name}}` is a placeholder for the contents of `name.sql`.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def expand_sql(text: str) -> str:
    """Recursively replace each `{{name}}` placeholder with the SQL it references."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_statement(match[1]), text)


def load_statement(name: str) -> str:
    """Load and expand the named statement, which queries views named after the input tables."""
    return expand_sql(_FILES[name].read_text(encoding="utf-8").strip())


def has_statement(name: str) -> bool:
    """Return whether the named statement exists. Estimates and models have no reference SQL."""
    return name in _FILES
