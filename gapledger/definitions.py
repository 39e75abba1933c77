"""Reference implementations of the jobs, written as plain DuckDB SQL over the input tables.

The SQL favours obvious correctness over speed and shares no logic with the Spark code, so the tests
cross-check the two. A `{{name}}` placeholder in a file expands to the contents of `name.sql`.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    """Return whether the job has reference SQL. Workbooks, estimates and models cannot be expressed in SQL."""
    return name in _SQL_FILES


def read_definition_sql(name: str) -> str:
    """Read the named job's reference SQL, expanding placeholders recursively."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: read_definition_sql(match[1]), template
    )
