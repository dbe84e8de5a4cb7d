"""DuckDB reference SQL that the tests compare query results against.

Each statement is stored in the `sql` directory of its query's package. It favours readability over
speed and reads the same tables as views. A `{{name}}` placeholder expands to the named statement.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_reference_sql(name: str) -> bool:
    return name in _SQL_FILES


def get_reference_sql(name: str) -> str:
    """Return the named reference SQL with all placeholders expanded."""
    return expand_sql_template(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql_template(template: str) -> str:
    """Replace each `{{name}}` placeholder with the corresponding reference SQL."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: get_reference_sql(match[1]), template)
