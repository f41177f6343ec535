"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each lives in a `.sql` file next to the code it describes. They ignore scale and storage, which makes them short
enough to read as a specification, and the tests compare every query with its definition. A `${name}` placeholder
expands to the definition with that name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition exists for `name`."""
    return name in _SQL_FILES


def get_sql_definition(name: str) -> str:
    """Return the SQL for `name` with placeholders expanded. It expects views named after the input tables."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{get_sql_definition(match[1])})", template
    )
