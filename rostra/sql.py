"""Reference SQL for validating query results against another engine.

The statements live in ``sql`` folders next to the query code and are written for DuckDB, using the
export table names. A ``${name}`` placeholder inlines another statement as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Return the SQL for the query or subquery ``name``, with all placeholders expanded."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
