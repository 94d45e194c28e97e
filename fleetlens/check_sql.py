"""DuckDB reference SQL for validating query results, stored in a ``sql`` directory next to each query's code.

The statements are written for clarity on small datasets and serve as an independent check. A ``{{name}}`` placeholder
expands to the named statement as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_check_sql(name: str) -> bool:
    """Return whether a reference SQL statement with this name exists."""
    return name in _SQL_FILES


def load_check_sql(name: str) -> str:
    """Load the named SQL statement with its subqueries expanded."""
    return expand_subqueries(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_subqueries(statement: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with the corresponding subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_check_sql(match[1])})", statement
    )
