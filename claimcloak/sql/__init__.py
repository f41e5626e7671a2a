"""Reference SQL for validating query results with DuckDB.

Each query with an exact result has a `sql/<query name>.sql` file next to its module. The
statements are written for clarity rather than speed, expect the warehouse tables as views, and
may use the common table expressions in `common.sql`.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

COMMON_SQL_PATH = Path(__file__).with_name("common.sql")


def statement_path(query: Callable) -> Path:
    """Return the path to a query function's reference SQL file, which may not exist."""
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def load_statement(query: Callable) -> str:
    """Build the complete DuckDB statement that returns the same rows as a query function."""
    return f"{COMMON_SQL_PATH.read_text()}SELECT * FROM (\n{statement_path(query).read_text('utf-8')})"
