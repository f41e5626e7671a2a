"""Reference SQL for validating some of the corpus queries against DuckDB."""

from collections.abc import Callable

from claimcloak.sql import statement_path


def get_corpus_sql(query: Callable) -> str:
    """Return the DuckDB SQL statement that produces the same rows as a query function."""
    return statement_path(query).read_text("utf-8")
