"""Reference DuckDB SQL for each query's expected result, written independently of the Spark implementation.

A query's SQL file is in the `sql` folder next to its module. A `$name` placeholder expands
to the shared fragment `sql/name.sql` in the package root.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def expected_sql(query: Callable, variant: str = "") -> str | None:
    """Return the reference SQL for a query function, or None if it has none.

    Surrogate key values are arbitrary, so a query that returns newly generated keys has only the
    `_without_keys` variant.
    """
    sql_file = (
        files(query.__module__.rpartition(".")[0])
        / "sql"
        / f"{query.__name__}{variant}.sql"
    )
    return (
        expand_fragments(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def expand_fragments(sql: str) -> str:
    """Recursively replace each `$name` placeholder with its shared SQL fragment."""

    def load_fragment(match: re.Match) -> str:
        return expand_fragments(
            (files("starmart") / "sql" / f"{match[1]}.sql").read_text(encoding="utf-8")
        )

    return re.sub(r"\$([a-z_0-9]+)", load_fragment, sql)
