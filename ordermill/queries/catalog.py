"""Discovery of the named queries and the reference SQL for their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from ordermill.queries import (
    ingest,
    loads,
    marts,
    predictions,
    quality,
    review,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_FOLDER = files("ordermill.queries") / "sql"


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (ingest, quality, loads, marts, review, streams, predictions)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_expected_sql(name: str) -> str | None:
    """Return the DuckDB SQL for a query's expected result, or None if it has no SQL file.

    The SQL reads a data folder's tables. An `{other}` placeholder expands to `other.sql` as a subquery.
    """
    sql_file = _SQL_FOLDER / f"{name}.sql"
    if not sql_file.is_file():
        return None
    template = sql_file.read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{load_expected_sql(match[1])})", template
    )
