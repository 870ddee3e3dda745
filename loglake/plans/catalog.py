"""Lookup of named queries and the reference SQL for their expected results."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from loglake.plans import health, ingest, live, maintenance, metrics, models, reports

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the public functions of this package's query modules, keyed by name."""
    return {
        name: member
        for module in (ingest, metrics, maintenance, live, health, reports, models)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def expected_sql(query_name: str) -> str | None:
    """Return the reference DuckDB SQL over the captured tables, or None if the query has none.

    The statements favor simplicity over scalability, so they share no logic with the jobs.
    """
    sql_dir = files(__package__) / "sql"
    sql_file = sql_dir / f"{query_name}.sql"
    if not sql_file.is_file():
        return None
    shared_sql = (sql_dir / "shared_terms.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
