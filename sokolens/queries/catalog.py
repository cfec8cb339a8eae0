"""Look up queries and their equivalent SQL by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sokolens.queries import (
    audits,
    cleaning,
    crawl,
    jobs,
    learning,
    loading,
    market,
    models,
    quality,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    jobs,
    crawl,
    loading,
    cleaning,
    models,
    quality,
    reports,
    market,
    audits,
    streams,
    learning,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in AREAS
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}

QUERIES_WITH_SQL = [name for name in QUERIES if name in _SQL_FILES]


def equivalent_sql(name: str) -> str:
    """Build a self-contained DuckDB statement over the input tables for the named query.

    Each SQL file declares its dependencies in a `-- uses:` line. These are included as CTEs.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for dependency in " ".join(
            re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE)
        ).split():
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
