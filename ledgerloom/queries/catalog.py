"""Registry of the predefined queries by name, and a loader for their equivalent SQL."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.queries import (
    analysis,
    model,
    posting,
    reporting,
    sheets,
    statements,
    streams,
    workbooks,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        workbooks,
        sheets,
        statements,
        model,
        posting,
        reporting,
        analysis,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_INCLUDE_PATTERN = re.compile(r"\{\{ ([\w/]+) \}\}")


def load_equivalent_sql(name: str) -> str:
    """Load the DuckDB SQL over the input tables that returns the same rows as the query ``name``.

    The SQL is read from ``sql/<name>.sql``. Each ``{{ other }}`` include expands to the contents of ``sql/other.sql``.
    """
    template = (
        resources.files(__package__)
        .joinpath(f"sql/{name}.sql")
        .read_text(encoding="utf-8")
    )
    return _INCLUDE_PATTERN.sub(
        lambda match: load_equivalent_sql(match[1]), template
    ).strip()
