"""Small helpers for composing column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    get,
    lit,
    shiftright,
    size,
    sort_array,
    transform,
    when,
)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``value``, evaluating it once per row however often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def typed_literal(value: object, data_type: str) -> Column:
    """Build a nested literal of the given type from lists and dicts. Spark constant-folds it during planning."""
    return from_json(
        lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the value of the first true condition, or ``default``."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def bucket_index(value: Column, bounds: Sequence, offset: int = 0) -> Column:
    """Return ``offset`` plus the number of ascending ``bounds`` <= ``value``, by binary search. Null matches none."""
    if not bounds:
        return lit(offset)
    mid = len(bounds) // 2
    upper_index = bucket_index(value, bounds[mid + 1 :], offset + mid + 1)
    return when(value >= bounds[mid], upper_index).otherwise(
        bucket_index(value, bounds[:mid], offset)
    )


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select``, ``agg`` and ``struct``."""
    return [column.alias(name) for name, column in columns.items()]


def array_median(values: Column) -> Column:
    """Return the exact median of an array without nulls, averaging the two middle values for even lengths."""

    def median_of_sorted(sorted_values: Column) -> Column:
        count = size(sorted_values)
        return (
            get(sorted_values, shiftright(count - 1, 1))
            + get(sorted_values, shiftright(count, 1))
        ) / 2

    return evaluate_once(sort_array(values), median_of_sorted)
