"""Planning rules as column expressions.

Rates change on only a few known dates. The rates for each interval are precomputed as exact fractions and embedded
in the query plan as a single literal, so posting needs neither a join nor a Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import col

from ledgerloom.functions.expressions import bucket_index, typed_literal
from ledgerloom.operators.posting.rules import PostingRules

FRACTION = "struct<numerator decimal(19,0), denominator decimal(19,0)>"


def to_fraction_fields(fraction: Fraction) -> dict[str, int]:
    """Convert a fraction to :data:`FRACTION` struct fields, limited to ``PostingRules.MAX_DENOMINATOR``."""
    fraction = fraction.limit_denominator(PostingRules.MAX_DENOMINATOR)
    return {"numerator": fraction.numerator, "denominator": fraction.denominator}


def build_schedule_column(
    rules: PostingRules, value_fn: Callable[[date], object], data_type: str
) -> Column:
    """Build a column equal to ``value_fn(month_end_date)``. The value must change only on the rules' change dates."""
    change_dates = rules.change_days()
    values = typed_literal(
        [value_fn(day) for day in (date.min, *change_dates)], f"array<{data_type}>"
    )
    return values[bucket_index(col("month_end_date"), change_dates)]
