"""Parsing, aggregation, division and formatting of monetary amounts with exact cent precision."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    concat,
    format_number,
    lit,
    regexp_replace,
    try_divide,
    when,
)

from ledgerloom.functions.text import trimmed

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"

_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_FIXED_POINT_PATTERN = rf"^{_DECIMAL_PATTERN}\z"
_PLAIN_NUMBER_PATTERN = rf"^{_DECIMAL_PATTERN}(?:[eE][+-]?+[0-9]++)?+\z"
_PARENTHESIZED_PATTERN = r"(?Us)^\s*+\(.*\)\s*+\z"

_CENT = Decimal("0.01")
_CENTS_SPLIT_BASE = 1_000_000


def is_plain_number(text: Column) -> Column:
    """Check whether the text is only digits with an optional sign, decimal point and exponent."""
    return text.rlike(_PLAIN_NUMBER_PATTERN)


def parse_number(text: Column) -> Column:
    """Parse a plain number as ``MONEY_TYPE``, rounding half away from zero. Invalid or out-of-range input is null."""
    # An exponent such as 1e-999999999 would stall decimal arithmetic, so check the magnitude as a double first.
    magnitude = F.abs(text.try_cast("double"))
    scientific_value = when(magnitude < 1e-3, lit(0).cast(MONEY_TYPE)).when(
        magnitude < 1e17, text.try_cast(MONEY_TYPE)
    )
    return when(text.rlike(_FIXED_POINT_PATTERN), text.try_cast(MONEY_TYPE)).when(
        is_plain_number(text), scientific_value
    )


def parse_amount(cell: Column) -> Column:
    """Parse accounting-formatted text as ``MONEY_TYPE``: ``7,250`` is 7250 and ``(1,500)`` is -1500.

    Blanks, dashes and invalid text return null so that missing values can be distinguished from real zeros. Most
    cells are unformatted numbers and take a fast path that skips the cleanup.
    """
    number = parse_number(trimmed(regexp_replace(cell, "[(),]", "")))
    sign = when(cell.rlike(_PARENTHESIZED_PATTERN), -1).otherwise(1)
    return when(cell.rlike(_FIXED_POINT_PATTERN), cell.try_cast(MONEY_TYPE)).otherwise(
        (number * sign).cast(MONEY_TYPE)
    )


def format_amount(amount: Column) -> Column:
    """Format an amount as whole units (half to even) with commas and negatives in parentheses. Null becomes ``''``."""
    digits = format_number(F.abs(amount), 0)
    text = when(amount < 0, concat(lit("("), digits, lit(")"))).otherwise(digits)
    return coalesce(text, lit(""))


def null_to_zero(amount: Column) -> Column:
    """Replace a null amount with zero."""
    return coalesce(amount, lit(0))


def to_cents(amount: Column, is_total: bool = False) -> Column:
    """Convert an amount to integer cents for :func:`sum_cents`. Set ``is_total`` for totals, which may overflow a long."""
    return (amount * 100).cast("decimal(28,0)" if is_total else "bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to ``MONEY_TYPE``."""
    return (cents * _CENT).cast(MONEY_TYPE)


def sum_cents(cents: Column) -> Column:
    """Aggregate ``cents`` to an exact ``MONEY_TOTAL_TYPE`` sum, or null if all inputs are null.

    Spark sums wide decimals with ``BigDecimal``, which dominates the cost of a scan with several sums. Integers are
    cheaper, but a single 64-bit sum could overflow on a very large ledger. Each value is therefore split into a
    quotient and remainder by one million, which are summed separately and recombined once per group.
    """
    return from_lots(*map(F.sum, split_cents(cents)))


def split_cents(cents: Column) -> tuple[Column, Column]:
    """Split cents into a quotient and remainder by one million. Both can be summed across aggregation stages."""
    return (
        call_function("div", cents, lit(_CENTS_SPLIT_BASE)),
        cents % _CENTS_SPLIT_BASE,
    )


def from_lots(lots: Column, rest: Column) -> Column:
    """Combine the summed quotients (``lots``) and remainders (``rest``) from :func:`split_cents` into a total."""
    return ((lots.cast("decimal(19,0)") * _CENTS_SPLIT_BASE + rest) * _CENT).cast(
        MONEY_TOTAL_TYPE
    )


def sum_money_array(amounts: Column) -> Column:
    """Sum an array of amounts, treating null elements as zero."""
    zero = lit(0).cast(MONEY_TOTAL_TYPE)
    return aggregate(
        amounts,
        zero,
        lambda acc, amount: (acc + null_to_zero(amount)).cast(MONEY_TOTAL_TYPE),
    )


def difference(amount: Column, base: Column) -> Column:
    """Return ``amount - base`` as ``MONEY_TOTAL_TYPE``."""
    return (amount - base).cast(MONEY_TOTAL_TYPE)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide by the signed denominator as doubles, returning null if it is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def variance_columns(amount: Column, base: Column, name: str) -> list[Column]:
    """Return the variance from ``base`` as ``name`` and its ratio to ``base`` as ``name_pct``.

    Costs are negative, so a cost of -110 against -100 gives -10 and +0.10.
    """
    variance = difference(amount, base)
    return [variance.alias(name), safe_ratio(variance, base).alias(f"{name}_pct")]


def divide_to_cents(numerator: Column, denominator: Column) -> Column:
    """Divide and round the exact quotient to cents, half away from zero, without double rounding.

    ``numerator`` must be a decimal with a scale of at most six and ``denominator`` a positive integer. Spark rounds
    a wide quotient to six decimal places, so 0.0049996 could round to 0.005 and then to 0.01. A quotient that was
    rounded away from zero is therefore corrected before it is rounded to cents.
    """
    magnitude = F.abs(numerator)
    quotient = (magnitude / denominator).cast("decimal(32,6)")
    correction = when(
        quotient * denominator > magnitude, lit(Decimal("0.000001"))
    ).otherwise(lit(Decimal(0)))
    return ((quotient - correction) * when(numerator < 0, -1).otherwise(1)).cast(
        MONEY_TOTAL_TYPE
    )
