"""Parsing and classification of sheet names and statement line labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import initcap, lower, regexp_extract, when

from ledgerloom.functions.expressions import is_true
from ledgerloom.functions.text import trimmed

# Statement sheet name, matched case-insensitively: scenario, "P&L", year. Works in both Python and Java regex.
STATEMENT_NAME_PATTERN = r"^\s*(actual|budget)\s+p&l\s+([0-9]{4})\s*$"

# Labels of lines that sum all accounts above them, and the prefix of a section total's label.
PROFIT_LINES = ("gross profit", "ebitda", "net income")
TOTAL_PREFIX = "total"

_STATEMENT_NAME_JAVA_PATTERN = f"(?iU){STATEMENT_NAME_PATTERN}"


def is_statement_name(sheet_name: Column) -> Column:
    """Whether the whole name has the form ``Actual P&L 2024``."""
    return sheet_name.rlike(_STATEMENT_NAME_JAVA_PATTERN)


def parse_statement_name(sheet_name: Column) -> dict[str, Column]:
    """Extract ``scenario`` (Actual or Budget) and ``year`` from a sheet name. Both are null for non-statements."""
    statement_name = when(is_statement_name(sheet_name), sheet_name)
    return {
        "scenario": initcap(
            regexp_extract(statement_name, _STATEMENT_NAME_JAVA_PATTERN, 1)
        ),
        "year": regexp_extract(statement_name, _STATEMENT_NAME_JAVA_PATTERN, 2).cast(
            "int"
        ),
    }


def classify_sheet(sheet_name: Column, skip: Sequence[str] = ()) -> Column:
    """Classify a sheet as ``skipped``, ``statement`` or ``structured``, matching loosely to catch misnamed statements."""
    return (
        when(sheet_name.isin(list(skip)), "skipped")
        .when(sheet_name.rlike("(?i)actual|budget"), "statement")
        .otherwise("structured")
    )


def is_section_label(label: Column) -> Column:
    """Check whether the label is all uppercase, which marks a section heading. Never returns null."""
    return is_true(label.rlike(r"\p{Lu}") & ~label.rlike(r"\p{Ll}"))


def is_total_label(label: Column) -> Column:
    """Whether the label closes a section, like ``Total Revenue``. Never null."""
    return is_true(lower(trimmed(label)).startswith(TOTAL_PREFIX))


def is_profit_label(label: Column) -> Column:
    """Check whether the full label matches a profit line. Never returns null."""
    return is_true(lower(trimmed(label)).isin(*PROFIT_LINES))


def is_subtotal_label(label: Column) -> Column:
    """Check whether the label is a section total or contains a profit line's name. Never returns null."""
    return is_total_label(label) | is_true(lower(label).rlike("|".join(PROFIT_LINES)))
