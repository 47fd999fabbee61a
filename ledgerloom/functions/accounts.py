"""Account codes, scenarios and KPI definitions.

Income is positive and costs are negative, so every profit line is a plain sum of accounts.
"""

from __future__ import annotations

from string import digits

from pyspark.sql import Column
from pyspark.sql.functions import lit, ltrim, octet_length, trim, upper, when

from ledgerloom.functions.expressions import is_true
from ledgerloom.functions.text import trimmed

ACTUAL = "ACTUAL"
BUDGET = "BUDGET"
FORECAST = "FORECAST"

# Scenarios compared in reports.
SCENARIOS = (ACTUAL, BUDGET)

# Account groups that make up net income, in statement order. Three of them map to a KPI.
KPI_GROUPS = {"revenue": "Revenue", "cogs": "COGS", "opex": "Opex"}
OTHER_GROUP = "Other"
PNL_GROUPS = (*KPI_GROUPS.values(), OTHER_GROUP)

# Inclusive account number range for each dashboard KPI.
KPI_RANGES = {
    "revenue": (4000, 4999),
    "cogs": (5000, 5999),
    "gross_profit": (4000, 5999),
    "opex": (6000, 6999),
    "ebitda": (4000, 6999),
}

# Exact account codes for each KPI in the monthly pack. The pack's EBITDA is the sum of all three.
KPI_CODES = {
    "revenue": ("4001", "4002", "4010"),
    "cogs": ("5001", "5002", "5003"),
    "opex": ("6001", "6002", "6003", "6004", "6005", "6006"),
}

_SHORTEST_CODE, _LONGEST_CODE = 3, 6
ACCOUNT_CODE_PATTERN = f"[0-9]{{{_SHORTEST_CODE},{_LONGEST_CODE}}}"
MAX_ACCOUNT_NUMBER = 999_999


def is_account_code(text: Column) -> Column:
    """Check whether the trimmed text is an account code (three to six digits). Never returns null."""
    return is_true(text.rlike(rf"(?U)^\s*+{ACCOUNT_CODE_PATTERN}\s*+\z"))


def account_number(text: Column) -> Column:
    """Parse an account code as an integer, or null if invalid. ``' 4001'`` and ``'004001'`` both return 4001."""
    # Fast path: nearly all codes contain only digits, which can be checked without a regex.
    is_digits_only = octet_length(text).between(_SHORTEST_CODE, _LONGEST_CODE) & (
        ltrim(text, lit(digits)) == ""
    )
    return (
        when(is_digits_only, text)
        .when(is_account_code(text), trimmed(text))
        .cast("int")
    )


def in_kpi_range(number: Column, kpi: str) -> Column:
    """Check whether an account number is within the KPI's range in :data:`KPI_RANGES`."""
    return number.between(*KPI_RANGES[kpi])


def normalize_scenario(scenario: Column) -> Column:
    """Normalize a scenario name by trimming spaces and converting to uppercase."""
    return upper(trim(scenario))
