"""Planning assumptions used to generate postings.

Rates are written as plain numbers and converted to exact decimal fractions (0.14 becomes 14/100), so postings
are not affected by floating-point rounding.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from fractions import Fraction
from math import prod
from typing import ClassVar

from ledgerloom.functions.accounts import ACTUAL, BUDGET


def to_exact_fraction(rate: float) -> Fraction:
    """Convert a number to an exact fraction using its decimal representation."""
    return Fraction(str(rate))


@dataclass(frozen=True)
class DatedRate:
    """A rate for one account and scenario, effective over an inclusive date range."""

    account_code: str
    scenario: str
    rate: float
    first_day: date = date.min
    last_day: date = date.max

    def applies(self, account_code: str, scenario: str, day: date) -> bool:
        """Return whether the rate applies to the given account, scenario and date."""
        return (self.account_code, self.scenario) == (
            account_code,
            scenario,
        ) and self.first_day <= day <= self.last_day


# Default actual and budgeted business volume factors by year. Their ratio converts actual revenue to budget revenue.
ACTUAL_FACTORS = {2020: 0.92, 2021: 1.05, 2022: 1.10, 2023: 1.14, 2024: 1.20}
BUDGET_FACTORS = {2020: 1.02, 2021: 1.06, 2022: 1.12, 2023: 1.16, 2024: 1.22}

# Default price index for fixed costs.
INFLATION = {2020: 1.00, 2021: 1.02, 2022: 1.08, 2023: 1.12, 2024: 1.15}

# Default COGS split into materials, labor and freight, with temporary surcharges on materials and freight.
COGS_ACCOUNT_RATIOS = {"5001": 0.62, "5002": 0.28, "5003": 0.10}
COGS_SURCHARGES = (
    DatedRate("5001", ACTUAL, 1.06, date(2022, 1, 1), date(2023, 12, 31)),
    DatedRate("5003", ACTUAL, 1.08, date(2022, 1, 1), date(2023, 12, 31)),
)

# Default shares of revenue spent on marketing (6004) and travel (6006). The first matching rate takes precedence.
REVENUE_LINKED_RATES = (
    DatedRate("6004", ACTUAL, 0.055, last_day=date(2020, 12, 31)),
    DatedRate("6004", ACTUAL, 0.065),
    DatedRate("6004", BUDGET, 0.072),
    DatedRate("6006", ACTUAL, 0.010, date(2020, 1, 1), date(2020, 12, 31)),
    DatedRate("6006", ACTUAL, 0.015, date(2021, 1, 1), date(2021, 12, 31)),
    DatedRate("6006", ACTUAL, 0.020),
    DatedRate("6006", BUDGET, 0.020),
)
TRAVEL_FREEZE = DatedRate("6006", ACTUAL, 0.62, date(2020, 4, 1), date(2020, 6, 30))

# Default monthly interest income as (mean, seasonal amplitude), and interest rates on debt.
INTEREST_INCOME = {ACTUAL: (950, 90), BUDGET: (1050, 60)}
INTEREST_RATES = {ACTUAL: 0.08, BUDGET: 0.075}


@dataclass(frozen=True)
class PostingRules:
    """All rates and factors used to build the ledger. Years missing from a mapping default to a factor of 1.

    Rates may have any precision. The product of a posting's rates is approximated by the nearest fraction whose
    denominator is at most ``MAX_DENOMINATOR``. This is exact for short decimals and for 1/3; otherwise the error is
    less than 1e-9.
    """

    MAX_DENOMINATOR: ClassVar[int] = 10**9

    actual_factors: Mapping[int, float] = field(default_factory=ACTUAL_FACTORS.copy)
    budget_factors: Mapping[int, float] = field(default_factory=BUDGET_FACTORS.copy)
    inflation: Mapping[int, float] = field(default_factory=INFLATION.copy)
    cogs_shares: Mapping[str, float] = field(default_factory=COGS_ACCOUNT_RATIOS.copy)
    revenue_shares: Sequence[DatedRate] = REVENUE_LINKED_RATES
    adjustments: Sequence[DatedRate] = (*COGS_SURCHARGES, TRAVEL_FREEZE)
    budget_head_uplift: float = 1.01
    budget_salary_uplift: float = 1.01
    payroll_tax_rate: float = 0.14
    interest_income: Mapping[str, Sequence[float]] = field(
        default_factory=INTEREST_INCOME.copy
    )
    debt_share: float = 0.6
    interest_rates: Mapping[str, float] = field(default_factory=INTEREST_RATES.copy)

    def __post_init__(self) -> None:
        if (
            min(
                [
                    *self.actual_factors.values(),
                    *self.budget_factors.values(),
                    *self.inflation.values(),
                    1,
                ]
            )
            <= 0
        ):
            raise ValueError("year factors and the inflation index must be positive")

    @classmethod
    def from_json(cls, text: str) -> PostingRules:
        """Parse rules from a JSON object whose keys override the matching defaults. Dates use ``yyyy-MM-dd``."""

        def decode_dated_rate(entry: dict) -> dict | DatedRate:
            if "account_code" in entry:
                date_fields = {
                    name: date.fromisoformat(value)
                    for name, value in entry.items()
                    if name.endswith("_day")
                }
                return DatedRate(**{**entry, **date_fields})
            return entry

        overrides = json.loads(text, object_hook=decode_dated_rate)
        for name in overrides.keys() & {
            "actual_factors",
            "budget_factors",
            "inflation",
        }:
            overrides[name] = {
                int(year): factor for year, factor in overrides[name].items()
            }
        return cls(**overrides)

    def revenue_factor(self, scenario: str, day: date) -> Fraction:
        """Return the multiplier that converts actual sales to the scenario's revenue."""
        if scenario == ACTUAL:
            return Fraction(1)
        return to_exact_fraction(
            self.budget_factors.get(day.year, 1)
        ) / to_exact_fraction(self.actual_factors.get(day.year, 1))

    def payroll_factor(self, scenario: str) -> Fraction:
        """Return the multiplier that converts actual salaries to the scenario's salaries."""
        return (
            Fraction(1)
            if scenario == ACTUAL
            else to_exact_fraction(self.budget_head_uplift)
            * to_exact_fraction(self.budget_salary_uplift)
        )

    def price_index(self, day: date) -> Fraction:
        """Return the inflation index applied to an entity's base fixed costs on the given date."""
        return to_exact_fraction(self.inflation.get(day.year, 1))

    def revenue_share(self, account_code: str, scenario: str, day: date) -> Fraction:
        """Return the share of revenue spent on an account, or zero if no rate applies."""
        shares = (
            share.rate
            for share in self.revenue_shares
            if share.applies(account_code, scenario, day)
        )
        return to_exact_fraction(next(shares, 0))

    def adjustment(self, account_code: str, scenario: str, day: date) -> Fraction:
        """Return the product of all applicable ``adjustments``, which temporarily scale any account's postings."""
        rates = (
            to_exact_fraction(dated_rate.rate)
            for dated_rate in self.adjustments
            if dated_rate.applies(account_code, scenario, day)
        )
        return prod(rates, start=Fraction(1))

    def change_days(self) -> list[date]:
        """Return the sorted dates on which any rate may change."""
        years = {*self.actual_factors, *self.budget_factors, *self.inflation}
        dated_rates = [*self.revenue_shares, *self.adjustments]
        change_dates = {
            date(year + offset, 1, 1) for year in years for offset in (0, 1)
        }
        change_dates |= {
            rate.first_day for rate in dated_rates if rate.first_day > date.min
        }
        change_dates |= {
            rate.last_day + timedelta(days=1)
            for rate in dated_rates
            if rate.last_day < date.max
        }
        return sorted(change_dates)


DEFAULT_RULES = PostingRules()
