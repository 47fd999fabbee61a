"""Build the six posting types and combine them into the ledger.

Each posting is a base amount multiplied by a rate, for both Actual and Budget. Arithmetic is exact and each posting
is rounded once, to cents. ``revenue_df`` and ``staffing_df`` are the outputs of ``roll_up_sales`` and
``roll_up_headcount``. Only rows whose keys exist in the dimension tables are posted.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, inline, lit, when

from ledgerloom.functions.accounts import ACTUAL, SCENARIOS
from ledgerloom.functions.expressions import typed_literal, first_match
from ledgerloom.functions.money import MONEY_TYPE, divide_to_cents, null_to_zero
from ledgerloom.functions.periods import period_columns
from ledgerloom.operators.model.dimensions import (
    explode_months,
    explode_years,
    distinct_years,
)
from ledgerloom.operators.model.standard import union_by_name
from ledgerloom.operators.model.star import ACCOUNT_ATTRIBUTES, with_account_attributes
from ledgerloom.operators.posting.rollups import SALES_KEY, roll_up_headcount
from ledgerloom.operators.posting.rules import PostingRules, to_exact_fraction
from ledgerloom.operators.posting.schedule import (
    FRACTION,
    to_fraction_fields,
    build_schedule_column,
)

# Target accounts and cost centers for postings.
SALARIES_ACCOUNT = "6001"
PAYROLL_TAX_ACCOUNT = "6002"
RENT_ACCOUNT = "6003"
SOFTWARE_ACCOUNT = "6005"
INTEREST_INCOME_ACCOUNT = "7001"
INTEREST_EXPENSE_ACCOUNT = "7002"
SALES_COST_CENTER = "Sales"
OPERATIONS_COST_CENTER = "Operations"
ADMIN_COST_CENTER = "G&A"

_MICROS_PER_UNIT = 1_000_000
# Placeholder in a list of account codes that resolves to each product's revenue account.
_PRODUCT_ACCOUNT_PLACEHOLDER = None


def revenue_postings(
    revenue_df: DataFrame,
    entities_df: DataFrame,
    products_df: DataFrame,
    rules: PostingRules,
) -> DataFrame:
    """Post each product's revenue to its revenue account."""
    return _product_postings(
        revenue_df, entities_df, products_df, rules, [_PRODUCT_ACCOUNT_PLACEHOLDER]
    )


def cogs_postings(
    revenue_df: DataFrame,
    entities_df: DataFrame,
    products_df: DataFrame,
    rules: PostingRules,
) -> DataFrame:
    """Post each product's COGS (revenue times its COGS rate), split into materials, labor and freight."""
    return _product_postings(
        revenue_df, entities_df, products_df, rules, rules.cogs_shares
    )


def revenue_linked_postings(
    revenue_df: DataFrame, entities_df: DataFrame, rules: PostingRules
) -> DataFrame:
    """Post marketing and travel costs as effective-dated shares of each entity's total revenue."""

    def get_rate(account_code: str, scenario: str, day: date) -> Fraction:
        return -rules.revenue_factor(scenario, day) * rules.revenue_share(
            account_code, scenario, day
        )

    totals_df = (
        _filter_known_keys(revenue_df, entities_df, "entity")
        .groupBy("month_end_date", "entity")
        .agg(
            F.sum("actual_revenue").alias("sold"),
            F.sum(_non_negative_revenue()).alias("plannable"),
        )
    )
    rates_df = _with_rates(
        totals_df,
        rules,
        sorted({share.account_code for share in rules.revenue_shares}),
        get_rate,
    )
    return _build_postings(
        rates_df, _scenario_sales(col("sold"), col("plannable")), lit(SALES_COST_CENTER)
    )


def payroll_postings(
    staffing_df: DataFrame,
    entities_df: DataFrame,
    cost_centers_df: DataFrame,
    rules: PostingRules,
) -> DataFrame:
    """Post salaries (mean headcount times mean salary) and payroll tax per cost center."""
    shares = {
        SALARIES_ACCOUNT: 1,
        PAYROLL_TAX_ACCOUNT: to_exact_fraction(rules.payroll_tax_rate),
    }
    valid_df = _filter_known_keys(
        _filter_known_keys(staffing_df, entities_df, "entity"),
        cost_centers_df,
        "cost_center",
    ).dropna()
    rates_df = _with_rates(
        valid_df,
        rules,
        shares,
        lambda code, scenario, _: -shares[code] * rules.payroll_factor(scenario),
    )
    mean_divisor = col("head_readings").cast("decimal(18,0)") * col("salary_readings")
    return _build_postings(
        rates_df,
        col("head_sum") * col("salary_sum"),
        col("cost_center"),
        divisor=mean_divisor,
    )


def fixed_cost_postings(
    entities_df: DataFrame, years_df: DataFrame, rules: PostingRules
) -> DataFrame:
    """Post inflation-indexed rent and software costs for every month of the given years, regardless of sales."""
    return _overhead_postings(
        entities_df, years_df, rules, [RENT_ACCOUNT, SOFTWARE_ACCOUNT]
    )


def interest_postings(
    entities_df: DataFrame, years_df: DataFrame, rules: PostingRules
) -> DataFrame:
    """Post seasonal interest income, and interest expense on debt estimated from fixed costs."""
    return _overhead_postings(
        entities_df,
        years_df,
        rules,
        [INTEREST_INCOME_ACCOUNT, INTEREST_EXPENSE_ACCOUNT],
    )


def post_ledger(
    sales_totals_df: DataFrame,
    headcount_df: DataFrame,
    entities_df: DataFrame,
    products_df: DataFrame,
    cost_centers_df: DataFrame,
    accounts_df: DataFrame,
    rules: PostingRules,
) -> DataFrame:
    """Union all postings and add period attributes and the account hierarchy.

    ``sales_totals_df`` is the output of ``total_sales_by_key``. It is read three times, so it is best staged first.
    """
    revenue_df = sales_totals_df.dropna(subset=SALES_KEY)
    overhead_accounts = [
        RENT_ACCOUNT,
        SOFTWARE_ACCOUNT,
        INTEREST_INCOME_ACCOUNT,
        INTEREST_EXPENSE_ACCOUNT,
    ]
    postings_df = union_by_name(
        [
            _product_postings(
                revenue_df,
                entities_df,
                products_df,
                rules,
                [_PRODUCT_ACCOUNT_PLACEHOLDER, *rules.cogs_shares],
            ),
            revenue_linked_postings(revenue_df, entities_df, rules),
            payroll_postings(
                roll_up_headcount(headcount_df), entities_df, cost_centers_df, rules
            ),
            _overhead_postings(
                entities_df, distinct_years(sales_totals_df), rules, overhead_accounts
            ),
        ]
    )
    period_cols = period_columns(col("month_end_date"))
    ledger_df = with_account_attributes(
        postings_df, accounts_df, *ACCOUNT_ATTRIBUTES
    ).withColumns(period_cols)
    keys = ["scenario", "entity", "cost_center", "product", "account_code"]
    return ledger_df.select(
        "month_end_date", *period_cols, *keys, *ACCOUNT_ATTRIBUTES, "amount"
    )


def _product_postings(
    revenue_df: DataFrame,
    entities_df: DataFrame,
    products_df: DataFrame,
    rules: PostingRules,
    account_codes: Collection[str | None],
) -> DataFrame:
    """Build revenue and COGS postings for the given accounts in a single pass over the sales."""

    def get_rate(account_code: str | None, scenario: str, day: date) -> Fraction:
        share = (
            1
            if account_code is _PRODUCT_ACCOUNT_PLACEHOLDER
            else -to_exact_fraction(rules.cogs_shares[account_code])
        )
        return rules.revenue_factor(scenario, day) * share

    product_lookup_df = products_df.select("product", "revenue_account", "cogs_rate")
    rates_df = _with_rates(
        _filter_known_keys(revenue_df, entities_df, "entity").join(
            product_lookup_df, "product"
        ),
        rules,
        account_codes,
        get_rate,
    )
    is_revenue = col("account_code").isNull()
    # Scale the product's rate to integer millionths so it adds no decimal places for Spark to round away.
    posting_cols = {
        "millionths": (
            when(is_revenue, 1).otherwise(col("cogs_rate")) * _MICROS_PER_UNIT
        ).cast("bigint"),
        "cost_center": when(is_revenue, SALES_COST_CENTER).otherwise(
            OPERATIONS_COST_CENTER
        ),
        "account_code": coalesce("account_code", "revenue_account"),
    }
    valid_df = rates_df.withColumns(posting_cols).dropna(
        subset=["millionths", "account_code"]
    )
    base_amount = _scenario_sales(col("actual_revenue"), _non_negative_revenue()) * col(
        "millionths"
    )
    return _build_postings(
        valid_df,
        base_amount,
        col("cost_center"),
        col("product"),
        divisor=_MICROS_PER_UNIT,
    )


def _overhead_postings(
    entities_df: DataFrame,
    years_df: DataFrame,
    rules: PostingRules,
    account_codes: Collection[str],
) -> DataFrame:
    """Build fixed cost and interest postings for the given accounts from a single entity-month grid."""

    def get_rate(account_code: str, scenario: str, day: date) -> Fraction:
        if account_code == INTEREST_INCOME_ACCOUNT:
            return Fraction(1)
        debt_cost = to_exact_fraction(
            rules.interest_rates[scenario]
        ) * to_exact_fraction(rules.debt_share)
        return -rules.price_index(day) * (
            debt_cost if account_code == INTEREST_EXPENSE_ACCOUNT else 1
        )

    monthly_income = {
        scenario: [
            mean + amplitude * math.sin(2 * math.pi * month / 12)
            for month in range(1, 13)
        ]
        for scenario, (mean, amplitude) in rules.interest_income.items()
    }
    income_lookup = typed_literal(monthly_income, "map<string, array<decimal(22,6)>>")
    base_by_account = {
        RENT_ACCOUNT: col("rent_base"),
        SOFTWARE_ACCOUNT: col("software_base"),
        INTEREST_INCOME_ACCOUNT: income_lookup[col("scenario")][
            col("month_number") - 1
        ],
        INTEREST_EXPENSE_ACCOUNT: greatest(
            null_to_zero(col("rent_base")) + null_to_zero(col("software_base")), lit(0)
        ),
    }
    base_amount = first_match(
        (col("account_code") == code, base_by_account[code]) for code in account_codes
    )
    rates_df = _with_rates(
        _entity_months(entities_df, years_df), rules, account_codes, get_rate
    )
    return _build_postings(
        rates_df.filter(base_amount.isNotNull()), base_amount, lit(ADMIN_COST_CENTER)
    )


def _with_rates(
    df: DataFrame,
    rules: PostingRules,
    account_codes: Collection[str | None],
    rate_fn: Callable[[str, str, date], Fraction],
) -> DataFrame:
    """Explode each row by ``scenario`` and ``account_code``, adding the adjusted ``rate`` in effect on its date."""

    def get_rates_for_date(day: date) -> list[dict]:
        return [
            {
                "scenario": scenario,
                "account_code": code,
                "rate": to_fraction_fields(
                    rate_fn(code, scenario, day) * rules.adjustment(code, scenario, day)
                ),
            }
            for scenario in SCENARIOS
            for code in account_codes
        ]

    rates = build_schedule_column(
        rules,
        get_rates_for_date,
        f"array<struct<scenario string, account_code string, rate {FRACTION}>>",
    )
    return df.select("*", inline(rates))


def _build_postings(
    df: DataFrame,
    base_amount: Column,
    cost_center: Column,
    product: Column | str = "",
    divisor: Column | int = 1,
) -> DataFrame:
    """Build postings whose amount is ``base_amount / divisor`` times each row's rate."""
    amount = divide_to_cents(
        base_amount * col("rate.numerator"), col("rate.denominator") * divisor
    )
    return df.select(
        "month_end_date",
        "scenario",
        "entity",
        cost_center.alias("cost_center"),
        lit(product).alias("product"),
        "account_code",
        amount.cast(MONEY_TYPE).alias("amount"),
    )


def _filter_known_keys(
    df: DataFrame, dimension_df: DataFrame, join_key: str
) -> DataFrame:
    return df.join(dimension_df, join_key, "left_semi")


def _entity_months(entities_df: DataFrame, years_df: DataFrame) -> DataFrame:
    # Each entity explodes into hundreds of postings, so repartition first even if the dimension fits in one task.
    repartitioned_df = entities_df.repartition(
        entities_df.sparkSession.sparkContext.defaultParallelism, "entity"
    )
    return explode_months(explode_years(repartitioned_df, years_df))


def _non_negative_revenue() -> Column:
    return greatest("actual_revenue", lit(0))


def _scenario_sales(actual_base: Column, budget_base: Column) -> Column:
    return when(col("scenario") == ACTUAL, actual_base).otherwise(budget_base)
