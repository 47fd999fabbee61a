"""Test ledger posting against hand-calculated amounts."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerloom.operators.posting.rules import DatedRate, PostingRules
from ledgerloom.plans.ledger import PostingInputs, publish_ledger, publish_model
from tests.support.building import table
from tests.support.comparing import collect_sorted_rows

POSTED_AT = datetime(2022, 4, 5)


@pytest.fixture(scope="module")
def inputs(spark):
    base_row = {"month_end_date": "2022-03-31", "entity": "North"}
    sales = [
        {**base_row, "product": "Core", "revenue": 1000},
        {**base_row, "product": "Core", "units": 4, "avg_price": 25},
    ]
    headcount_rows = [{"headcount": 1, "avg_monthly_salary": 3000}, {"headcount": 2}]
    return PostingInputs(
        table(spark, "sales_ops", sales),
        table(
            spark,
            "headcount_ops",
            [{**base_row, "cost_center": "Sales", **row} for row in headcount_rows],
        ),
        table(
            spark,
            "dim_entity",
            [
                {
                    "entity": "North",
                    "entity_key": 1,
                    "rent_base": 200,
                    "software_base": 50,
                }
            ],
        ),
        table(
            spark,
            "dim_product",
            [{"product": "Core", "cogs_rate": "0.5", "revenue_account": "4001"}],
        ),
        table(spark, "dim_cost_center", [{"cost_center": "Sales"}]),
        table(
            spark,
            "dim_account",
            [{"account_code": "4001", "account_name": "Goods", "pnl_group": "Revenue"}],
        ),
    )


@pytest.fixture(scope="module")
def model(inputs, tmp_path_factory):
    return publish_model(inputs, str(tmp_path_factory.mktemp("model")), POSTED_AT)


def get_march_amounts(ledger, scenario: str) -> dict[str, str]:
    march_df = ledger.filter((col("month_number") == 3) & (col("scenario") == scenario))
    return {
        code: str(amount)
        for code, amount in collect_sorted_rows(march_df, "account_code", "amount")
    }


def test_default_rules(model):
    expected = {
        "4001": ("1100.00", "1120.00"),
        "5001": ("-361.46", "-347.20"),
        "5002": ("-154.00", "-156.80"),
        "5003": ("-59.40", "-56.00"),
        "6001": ("-4500.00", "-4590.45"),
        "6002": ("-630.00", "-642.66"),
        "6003": ("-216.00", "-216.00"),
        "6004": ("-71.50", "-80.64"),
        "6005": ("-54.00", "-54.00"),
        "6006": ("-22.00", "-22.40"),
        "7001": ("1040.00", "1110.00"),
        "7002": ("-12.96", "-12.15"),
    }
    actual, budget = (
        get_march_amounts(model.table("fact_pnl"), scenario)
        for scenario in ("ACTUAL", "BUDGET")
    )
    assert {code: (actual[code], budget[code]) for code in actual} == expected


def test_published_model_is_complete_and_reconciles(model):
    facts = {"fact_pnl", "trial_balance", "sales_ops", "headcount_ops"}
    dimensions = {
        "dim_date",
        "dim_account",
        "dim_entity",
        "dim_cost_center",
        "dim_product",
    }
    assert set(model.outputs) == facts | dimensions | {"statements", "report_layout"}
    assert collect_sorted_rows(
        model.table("fact_pnl").select("loaded_at").distinct()
    ) == [(POSTED_AT,)]
    assert model.table("dim_date").count() == 12
    balance = (
        model.table("trial_balance")
        .groupBy("year", "scenario")
        .agg(F.sum("credit") - F.sum("debit"))
    )
    assert collect_sorted_rows(balance) == collect_sorted_rows(
        model.table("fact_pnl").groupBy("year", "scenario").sum("amount")
    )
    net_income = model.table("statements").filter("line_item = 'Net Income'")
    assert collect_sorted_rows(net_income, "scenario", "total") == [
        ("ACTUAL", Decimal(1100)),
        ("BUDGET", Decimal(1120)),
    ]


def test_rules_can_be_overridden(inputs, tmp_path):
    rules = PostingRules.from_json("""{
            "budget_factors": {"2022": 2.2},
            "cogs_shares": {"5500": 1},
            "revenue_shares": [{"account_code": "6100", "scenario": "BUDGET", "rate": 0.1}],
            "adjustments": [{"account_code": "6003", "scenario": "BUDGET", "rate": 0.5, "last_day": "2022-03-31"}]
        }""")
    assert rules.adjustments == [
        DatedRate("6003", "BUDGET", 0.5, last_day=date(2022, 3, 31))
    ]
    budget = get_march_amounts(
        publish_ledger(inputs, str(tmp_path), POSTED_AT, rules).table("fact_pnl"),
        "BUDGET",
    )
    assert [budget[code] for code in ("4001", "5500", "6100", "6003")] == [
        "2200.00",
        "-1100.00",
        "-220.00",
        "-108.00",
    ]
    assert not budget.keys() & {"5001", "6004"}


def test_rules_accept_high_precision_rates(inputs, tmp_path):
    fitted_rates = [
        DatedRate("6004", scenario, 0.06512345678901234)
        for scenario in ("ACTUAL", "BUDGET")
    ]
    rules = PostingRules(
        cogs_shares={"5002": 1 / 3},
        revenue_shares=fitted_rates,
        budget_factors={2022: 22 / 7},
        payroll_tax_rate=1 / 7,
    )
    ledger = publish_ledger(inputs, str(tmp_path), POSTED_AT, rules).table("fact_pnl")
    actual, budget = (
        get_march_amounts(ledger, scenario) for scenario in ("ACTUAL", "BUDGET")
    )
    assert [actual[code] for code in ("5002", "6002", "6004")] == [
        "-183.33",
        "-642.86",
        "-71.64",
    ]
    assert [budget[code] for code in ("4001", "5002", "6004")] == [
        "3142.86",
        "-523.81",
        "-204.67",
    ]


def test_year_factors_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        PostingRules(actual_factors={2024: 0})
