"""Test reporting logic on hand-written ledgers, and reconciliation between reports."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, bround, col, concat_ws, lit, upper

from ledgerloom.operators.model.quality import find_duplicate_keys
from ledgerloom.operators.reporting import (
    income_statement,
    over_time,
    report_layout,
    variances,
)
from ledgerloom.operators.statements.cleaning import (
    build_long_facts,
    extract_statement_rows,
)
from ledgerloom.plans.reporting import prepare_kpi_pack, refresh_dashboard
from ledgerloom.sources.releases import get_latest_release
from ledgerloom.sources.tables import read_tables
from tests.support.building import make_ledger_row, table
from tests.support.comparing import collect_sorted_rows

REFRESHED_AT = datetime(2024, 9, 8, 0, 30)


@pytest.fixture(scope="module")
def accounts(spark):
    chart_of_accounts = [
        ("4001", "Revenue", "Trading"),
        ("6001", "Opex", "People"),
        ("6003", "Opex", "Premises"),
    ]
    rows = [
        dict(account_code=code, account_name=code, pnl_group=group, level1=level)
        for code, group, level in chart_of_accounts
    ]
    return table(spark, "dim_account", rows)


@pytest.fixture(scope="module")
def fact(spark):
    return table(
        spark,
        "fact_pnl",
        [
            make_ledger_row("2024-01-31", "Actual", "6001", -55),
            make_ledger_row("2024-01-31", " ACTUAL", "6001", -55),
            make_ledger_row("2024-01-31", "Budget", "6001", -100),
            make_ledger_row("2024-02-29", "Actual", "4001", 30),
            make_ledger_row("2024-02-29", "Actual", "4020", 5),
            make_ledger_row("2023-02-28", "Actual", "4001", None),
            make_ledger_row("2024-03-31", "Forecast", "4001", 9),
        ],
    )


def test_kpi_pack_with_views_and_checks(spark, fact, tmp_path):
    kpi_pack = prepare_kpi_pack(fact, str(tmp_path))
    columns = [
        "month_end_date",
        "revenue_actual",
        "revenue_variance_pct",
        "opex_variance",
        "opex_variance_pct",
    ]
    assert list(map(tuple, kpi_pack.select(columns).collect())) == [
        (date(2023, 2, 28), None, None, None, None),
        (date(2024, 1, 31), 0, None, -10, 0.1),
        (date(2024, 2, 29), 30, None, None, None),
        (date(2024, 3, 31), None, None, None, None),
    ]
    assert spark.table("vw_kpi_pack").collect() == kpi_pack.collect()
    assert (
        spark.sql("SELECT count(*) FROM vw_fact_pnl WHERE scenario = 'ACTUAL'").first()[
            0
        ]
        == 5
    )
    assert get_latest_release(spark, str(tmp_path)).notes == {
        "duplicate_keys": 1,
        "missing_months": 48 - 4,
    }


def test_duplicates_on_custom_key_are_sorted_by_count_descending(fact):
    assert list(
        map(tuple, find_duplicate_keys(fact, ["month_end_date"]).collect())
    ) == [
        (date(2024, 1, 31), 3),
        (date(2024, 2, 29), 2),
    ]


def test_prior_year_matches_calendar_month_across_gaps_and_leap_days(fact):
    assert collect_sorted_rows(
        over_time.pair_with_prior_year(fact), "month_end", "revenue", "revenue_py"
    ) == [
        (date(2023, 2, 28), 0, None),
        (date(2024, 1, 31), 0, None),
        (date(2024, 2, 29), 35, 0),
    ]


def test_running_kpis_without_grouping_columns(fact):
    december_kpis = over_time.compute_running_kpis(fact, by=[]).filter(
        "month_end = '2024-12-31'"
    )
    assert collect_sorted_rows(december_kpis, "kpi", "actual_ytd", "actual_ltm") == [
        ("ebitda", -75, -75),
        ("revenue", 35, 35),
    ]


def test_variance_bridge_by_account_hierarchy_level(fact, accounts):
    bridge = variances.build_level_bridge(fact, accounts, by=[])
    assert collect_sorted_rows(bridge.drop("step_kind")) == [
        (0, "Budget", -100, -100),
        (1, "People", -10, -110),
        (2, "Premises", 0, -110),
        (3, "Trading", 30, -80),
        (4, "Actual", -80, -80),
    ]


def test_dashboard_tables(spark, fact, accounts, tmp_path):
    entities = table(spark, "dim_entity", [{"entity": "North", "region": "Coast"}])
    release = refresh_dashboard(fact, entities, accounts, str(tmp_path), REFRESHED_AT)
    assert collect_sorted_rows(
        release.table("cards").filter("selection = 'region'"), "region", "ebitda"
    ) == [("Coast", -75)]
    assert collect_sorted_rows(
        release.table("trend").filter("year_month = '2024-01'"), "ebitda_budget"
    ) == [(-100,)]
    assert collect_sorted_rows(
        release.table("bridge").filter("year = 2024 AND step = 'Actual'"), "amount"
    ) == [(-80,)]
    assert collect_sorted_rows(
        release.table("matrix").filter("year = 2024 AND depth = 0"), "variance"
    ) == [(25,)]
    assert collect_sorted_rows(
        release.table("top_variances"), "rank", "account_code"
    ) == [(1, "6001")]
    coverage = release.table("coverage").filter("month_end_date = '2023-02-28'")
    assert collect_sorted_rows(
        coverage, "scenario", "is_present", "null_amounts", "refreshed_at"
    ) == [
        ("ACTUAL", True, 1, REFRESHED_AT),
        ("BUDGET", False, 0, REFRESHED_AT),
    ]


def test_dashboard_rejects_duplicate_dimension_keys(spark, fact, accounts, tmp_path):
    entities = table(
        spark,
        "dim_entity",
        [{"entity": "North", "region": region} for region in ("Coast", "Hills")],
    )
    with pytest.raises(ValueError, match="'North' 2 times"):
        refresh_dashboard(fact, entities, accounts, str(tmp_path), REFRESHED_AT)


def test_dashboard_sums_max_amounts_without_overflow(spark, accounts, tmp_path):
    max_amount = Decimal("9999999999999999.99")
    fact = table(
        spark,
        "fact_pnl",
        [make_ledger_row("2024-01-31", "Actual", "4001", max_amount)] * 10,
    )
    release = refresh_dashboard(
        fact, table(spark, "dim_entity", []), accounts, str(tmp_path), REFRESHED_AT
    )
    assert collect_sorted_rows(
        release.table("measures").filter("kpi = 'ebitda' AND actual <> 0"), "actual"
    ) == [(10 * max_amount,)]
    assert collect_sorted_rows(
        release.table("level1_bridge").filter("step_kind = 'end'"), "amount"
    ) == [(10 * max_amount,)]


def test_drill_down_is_empty_for_unknown_report_line(spark, fact, accounts):
    ranges = report_layout.resolve_layout(table(spark, "report_layout", []))
    assert report_layout.drill_down_line(
        report_layout.account_detail(fact, accounts), ranges, "opex"
    ).isEmpty()


def test_layout_supports_thousands_of_deeply_nested_lines(spark, fact):
    # Line n covers account 4001 + n and includes the previous line within each block of 300.
    account_numbers = range(4001, 6002)
    lines = [
        dict(line_code=str(n), line_order=n, account_from=n, account_to=n)
        for n in account_numbers
    ]
    for position, line in enumerate(lines):
        line["includes"] = [str(line["line_order"] - 1)] if position % 300 else None
    layout = table(spark, "report_layout", lines)
    report = report_layout.evaluate_lines(
        fact, layout, report_layout.resolve_layout(layout), by=[]
    )
    expected = [30] * 19 + [35] * 281 + [0] * 1700 + [-110]
    assert collect_sorted_rows(report, "line_order", "actual") == list(
        zip(account_numbers, expected)
    )


def test_formatted_statement_round_trips_to_consolidated_ledger(spark, small_dir):
    ledger, dim_account = read_tables(spark, small_dir, "fact_pnl", "dim_account")
    formatted_df = income_statement.format_statement_amounts(
        income_statement.build_statements(ledger, dim_account)
    )
    sheet_rows = formatted_df.select(
        col("year").alias("workbook_id"),
        lit(0).alias("sheet_idx"),
        concat_ws(" ", "scenario", lit("P&L"), "year").alias("sheet"),
        (col("line_order") - 1).alias("row_idx"),
        array("account", "line_item", *income_statement.AMOUNT_COLUMNS).alias("cells"),
    )
    facts = build_long_facts(extract_statement_rows(sheet_rows))
    parsed_df = facts.select(
        "year", upper("scenario"), "account", "month_number", "amount"
    )
    statement_accounts = dim_account.filter(
        col("pnl_group").isin(*income_statement.SECTIONS)
    )
    consolidated_df = income_statement.aggregate_monthly_amounts(
        ledger.join(statement_accounts, "account_code", "left_semi")
    )
    expected = collect_sorted_rows(
        consolidated_df.withColumn("amount", bround("amount")).filter("amount <> 0")
    )
    assert len(expected) > 1000
    assert collect_sorted_rows(parsed_df.filter("amount <> 0")) == expected
