"""Round-trip tests from sales to formatted statements and back, with three entities, products and cost centres."""

import calendar
from datetime import date, datetime
from itertools import product

import pytest

from ledgerloom.operators.reporting.income_statement import (
    AMOUNT_COLUMNS,
    format_statement_amounts,
)
from ledgerloom.operators.sheets.headers import find_statement_headers
from ledgerloom.operators.sheets.tables import (
    count_row_types,
    describe_columns,
    find_tables,
    build_column_profiles,
)
from ledgerloom.operators.statements import checks, cleaning
from ledgerloom.plans.ledger import PostingInputs, publish_model
from tests.support.building import HEADER, sheet, table
from tests.support.comparing import collect_sorted_rows

ENTITIES = ["North", "South", "West"]
PRODUCTS = {"Basic": "4001", "Plus": "4002", "Care": "4010"}
COST_CENTERS = ["Sales", "Operations", "G&A"]
CHART_OF_ACCOUNTS = {
    "Revenue": ["4001", "4002", "4010"],
    "COGS": ["5001", "5002", "5003"],
    "Opex": ["6001", "6002", "6003", "6004", "6005", "6006"],
    "Other": ["7001", "7002"],
}
TITLE_ROWS = [["Group results"], ["In euros"], ["Unaudited"]]


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    month_ends = [
        date(*month, calendar.monthrange(*month)[1])
        for month in product(range(2020, 2025), range(1, 13))
    ]
    entity_months = [
        {"month_end_date": month_end, "entity": entity}
        for month_end, entity in product(month_ends, ENTITIES)
    ]
    staffing = {"headcount": "4.5", "avg_monthly_salary": 3100}
    tables = {
        "sales_ops": [
            {**month, "product": name, "revenue": "90000.17"}
            for month, name in product(entity_months, PRODUCTS)
        ],
        "headcount_ops": [
            {**month, "cost_center": name, **staffing}
            for month, name in product(entity_months, COST_CENTERS)
        ],
        "dim_entity": [
            {"entity": name, "rent_base": 1800, "software_base": 700}
            for name in ENTITIES
        ],
        "dim_product": [
            dict(product=name, cogs_rate="0.4", revenue_account=code)
            for name, code in PRODUCTS.items()
        ],
        "dim_cost_center": [{"cost_center": name} for name in COST_CENTERS],
        "dim_account": [
            {
                "account_code": code,
                "account_name": f"{group} - Item {code}",
                "pnl_group": group,
            }
            for group, codes in CHART_OF_ACCOUNTS.items()
            for code in codes
        ],
    }
    inputs = PostingInputs(*(table(spark, name, rows) for name, rows in tables.items()))
    return publish_model(
        inputs, str(tmp_path_factory.mktemp("model")), datetime(2025, 1, 1)
    )


def format_statement_rows(statements_df) -> list[list]:
    actuals_df = statements_df.filter("year = 2024 AND scenario = 'ACTUAL'")
    rows = collect_sorted_rows(
        actuals_df, "line_order", "account", "line_item", *AMOUNT_COLUMNS
    )
    return [
        [None if cell in (None, "") else str(cell) for cell in row[1:]] for row in rows
    ]


def test_model_row_counts(model):
    row_counts = {
        name: model.table(name).count()
        for name in ("fact_pnl", "trial_balance", "statements", "dim_date")
    }
    assert row_counts == {
        "fact_pnl": 8640,
        "trial_balance": 6480,
        "statements": 10 * 28,
        "dim_date": 60,
    }


def test_statement_with_title_rows_and_no_header_is_parsed_by_position(spark, model):
    rows = (
        TITLE_ROWS
        + format_statement_rows(format_statement_amounts(model.table("statements")))[1:]
    )
    grid_df = table(spark, "sheet_rows", sheet("Actual P&L 2024", rows))
    assert collect_sorted_rows(find_statement_headers(grid_df), "header_row") == [
        (None,)
    ]
    summary_df = cleaning.summarize_structure(
        grid_df, cleaning.find_statements(grid_df)
    ).drop("workbook_id", "sheet")
    assert collect_sorted_rows(summary_df)[0][:9] == (
        30,
        15,
        3,
        24,
        14,
        10,
        12,
        True,
        "4001|4002|4010|5001|5002",
    )
    assert (
        cleaning.build_long_facts(cleaning.extract_statement_rows(grid_df)).count()
        == 168
    )


def test_statement_header_is_detected_and_totals_reconcile(spark, model):
    rows = [*TITLE_ROWS, [], HEADER, *format_statement_rows(model.table("statements"))]
    grid_df = table(spark, "sheet_rows", sheet("Actual P&L 2024", rows))
    headers_df = find_statement_headers(grid_df)
    assert collect_sorted_rows(headers_df, "header_row", "header_score") == [(4, 22)]
    assert collect_sorted_rows(
        count_row_types(grid_df, find_tables(grid_df, headers_df))
    )[0][3:] == (25, 14, 5, 7, 11)
    cleaned_df = cleaning.extract_statement_rows(grid_df)
    assert (
        collect_sorted_rows(checks.reconcile_subtotals(cleaned_df), "difference")
        == [(0,)] * 7 * 12
    )
    assert checks.check_row_totals(cleaned_df).isEmpty()
    assert checks.find_uncoded_amounts(cleaned_df).isEmpty()


def test_date_dimension_row_is_detected_as_header_unless_min_score_is_raised(
    spark, model
):
    dim_date_df = model.table("dim_date").drop("year_month")
    rows = [
        dim_date_df.columns,
        *(list(map(str, row)) for row in collect_sorted_rows(dim_date_df)),
    ]
    grid_df = table(spark, "sheet_rows", sheet("DimDate", rows))
    headers_df = find_statement_headers(grid_df)
    assert collect_sorted_rows(headers_df, "header_row", "header_score") == [(1, 1)]
    distinct_counts = [
        count
        for _, count in collect_sorted_rows(
            build_column_profiles(describe_columns(grid_df, headers_df)),
            "col_idx",
            "distinct_count",
        )
    ]
    assert distinct_counts == [59, 59, 5, 12, 12, 4, 59]
    assert collect_sorted_rows(
        find_statement_headers(grid_df, min_score=9), "header_row"
    ) == [(None,)]
