"""Test queries on small datasets against hand-calculated results. All names and amounts are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pytest import approx

from ledgerloom.queries.catalog import QUERIES
from tests.support.building import (
    HEADER,
    make_ledger_row,
    make_statement_row,
    sheet,
    write_table,
)
from tests.support.comparing import collect_sorted_rows
from tests.support.xlsx_files import sent_file, build_workbook

JANUARY = date(2024, 1, 31)
DECEMBER = date(2024, 12, 31)

DIMENSIONS = {
    "dim_entity": [
        dict(entity="North", entity_key=1, region="Northmark"),
        dict(entity="Idle", entity_key=2),
    ],
    "dim_account": [
        dict(
            account_code=code,
            account_name=name,
            pnl_group=group,
            level1=level,
            sort_order=order,
            natural_sign=sign,
        )
        for code, name, group, level, order, sign in [
            ("4001", "Goods", "Revenue", "Trading", 1, 1),
            ("5001", "Parts", "COGS", "Trading", 2, -1),
            ("6001", "Pay", "Opex", "People", 3, -1),
            ("6900", "Fines", "Other", None, 4, -1),
            ("6003", "Rent", "Opex", "Premises", None, -1),
        ]
    ],
    "dim_cost_center": [dict(cost_center="Sales", cost_center_key=1)],
    "dim_product": [
        dict(product="Core", base_price=50),
        dict(product="Mini", base_price="49.99"),
    ],
    "report_layout": [
        dict(line_code="sales", line_order=1, account_from=4000, account_to=4999),
        dict(
            line_code="gross",
            line_order=2,
            account_from=4001,
            account_to=5999,
            includes=["sales", "lost"],
        ),
        dict(
            line_code="net",
            line_order=3,
            account_from=6000,
            account_to=6999,
            includes=["gross", "sales", "net"],
        ),
        dict(line_code="unused", line_order=4, account_from=9000),
    ],
}
# December 2024 revenue is 200 (budget 160, prior year 100) and gross profit is 150 (budget 80, prior year 25).
LEDGER = [
    make_ledger_row("2024-12-31", "Actual", "4001", 180),
    make_ledger_row("2024-12-31", " actual", " 4020", 20),
    make_ledger_row("2024-12-31", "Actual", "5001", -50),
    make_ledger_row("2024-12-31", "Actual", "6001", -110),
    make_ledger_row("2024-12-31", "Actual", "6900", 4),
    make_ledger_row("2024-12-31", "Actual", "4001.0", 1000),
    make_ledger_row("2024-12-31", "Budget", "4001", 160),
    make_ledger_row("2024-12-31", "Budget", "5001", -80),
    make_ledger_row("2024-12-31", "Budget", "6001", -100),
    make_ledger_row("2024-12-31", "Forecast", "4001", 999),
    make_ledger_row("2023-12-31", "Actual", "4001", 100),
    make_ledger_row("2023-12-31", "Actual", "5001", -75),
    make_ledger_row("2023-12-15", "Actual", "6001", None),
    make_ledger_row(None, "Actual", "4001", 7),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the default ledger and dimensions, with optional table overrides."""

    def run_query(query_name: str, **table_overrides: list[dict]):
        for table_name, rows in {
            "fact_pnl": LEDGER,
            **DIMENSIONS,
            **table_overrides,
        }.items():
            write_table(tmp_path, table_name, rows)
        return QUERIES[query_name](spark, str(tmp_path))

    return run_query


def build_upload_tables(
    *workbooks: tuple[str, str, list[list]]
) -> dict[str, list[dict]]:
    """Build the upload tables from (entity, arrival time, statement rows) tuples, with workbook IDs starting at 1."""
    indexed = list(enumerate(workbooks, 1))
    return {
        "sheet_uploads": [
            dict(workbook_id=n, entity=entity, arrived_at=time)
            for n, (entity, time, _) in indexed
        ],
        "sheet_rows": [
            row
            for n, (*_, rows) in indexed
            for row in sheet("Actual P&L 2024", rows, n)
        ],
    }


def make_monthly_ledger_rows(code: str, amounts, **kwargs) -> list[dict]:
    return [
        make_ledger_row(date(2024, n, 15), "Actual", code, amount, **kwargs)
        for n, amount in enumerate(amounts, 1)
    ]


def test_pnl_layout_counts_each_amount_once_per_line(run):
    assert collect_sorted_rows(
        run("pnl_layout"), "year", "line_order", "actual", "budget", "variance_pct"
    ) == [
        *[
            (2023, 1, 100, None, None),
            (2023, 2, 25, None, None),
            (2023, 3, 25, None, None),
            (2023, 4, 0, None, None),
        ],
        *[
            (2024, 1, 200, 160, 0.25),
            (2024, 2, 150, 80, 0.875),
            (2024, 3, 44, -20, -3.2),
            (2024, 4, 0, 0, None),
        ],
    ]


def test_pnl_pages_include_line_margins_and_keep_empty_months(run):
    gross_profit_df = (
        run("dashboard_pnl_pages")
        .filter("line_code = 'gross'")
        .drop("line_code", "label", "line_type")
    )
    rows = collect_sorted_rows(gross_profit_df)
    assert len(rows) == 24
    assert rows[-1] == (
        "Northmark",
        DECEMBER,
        2,
        150,
        80,
        25,
        70,
        0.875,
        0.75,
        0.5,
        0.25,
        25.0,
        50.0,
    )
    assert rows[-2] == ("Northmark", date(2024, 11, 30), 2, *[None] * 10)


def test_level1_bridge_derives_steps_from_chart_of_accounts_and_reconciles(run):
    assert collect_sorted_rows(
        run("level1_bridge").filter("year = 2024").drop("entity", "year")
    ) == [
        (0, "start", "Budget", -20, -20),
        (1, "change", "Trading", 50, 30),
        (2, "change", "People", -10, 20),
        (3, "change", None, 4, 24),
        (4, "change", "Premises", 0, 24),
        (5, "end", "Actual", 24, 24),
    ]


def test_gross_margin(run):
    assert collect_sorted_rows(run("gross_margin").drop("entity", "product")) == [
        (2023, 0.25, None, None, None, None),
        (2024, 0.75, 0.5, 0.25, 25.0, 50.0),
    ]


def test_year_over_year(run):
    assert collect_sorted_rows(run("year_over_year").drop("entity")) == [
        (2023, "Q4", 100, None, None, None, 25, None, None, None),
        (2024, "Q4", 200, 100, 100, 1.0, 44, 25, 19, 0.76),
    ]


def test_month_snapshot(run):
    assert collect_sorted_rows(run("month_snapshot").drop("entity")) == [
        (1, "revenue", 200, 160, 40, 0.25),
        (2, "cogs", -50, -80, 30, -0.375),
        (3, "gross_profit", 150, 80, 70, 0.875),
        (4, "opex", -106, -100, -6, 0.06),
        (5, "ebitda", 44, -20, 64, -3.2),
    ]


def test_kpi_measures(run):
    assert collect_sorted_rows(run("kpi_measures").drop("entity", "quarter")) == [
        (
            2023,
            100,
            None,
            -75,
            None,
            25,
            None,
            0,
            None,
            25,
            None,
            None,
            None,
            None,
            None,
        ),
        (2024, 200, 160, -50, -80, 150, 80, -106, -100, 44, -20, 40, 0.25, 64, -3.2),
    ]


def test_scenario_amounts_include_unknown_accounts(run):
    assert collect_sorted_rows(
        run("scenario_amounts").drop("entity", "cost_center")
    ) == [
        (2023, "Q4", 25, None, None, None),
        (2024, "Q4", 1044, -20, 1064, -53.2),
    ]


def test_subtotals_use_chart_of_accounts_and_zero_fill_missing_months(run):
    rows = collect_sorted_rows(
        run("statement_subtotals").filter("year = 2024 AND scenario = 'ACTUAL'")
    )
    assert [row[3:] for row in rows] == [
        *((n, *[0] * 7) for n in range(1, 12)),
        (12, 180, -50, 130, -110, 20, 4, 24),
    ]


def test_pivot_months(run):
    assert collect_sorted_rows(
        run("pivot_months").filter("year = 2023"), "account_name", "nov", "dec", "total"
    ) == [
        ("Goods", 0, 100, 100),
        ("Parts", 0, -75, -75),
        ("Pay", 0, 0, 0),
    ]


def test_enrichment_keeps_unmatched_rows_and_dates_outside_the_calendar(run):
    enriched_df = run("enrich_fact")
    assert enriched_df.count() == len(LEDGER)
    subset_df = enriched_df.filter("amount IN (20, 180) OR amount IS NULL")
    assert collect_sorted_rows(
        subset_df, "amount", "scenario", "quarter", "region", "account_name"
    ) == [
        (None, "ACTUAL", None, "Northmark", "Pay"),
        (20, "ACTUAL", "Q4", "Northmark", None),
        (180, "ACTUAL", "Q4", "Northmark", "Goods"),
    ]


def test_star_slice_applies_all_five_filters_and_keeps_duplicates(run):
    match = make_ledger_row("2023-01-01", "Forecast", "5001", None, product="Core")
    mismatches = dict(
        month_end_date="2022-12-31",
        entity="Idle",
        account_code="6001",
        cost_center="Operations",
    )
    fact_rows = [
        match,
        match,
        {**match, "product": "Mini"},
        *({**match, column: value} for column, value in mismatches.items()),
    ]
    assert (
        collect_sorted_rows(run("star_slice", fact_pnl=fact_rows))
        == [(date(2023, 1, 1), "Forecast", "North", "Sales", "Core", "5001", None)] * 2
    )


def test_account_range_classification(run):
    assert collect_sorted_rows(
        run("account_range_classify").filter("account_code NOT IN ('5001', '6001')")
    ) == [
        (" 4020", "Revenue", None, None, False, 1, 20),
        ("4001", "Revenue", "Revenue", "Revenue", True, 5, 287),
        ("4001.0", None, None, None, True, 1, 1000),
        ("6900", "OPEX", None, None, False, 1, 4),
    ]


def test_wrong_sign_check_uses_monthly_balance(run):
    refund = make_ledger_row("2024-12-02", "Actual", "4001", -179)
    assert collect_sorted_rows(
        run("wrong_sign_balances", fact_pnl=[*LEDGER, refund]), "account_name", "amount"
    ) == [("Fines", 4)]


def test_coverage_counts_month_ends_and_includes_entities_without_data(run):
    amounts_by_date = {"2024-01-31": 1, "2024-02-28": 1, "2024-03-31": None}
    coverage_df = run(
        "coverage_report",
        fact_pnl=[
            make_ledger_row(day, "Actual", "4001", amount)
            for day, amount in amounts_by_date.items()
        ],
    )
    assert collect_sorted_rows(
        coverage_df,
        "entity",
        "scenario",
        "months_missing",
        "first_missing",
        "row_count",
        "null_amounts",
    ) == [
        ("Idle", "ACTUAL", 12, JANUARY, 0, 0),
        ("Idle", "BUDGET", 12, JANUARY, 0, 0),
        ("North", "ACTUAL", 10, date(2024, 2, 29), 2, 1),
        ("North", "BUDGET", 12, JANUARY, 0, 0),
    ]


def test_orphan_keys_use_exact_match_and_allow_missing_product_only_in_ledger(run):
    sales = [dict(entity="north", product="")] * 2
    headcount = [dict(entity="North")]
    assert collect_sorted_rows(
        run("orphan_keys", sales_ops=sales, headcount_ops=headcount)
    ) == [
        ("fact_pnl", "account_code", " 4020", 1),
        ("fact_pnl", "account_code", "4001.0", 1),
        ("headcount_ops", "cost_center", None, 1),
        ("sales_ops", "entity", "north", 2),
        ("sales_ops", "product", "", 2),
    ]


def test_price_volume_bridge(run):
    sales = [
        dict(month_end_date="2023-05-31", units=3, revenue=100),
        dict(month_end_date="2024-05-31", units=5, avg_price=30),
        dict(month_end_date="2024-06-30", revenue=999),
    ]
    bridge_df = run(
        "price_volume_bridge",
        sales_ops=[dict(sale, entity="North", product="Core") for sale in sales],
    )
    assert collect_sorted_rows(bridge_df, "year", "volume_effect", "price_effect") == [
        (2024, Decimal("66.67"), Decimal("-16.67"))
    ]


def test_revenue_per_head_sums_average_headcount_per_cost_center(run):
    base_row = dict(month_end_date="2024-12-05", entity="North")
    headcount = [
        dict(base_row, cost_center=name, headcount=n)
        for name, n in [("A", 1), ("A", 2), ("A", None), (None, 1)]
    ]
    assert collect_sorted_rows(
        run(
            "revenue_per_head",
            sales_ops=[dict(base_row, revenue=190)],
            headcount_ops=headcount,
        )
    ) == [
        ("North", date(2023, 12, 31), 100, None, None, None, None),
        ("North", DECEMBER, 200, 190, 10, 2.5, 80.0),
    ]


def test_postings_loaded_after_close_date_are_late(run):
    amounts_by_load_time = {
        "2024-02-10 23:59:59": 100,
        "2024-02-11 00:00:00": -30,
        "2024-06-01 00:00:00": None,
    }
    fact_rows = [
        make_ledger_row(JANUARY, "Actual", "4001", amount, loaded_at=time)
        for time, amount in amounts_by_load_time.items()
    ]
    assert collect_sorted_rows(run("post_close_movements", fact_pnl=fact_rows)) == [
        ("North", JANUARY, 100, -30, 70, 2, datetime(2024, 6, 1))
    ]


def test_outliers_are_strictly_more_than_ten_mads_from_median(run):
    # The median is 100 and the median absolute deviation (MAD) is 1, so 110 is exactly at the threshold.
    # The second series is one month short of the minimum history.
    amounts = [100, 100, 100, 100, 99, 99, 99, 101, 101, 110, 111, -100]
    outliers_df = run(
        "amount_outliers",
        fact_pnl=make_monthly_ledger_rows("4001", amounts)
        + make_monthly_ledger_rows("4002", amounts[1:]),
    )
    assert collect_sorted_rows(
        outliers_df, "account_code", "amount", "median", "mad", "score"
    ) == [
        ("4001", -100, 100.0, 1.0, -200.0),
        ("4001", 111, 100.0, 1.0, 11.0),
    ]


def test_cost_driver_fit_estimates_fixed_and_variable_costs(run):
    # Parts cost 30 or 50 at revenue 100, and 50 or 70 at revenue 200, so the linear fit has an R-squared of 0.5.
    fact_rows = make_monthly_ledger_rows(
        "4001", [100, 100, 200, 200] * 3
    ) + make_monthly_ledger_rows("5001", [-30, -50, -50, -70] * 3)
    fits_df = run(
        "cost_driver_fit",
        fact_pnl=fact_rows
        + make_monthly_ledger_rows("6003", [-9] * 12)
        + make_monthly_ledger_rows("6001", [-1] * 11),
    )
    assert collect_sorted_rows(fits_df.drop("entity")) == [
        approx((5001, 12, 20, 0.2, 0.5)),
        approx((6003, 12, 9, 0, None)),
    ]


def test_outlook_falls_back_to_budget_for_groups_without_forecast(run):
    fact_rows = [
        make_ledger_row("2025-03-31", "Actual", "4001", 90),
        make_ledger_row("2025-03-31", "Budget", "4001", 100),
        *(
            make_ledger_row(day, "Budget", "4001", 1000)
            for day in ("2025-04-30", "2025-05-31")
        ),
        *(
            make_ledger_row(day, "Budget", "6001", -300)
            for day in ("2025-04-30", "2025-05-31")
        ),
        make_ledger_row("2025-04-30", "Forecast", "7001", 5),
        make_ledger_row("2025-04-30", "Forecast", "4001", None),
        make_ledger_row("2025-05-31", "Forecast", "6003", -450),
    ]
    outlook_df = run("full_year_outlook", fact_pnl=fact_rows)
    assert collect_sorted_rows(
        outlook_df,
        "kpi",
        "booked",
        "to_come",
        "forecast_months",
        "budget",
        "outlook",
        "variance",
    ) == [
        ("ebitda", 90, 1250, 1, 1500, 1340, -160),
        ("revenue", 90, 2000, 0, 2100, 2090, -10),
    ]


def test_uncoded_amounts_are_detected_before_first_valid_code_and_when_none_is_valid(
    run,
):
    malformed_row = make_statement_row("4001.0", "Goods", "10")
    first_statement = [
        ["May"],
        HEADER,
        malformed_row,
        make_statement_row("4002", "Work", "1"),
        make_statement_row(None, "Total", "11"),
        make_statement_row(None, "Pay", "(2)"),
    ]
    uncoded_df = run(
        "uncoded_amounts",
        **build_upload_tables(
            ("North", "2025-01-01", first_statement),
            ("North", "2025-01-02", [malformed_row]),
        )
    )
    assert collect_sorted_rows(
        uncoded_df, "workbook_id", "row_idx", "likely_code", "months_sum"
    ) == [
        (1, 2, "4001", 120),
        (1, 5, None, -24),
        (2, 0, "4001", 120),
    ]


def test_restatements_are_ordered_by_arrival_time(run):
    old_rows = [
        make_statement_row("4001", "Goods", "3"),
        make_statement_row("4001", "More", "2"),
        make_statement_row("5001", "Parts", None),
    ]
    new_rows = [
        ["4001", "Goods", "6", "-", *["5"] * 10, "0"],
        make_statement_row("6001", "Pay", "-1"),
    ]
    changes_df = run(
        "restatement_changes",
        **build_upload_tables(
            ("North", "2025-02-01", new_rows), ("North", "2025-01-01", old_rows)
        )
    )
    assert collect_sorted_rows(changes_df, "workbook_id", "previous_workbook_id") == [
        (1, 2)
    ] * (2 + 12 + 12)
    jan_feb_df = changes_df.filter("month_end_date < '2024-03-01'")
    assert collect_sorted_rows(
        jan_feb_df, "account_code", "old_amount", "new_amount", "change_kind"
    ) == [
        ("4001", 5, None, "changed"),
        ("4001", 5, 6, "changed"),
        *[("5001", None, None, "removed")] * 2,
        *[("6001", None, -1, "added")] * 2,
    ]


def test_latest_statement_is_reconciled_by_account_number(run):
    latest_rows = [
        make_statement_row("004001", "Goods", "16"),
        make_statement_row("7001", "Interest", "1"),
    ]
    upload_tables = build_upload_tables(
        ("North", "2025-01-01", [make_statement_row("4001", "Goods", "1")]),
        ("North", "2025-01-01", latest_rows),
    )
    reconciled_df = run("statement_ledger_reconciliation", **upload_tables).filter(
        "account_number IN (4001, 4020, 7001)"
    )
    assert collect_sorted_rows(reconciled_df.drop("entity", "scenario", "year")) == [
        (4001, 192, 180, 12, "both"),
        (4020, None, 20, -20, "ledger_only"),
        (7001, 12, None, 12, "statement_only"),
    ]


def test_layout_families(run):
    standard_rows = [HEADER, make_statement_row("4001", "Goods", "1")]
    upload_tables = build_upload_tables(
        ("North", "2025-01-01", standard_rows),
        ("South", "2025-03-01", standard_rows),
        ("South", "2025-02-01", []),
    )
    families_df = run("layout_families", **upload_tables)
    assert collect_sorted_rows(
        families_df,
        "width",
        "header_row",
        "start_row",
        "usable",
        "entities",
        "last_seen",
    ) == [
        (0, None, None, False, 1, datetime(2025, 2, 1)),
        (15, 0, 1, True, 2, datetime(2025, 3, 1)),
    ]


# The first Account column is blank below the header, and so is the last column, which contains only whitespace.
SHUFFLED_COLUMNS_SHEET = sheet(
    "Budget P&L 2024",
    [
        ["Q1"],
        ["Account", " FEB ", "account", "Feb", "Note"],
        [None, "(7)", " 4001", "9", " "],
        [],
        [None] * 4 + [" "],
    ],
)


def test_header_roles_exclude_blank_columns(run):
    assert collect_sorted_rows(
        run("header_roles", sheet_rows=SHUFFLED_COLUMNS_SHEET),
        "col_idx",
        "column_name",
        "role",
        "month_number",
    ) == [
        (1, "FEB", "month", 2),
        (2, "account", "account", None),
        (3, "Feb", "month", 2),
    ]


def test_promote_header_keeps_whitespace_rows_and_drops_empty_rows(run):
    assert collect_sorted_rows(
        run("promote_header", sheet_rows=SHUFFLED_COLUMNS_SHEET),
        "row_idx",
        "col_idx",
        "value",
    ) == [
        *[(2, 1, "(7)"), (2, 2, " 4001"), (2, 3, "9")],
        *[(4, 1, None), (4, 2, None), (4, 3, None)],
    ]


def test_unpivot_by_header_uses_leftmost_column_for_duplicate_headers(run):
    rows = [
        ["Jul", "Account", "feb", "Feb"],
        ["-", " 4001", "(7)", "9"],
        ["1", "Total", "1", "1"],
    ]
    facts_df = run("unpivot_by_header", sheet_rows=sheet("budget p&l 2024", rows))
    assert collect_sorted_rows(facts_df.drop("workbook_id", "sheet", "row_idx")) == [
        (date(2024, 2, 29), "Q1", "2024-02", "Budget", "4001", None, -7),
        (date(2024, 7, 31), "Q3", "2024-07", "Budget", "4001", None, None),
    ]


def test_positional_headers_use_month_names_only_for_statement_width_sheets(run):
    sheet_rows = sheet("Actual P&L 2024", [["x"] * 14]) + sheet(
        "Actual P&L 2024", [["x"] * 4], workbook_id=2
    )
    column_names = [
        name
        for *_, name in collect_sorted_rows(
            run("positional_headers", sheet_rows=sheet_rows)
        )
    ]
    assert column_names == [*HEADER[:14], "Account", "Line Item", "Col3", "Col4"]


def test_normalize_cells_trims_values_and_pads_short_rows(run):
    sheet_rows = sheet("Notes", [["\xa0950\n", " a  b\t"], ["4001.0"]]) + sheet(
        "Empty", [], sheet_idx=1
    )
    assert collect_sorted_rows(
        run("normalize_cells", sheet_rows=sheet_rows).drop("workbook_id", "sheet")
    ) == [
        *[(0, 0, "950", True), (0, 1, "a  b", True)],
        *[(1, 0, "4001.0", False), (1, 1, "", False)],
    ]


def test_blank_budget_cell_flips_variance_sign_and_is_counted_as_null(run):
    sheets = {
        "Actual P&L 2024": [
            make_statement_row("4001", "Goods", "1,030"),
            make_statement_row("6002", "Payroll tax", "(200)"),
        ],
        "Budget P&L 2024": [
            make_statement_row("4001", "Goods", "1,000"),
            ["6002", "Payroll tax", None, *["(200)"] * 11, "0"],
        ],
    }
    kpi_df = run(
        "workbook_kpi_pack", workbook_files=[sent_file(1, build_workbook(sheets))]
    )
    jan_feb_df = kpi_df.filter("kpi = 'ebitda' AND month_end_date < '2024-03-01'")
    assert collect_sorted_rows(
        jan_feb_df, "month_end_date", "actual", "budget", "variance", "null_cells"
    ) == [
        (JANUARY, 830, 1000, -170, 1),
        (date(2024, 2, 29), 830, 800, 30, 0),
    ]
