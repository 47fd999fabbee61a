"""Small synthetic input tables in which nearly every row is an edge case."""

import calendar
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from ledgerloom.operators.sheets.grid import BLOCK_ROWS
from tests.support.building import (
    HEADER,
    MONTHS,
    make_ledger_row,
    make_statement_row,
    sheet,
    write_table,
)
from tests.support.xlsx_files import build_files_from_grid, sent_file

ENTITIES = [
    "North",
    "Süd",
    "north",
    "North ",
    "Idle",
    "Ring A",
    "Ring B",
    "Ring C",
    "Tail",
    "Own Owner",
]
PARENT_KEYS = [None, 1, 2, 99, 3, 7, 8, 6, 8, 10]
ACCOUNT_CODES = [
    "4001",
    "4002",
    "4020",
    "5001",
    "5003",
    "6001",
    "6006",
    "6900",
    "7001",
    "950",
    "61500",
    "8000",
    "9001",
]
EDGE_CASE_ACCOUNT_CODES = [
    *[None, "", " 4001", "004001", "4001.0", "6003\xa0", "4001\n", "-4001", "٤٠٠١"],
    *["3999", "4999", "6999", "SUSP"],
]
SCENARIOS = (
    ["Actual"] * 4
    + ["Budget"] * 3
    + [" actual", "BUDGET  ", "Forecast", "\tActual", "", None]
)
UNREADABLE_FILE_IDS = [901, 902, 903]
YEARS = [2019, 2020, 2021, 2023, 2024]
AMOUNT_TEXTS = [
    *[
        "12",
        "-7.5",
        "1,250",
        "(300)",
        "0",
        "77.125",
        "-0.005",
        ".5",
        "5.",
        "+18.5",
        "2e3",
        "1E-2",
        "\xa0905\t",
    ]
    * 3,
    *[None, " ", "-", "()", "(-35)", "(61", " ( 1,5 ) ", "2.480,75"],
    *["12%", "1 250", "nan", "4_000", "15d", "−4", "1e30"],
]
LABELS = [
    "  Goods",
    "goods ",
    '  Pay, "net"',
    "Rent\r\nand rates",
    "a\rb",
    "Total Goods",
    "CAFÉ",
    " ",
    None,
    "\\N",
]
CAPTIONS = [
    "Total Revenue",
    " TOTAL",
    "Totally new",
    "EBITDA",
    "gross profit ",
    "Net Income (group)",
    "REVENUE",
    "123",
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write all input tables. The workbook files contain the same sheets as the uploads, plus some unreadable files."""
    rng = random.Random(seed)
    grid, uploads = _generate_workbook_tables(rng)
    files = build_files_from_grid(grid, uploads)
    unreadable_files = list(
        map(sent_file, UNREADABLE_FILE_IDS, [None, b"", files[0]["content"][:200]])
    )
    tables = {
        **_build_dimensions(),
        "fact_pnl": _generate_ledger_rows(rng),
        "sales_ops": _generate_sales_rows(rng),
        "headcount_ops": _generate_headcount_rows(rng),
        "sheet_rows": rng.sample(grid, len(grid)),
        "sheet_uploads": uploads,
        "workbook_files": files + unreadable_files,
    }
    for name, rows in tables.items():
        write_table(output_dir, name, rows)


def _build_dimensions() -> dict[str, list[dict]]:
    groups = [
        "Revenue",
        "Revenue",
        "Other",
        "COGS",
        "COGS",
        "Opex",
        "Opex",
        *["Other"] * 3,
        "Opex",
        None,
        "Memo",
    ]
    regions = ["Northmark", "Eastvale", None, "Elsewhere", "Southmere"] * 2
    base_costs = [
        ("100.25", "0.25"),
        (None, "10.50"),
        ("-500", "20"),
        (None, None),
        ("0", "0.03"),
    ] * 2
    products = [
        ("Core", "50", "0.333333", "4001"),
        ("Pro", "49.99", None, "4444"),
        ("Care", None, "0.5", None),
    ]
    layout = [
        ("revenue", 4000, 4999, None),
        ("half_open", 5000, None, ["revenue", "gone", None]),
        ("backwards", 6999, 6000, []),
        ("pay", 6001, 6002, ["opex"]),
        ("opex", 6002, 6900, ["pay", "pay", "opex"]),
        ("all", 900, 4001, ["half_open", "opex", "backwards"]),
    ]
    return {
        "dim_entity": [
            dict(
                entity=name,
                entity_key=key,
                parent_key=parent_key,
                region=region,
                rent_base=rent,
                software_base=software,
            )
            for key, (name, parent_key, region, (rent, software)) in enumerate(
                zip(ENTITIES, PARENT_KEYS, regions, base_costs), 1
            )
        ],
        "dim_account": [
            dict(
                account_code=code,
                account_name=f"{group} - Item {code}" if n % 4 else f"Item {code}",
                pnl_group=group,
                level1=group,
                level2=[None, "First", "Second"][n % 3],
                sort_order=100 - n,
                natural_sign=[1, -1, -1, None][n % 4],
            )
            for n, (code, group) in enumerate(zip(ACCOUNT_CODES, groups))
        ],
        "dim_cost_center": [
            dict(cost_center=name, cost_center_key=key)
            for key, name in enumerate(["Sales", "G&A"])
        ],
        "dim_product": [
            dict(
                product=name,
                product_key=key,
                base_price=price,
                cogs_rate=rate,
                revenue_account=code,
            )
            for key, (name, price, rate, code) in enumerate(products)
        ],
        "report_layout": [
            dict(
                line_code=code,
                line_order=order,
                label=code.title(),
                line_type="Calc",
                account_from=account_from,
                account_to=account_to,
                includes=includes,
            )
            for order, (code, account_from, account_to, includes) in enumerate(layout)
        ],
    }


def _month_end(year: int, month: int) -> date:
    return date(year, month, calendar.monthrange(year, month)[1])


def _random_date(rng: random.Random) -> date | None:
    day = _month_end(rng.choice(YEARS), rng.choice([1, 2, 4, 6, 7, 10, 12]))
    return rng.choice([day] * 10 + [day.replace(day=1), day.replace(day=15), None])


def _random_amount(rng: random.Random) -> Decimal | None:
    cents = rng.choice(
        [
            None,
            0,
            50,
            -50,
            250,
            -40,
            *(rng.randint(-300_000, 900_000) for _ in range(6)),
        ]
    )
    return cents and Decimal(cents) / 100


def _random_entity(rng: random.Random) -> str | None:
    return rng.choice(
        ["North"] * 6
        + [*ENTITIES[1:4], "Ring B", "Tail", "Own Owner", "Unknown", "", None]
    )


def _generate_ledger_rows(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(2500):
        day = _random_date(rng)
        midnight = datetime.combine(day or date(2024, 8, 28), datetime.min.time())
        rows.append(
            make_ledger_row(
                day,
                rng.choice(SCENARIOS),
                rng.choice(ACCOUNT_CODES * 3 + EDGE_CASE_ACCOUNT_CODES),
                _random_amount(rng),
                _random_entity(rng),
                cost_center=rng.choice(["Sales", "Sales", "Operations", "", None]),
                product=rng.choice(["Core", "Core", "Pro", "Sample", "", None]),
                loaded_at=midnight
                + timedelta(
                    days=rng.choice([-90, 3, 11, 400]), seconds=rng.choice([-1, 0])
                ),
            )
        )
    for month in range(1, 13):
        for year in (2023, 2024):
            day = _month_end(year, month)
            rows += [
                make_ledger_row(day, "Actual", "4001", 100, "Flat"),
                make_ledger_row(day, "Actual", "5001", -month, "Flat"),
            ]
            rows += [
                make_ledger_row(day, "Actual", "4001", month**3, "Ring C"),
                make_ledger_row(day, "Actual", "6001", -9, "Ring C"),
            ]
    # The median is 0.30 and the median absolute deviation is 0.01, so 0.40 lies exactly on the outlier threshold.
    boundary_amounts = (
        ["0.30"] * 4 + ["0.29"] * 3 + ["0.31", "0.31", "0.40", "0.41", "-0.30"]
    )
    rows += [
        make_ledger_row(_month_end(2024, n), "Actual", "7001", amount, "Flat")
        for n, amount in enumerate(boundary_amounts, 1)
    ]
    rows += [
        make_ledger_row("2026-03-31", "Forecast", "4001", 1),
        make_ledger_row("2017-03-31", "Budget", "8000", None),
    ]
    rows += [
        {**row, "month_end_date": _month_end(2025, n % 6 + 1)}
        for n, row in enumerate(rows[:500])
    ]
    # Extreme amounts get their own entity. In a longer series, a double-precision regression would be too imprecise to compare.
    rows += [
        make_ledger_row("2015-06-30", "Actual", code, "9999999999999999.99", "Giant")
        for code in ("4001", "4001", "5001")
    ]
    rows += [
        make_ledger_row("2015-06-30", "Budget", "4001", "-1234567890123456.78", "Giant")
    ]
    return rows + rng.sample(rows[:2500], 200)


def _generate_sales_rows(rng: random.Random) -> list[dict]:
    return [
        dict(
            month_end_date=_random_date(rng),
            entity=_random_entity(rng),
            product=rng.choice(["Core", "Core", "Pro", "Care", "Sample", None]),
            units=_random_amount(rng),
            avg_price=_random_amount(rng),
            revenue=rng.choice([None, _random_amount(rng)]),
        )
        for _ in range(900)
    ] + [
        dict(
            month_end_date="2022-05-31",
            entity="North",
            product="Core",
            revenue="987654321012345.67",
        )
    ]


def _generate_headcount_rows(rng: random.Random) -> list[dict]:
    return [
        dict(
            month_end_date=_random_date(rng),
            entity=_random_entity(rng),
            cost_center=rng.choice(["Sales", "Sales", "G&A", "Operations", None]),
            headcount=rng.choice([None, 0, "0.5", "1.25", "7", "3.33"]),
            avg_monthly_salary=_random_amount(rng),
        )
        for _ in range(700)
    ]


def _generate_workbook_tables(rng: random.Random) -> tuple[list[dict], list[dict]]:
    sheet_names = [
        *[
            "Actual P&L 2024",
            " ACTUAL \xa0P&L\t2024 ",
            "budget p&l 2024",
            "Actual P&L 2023",
            "Actual P&L 2021",
        ],
        *["Actual P&L 2024 v2", "Actual_P_L_2021", "Forecast P&L 2024"],
    ]
    workbooks = [
        {name: _generate_statement_sheet(rng) for name in rng.sample(sheet_names, 4)}
        for _ in range(24)
    ]
    workbooks.append(
        {
            "Budget P&L 2024": [],
            "Notes": [["May"], [None, "x" * 5000]],
            "Blank": [HEADER, [" "] * 15],
        }
    )
    workbooks.append(
        {
            "Actual P&L 2023": _generate_multi_block_statement(rng),
            "Header only": [HEADER],
            "Months": [["jan"]] * 70,
        }
    )
    workbooks += [
        {
            "FactPnL_Monthly": _generate_ledger_sheet(rng, n),
            "DimAccount": _generate_chart_of_accounts_sheet(rng),
        }
        for n in (7, 8) * 5
    ]
    workbook_ids = rng.sample(range(1, 100), len(workbooks))
    grid = [
        row
        for workbook_id, workbook in zip(workbook_ids, workbooks)
        for sheet_idx, (name, rows) in enumerate(workbook.items())
        for row in sheet(name, rows, workbook_id, sheet_idx)
    ]
    arrival_times = [
        "2024-09-08 00:30",
        "2024-09-08 01:15",
        "2024-12-31 23:59",
        "2025-02-01 00:00",
    ]
    uploads = [
        dict(
            workbook_id=workbook_id,
            entity=rng.choice(ENTITIES[:2]),
            file_name="a.xlsx",
            arrived_at=rng.choice(arrival_times),
        )
        for workbook_id in workbook_ids
    ]
    return grid, uploads


def _generate_statement_row(rng: random.Random) -> list:
    amounts = rng.choices(AMOUNT_TEXTS, k=14)
    account_row = [
        rng.choice([*ACCOUNT_CODES[:6] * 2, *filter(None, EDGE_CASE_ACCOUNT_CODES)]),
        rng.choice(LABELS),
        *amounts,
    ]
    caption_row = [rng.choice([None, " ", "4001.0"]), rng.choice(CAPTIONS), *amounts]
    return rng.choice(
        [account_row] * 5
        + [caption_row] * 3
        + [account_row[:1], account_row[:5], [], [None] * 3, [None, "\xa0"]]
    )


def _generate_statement_sheet(rng: random.Random) -> list[list]:
    width = rng.choice([15, 15, 15, 14, 14, 16, 9])
    header_variants = [
        [HEADER],
        [HEADER, HEADER],
        [
            [
                " account",
                "line items",
                *(f"{month.upper()}\xa0" for month in reversed(MONTHS)),
            ]
        ],
        [
            [None, None, "Jan", "to", "Dec"],
            ["L ineItem", "Account", "Jan", "Jan", None, "Account", "Mar"],
        ],
        [["Account", "Line\tItem", "Feb"]],
        [],
    ]
    title_rows = [[rng.choice(["Results", " draft ", " ", "2.10", None])]] * rng.choice(
        [0, 1, 3, 3, 59, 60, 79, 80]
    )
    rows = [
        row[:width]
        for row in (
            *title_rows,
            *rng.choice(header_variants),
            *(_generate_statement_row(rng) for _ in range(14)),
        )
    ]
    blank = rng.choice([None, " "])
    if rng.random() < 0.4:
        start = rng.choice([0, len(rows) - 14])
        rows[start:] = [
            [*(row + [None] * 3)[:3], blank, *row[4:]] for row in rows[start:]
        ]
    return (
        [*rows, [None] * (width - 1) + ["end"]]
        if rng.random() < 0.7
        else [*rows, [" "] * width]
    )


def _generate_multi_block_statement(rng: random.Random) -> list[list]:
    """Generate a sheet spanning five row blocks. The second block has no Total line and the third is empty."""
    rows = [HEADER, make_statement_row("4001", "  Goods", "1")] + [[]] * (
        5 * BLOCK_ROWS - 2
    )
    for block in (0, 1, 3, 4):
        for offset in (*rng.sample(range(2, BLOCK_ROWS - 1), 25), BLOCK_ROWS - 1):
            row = _generate_statement_row(rng)
            if block != 1 or "total" not in str(row).lower():
                rows[block * BLOCK_ROWS + offset] = row
    return [*rows, make_statement_row(None, "Total", "0")]


def _generate_chart_of_accounts_sheet(rng: random.Random) -> list[list]:
    columns = {
        "AccountCode": ["4001", " 4001", "5001", None],
        "accountname ": LABELS,
        "PnLGroup": ["Revenue", None],
    }
    return [
        list(columns),
        *([rng.choice(values) for values in columns.values()] for _ in range(4)),
        ["end"],
    ]


def _generate_ledger_sheet(rng: random.Random, width: int) -> list[list]:
    date_strings = [
        "2024-01-31",
        " 2024-02-29 00:00:00",
        "2024-01-31 9:30",
        "2023-02-29",
        "31.01.2024",
    ]
    date_strings += ["2024-01-31T00:00", " "]
    columns = [
        (" monthenddate ", date_strings),
        ("Scenario", ["Actual ", None]),
        ("ENTITY", ["North", "\xa0"]),
        ("CostCenter", ["Sales"]),
        ("AccountCode", ["4001", "004001"]),
        ("Amount", AMOUNT_TEXTS),
        ("amount", ["1"]),
        ("Product", ["Core", None]),
    ]
    selected_columns = rng.sample(columns, width)
    title_rows = rng.choice([[], [["Ledger extract"], []], [["x"]] * 30])
    data_rows = [
        rng.choice([[], [rng.choice(values) for _, values in selected_columns]])
        for _ in range(40)
    ]
    return [*title_rows, [header for header, _ in selected_columns], *data_rows, [" "]]
