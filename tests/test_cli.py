"""Test that each CLI command runs its job and publishes to the given output directory."""

import re
import shlex

import pytest

from ledgerloom.cli import main
from ledgerloom.sources.releases import get_latest_release
from tests.support.building import make_ledger_row, make_statement_row, write_table
from tests.support.xlsx_files import build_workbook


@pytest.fixture(scope="module")
def places(spark, small_dir, tmp_path_factory) -> dict[str, str]:
    input_dir = tmp_path_factory.mktemp("inputs")
    sheets = {
        "Actual P&L 2024": [make_statement_row("4001", "Goods", "4")],
        "DimEntity": [["Entity", "Sites"], ["North", "2"]],
    }
    (input_dir / "books" / "North").mkdir(parents=True)
    (input_dir / "books" / "North" / "close.xlsx").write_bytes(build_workbook(sheets))
    (input_dir / "rules.json").write_text('{"payroll_tax_rate": 0.2}')
    write_table(
        input_dir / "arrivals",
        "fact_pnl",
        [make_ledger_row("2024-01-31", "Actual", "4001", 1)],
    )
    paths = {"tables": small_dir, **{path.stem: path for path in input_dir.iterdir()}}
    return {name: shlex.quote(str(path)) for name, path in paths.items()}


@pytest.mark.parametrize(
    ("command", "output"),
    [
        ("scan --workbooks {books} --sheets Dim --max-rows 1", "sheet_rows"),
        ("audit --workbooks {books}", "audit_records"),
        ("inspect --workbooks {books} --skip DimEntity", "header_report"),
        ("load-tables --workbooks {books}", "dim_entity"),
        ("extract --workbooks {books}", "long_fact"),
        ("rebuild --workbooks {books}", "fact_pnl"),
        ("conform --workbooks {books}", "dim_entity"),
        ("refresh --workbooks {books}", "fact_pnl"),
        ("update --workbooks {books} --tables {tables}", "dim_account"),
        ("hand-out --tables {tables}", "files"),
        ("entity-pack --workbooks {books}", "kpi_pack"),
        ("post --tables {tables} --rules {rules}", "trial_balance"),
        ("check --tables {tables}", "missing_months"),
        ("dashboard --tables {tables} --refreshed-at 2025-05-01T06:00", "cards"),
        ("forecast --tables {tables} --year 2024", "forecasts"),
        ("learn-labels --tables {tables} --year 2025", "labels"),
        ("peers --tables {tables} --groups 2", "groups"),
        ("follow --arrivals {arrivals} --keep repeated-postings", "rows"),
        ("book --arrivals {arrivals} --tables {tables}", "quarantine"),
        ("query pnl_matrix --tables {tables}", "pnl_matrix"),
    ],
    ids=lambda text: text.split()[0],
)
def test_command_publishes_output_table(spark, places, tmp_path, command, output):
    main([*shlex.split(command.format(**places)), "--output", str(tmp_path)])
    assert not get_latest_release(spark, str(tmp_path)).table(output).isEmpty()


def test_show_prints_rows(spark, small_dir, capsys):
    main(["show", "format_statement", "--tables", small_dir])
    assert "Total Revenue" in capsys.readouterr().out


def test_job_output_can_be_used_as_downstream_input(spark, places, tmp_path, capsys):
    def run_cli(command: str) -> str:
        main(shlex.split(command.format(**places, out=shlex.quote(str(tmp_path)))))
        return capsys.readouterr().out

    run_cli("scan --workbooks {books} --output {out}/sheets")
    assert "Goods" in run_cli("show structure_summary --tables {out}/sheets")
    run_cli("rebuild --workbooks {books} --output {out}/model")
    assert re.search(
        r"Net Income.*\|48 ", run_cli("show format_statement --tables {out}/model")
    )
    run_cli("dashboard --tables {out}/model --output {out}/dashboard")
    assert "|48.00 " in run_cli(
        "sql 'SELECT max(ebitda) FROM cards' --release {out}/dashboard"
    )
