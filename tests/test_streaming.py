"""Tests for streaming jobs covering restarts, crash recovery and late-arriving data."""

import os
import time
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.sources.releases import get_latest_release
from ledgerloom.sources.scratch import get_scratch_dir
from ledgerloom.sources.storage import Storage
from ledgerloom.streaming import ledger
from ledgerloom.streaming.arrivals import (
    replay_table,
    read_table_stream,
    read_workbook_stream,
)
from ledgerloom.streaming.merged_table import MergedTable, MergeRule
from ledgerloom.streaming.workbooks import update_dashboard, update_model
from tests.support.building import (
    make_ledger_row,
    make_statement_row,
    table,
    write_table,
)
from tests.support.comparing import collect_sorted_rows
from tests.support.xlsx_files import sent_file, build_workbook

REFRESHED_AT = datetime(2025, 2, 1)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def stored(spark, tmp_path) -> MergedTable:
    return MergedTable(spark, str(tmp_path / "table"))


@pytest.fixture(scope="module")
def dimensions(spark):
    entities = [{"entity": name, "region": "Coast"} for name in ("North", "South")]
    return table(spark, "dim_entity", entities), table(
        spark, "dim_account", [{"account_code": "4001"}]
    )


def backdate_file(path: Path) -> None:
    os.utime(path, (0, time.time() - 400 * 86_400))


def build_actuals_workbook(amount: str | None, year: int = 2024) -> bytes:
    return build_workbook(
        {f"Actual P&L {year}": [make_statement_row("4001", "Goods", amount)]}
    )


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before the commit", "after the commit"]
)
def test_batch_is_applied_exactly_once_after_crash(
    spark, inbox, stored, monkeypatch, committed
):
    def run_stream():
        return ledger.update_monthly_kpis(
            read_table_stream(spark, inbox, "fact_pnl"), stored
        )

    def simulate_crash(storage, path, text, original_commit=Storage.commit_text):
        if committed:
            original_commit(storage, path, text)
        raise OSError("a crash made up for the test")

    write_table(
        inbox, "fact_pnl", [make_ledger_row("2024-01-31", "Actual", "4001", 1)], "first"
    )
    run_stream()
    write_table(
        inbox,
        "fact_pnl",
        [make_ledger_row("2024-01-31", "actual ", "4002", 10)],
        "second",
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Storage, "commit_text", simulate_crash)
        run_stream()
    assert collect_sorted_rows(stored.read(), "revenue") == [(11 if committed else 1,)]
    assert collect_sorted_rows(run_stream(), "revenue", "row_count") == [(11, 2)]


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        (ledger.update_monthly_kpis, "revenue", [7, 10]),
        (ledger.update_trial_balance, "credit", [7, 10]),
        (ledger.update_completeness, "status", ["complete"]),
        (ledger.update_repeated_postings, "excess_amount", [5]),
    ],
)
def test_backdated_ledger_file_is_ingested_after_restart(
    spark, inbox, stored, dimensions, job, column, expected
):
    def run_stream():
        return job(
            read_table_stream(spark, inbox, "fact_pnl"),
            *dimensions * (job is ledger.update_trial_balance),
            stored,
        )

    sale_row = make_ledger_row("2024-01-31", "Actual", "4001", 5)
    write_table(inbox, "fact_pnl", [sale_row], "on-time")
    run_stream()
    write_table(
        inbox,
        "fact_pnl",
        [sale_row, make_ledger_row("2024-01-31", "Budget", "4001", 7)],
        "late",
    )
    backdate_file(inbox / "late.parquet")
    assert [value for (value,) in collect_sorted_rows(run_stream(), column)] == expected


@pytest.mark.parametrize("folder", ["books", "workbook_files.parquet"])
def test_backdated_workbook_is_ingested_after_restart(spark, tmp_path, folder):
    def write_workbook(file_id: int, entity: str, amount: str) -> Path:
        if folder == "books":
            (path := tmp_path / folder / entity / "2024" / "close.xlsx").parent.mkdir(
                parents=True
            )
            path.write_bytes(build_actuals_workbook(amount))
            return path
        write_table(
            tmp_path / folder,
            "workbook_files",
            [sent_file(file_id, build_actuals_workbook(amount), entity)],
            entity,
        )
        return tmp_path / folder / f"{entity}.parquet"

    def run_stream():
        return update_model(
            read_workbook_stream(spark, tmp_path / folder),
            str(tmp_path / "model"),
            REFRESHED_AT,
        )

    write_workbook(1, "North", "4")
    run_stream()
    backdate_file(write_workbook(2, "South", "6"))
    assert (
        collect_sorted_rows(run_stream().table("fact_pnl"), "entity", "amount")
        == [("North", 4)] * 12 + [("South", 6)] * 12
    )


def test_late_row_updates_its_month_and_invalid_rows_are_quarantined(
    spark, inbox, stored, dimensions
):
    def ingest_batch(batch_name: str, rows: list[dict]):
        write_table(inbox, "fact_pnl", rows, batch_name)
        return ledger.update_trial_balance(
            read_table_stream(spark, inbox, "fact_pnl"), *dimensions, stored
        )

    posting_dates = ("2024-01-31", "2024-02-29", "2024-02-28")
    initial_files = set(
        ingest_batch(
            "on-time",
            [make_ledger_row(day, "Actual", "4001", 5) for day in posting_dates],
        ).inputFiles()
    )
    balance_df = ingest_batch(
        "late",
        [
            make_ledger_row("2024-01-31", "Actual", "4001", -8, entity)
            for entity in ("North", "Nowhere")
        ],
    )
    assert collect_sorted_rows(
        balance_df, "month_end_date", "postings", "debit", "credit"
    ) == [
        (date(2024, 1, 31), 2, 3, 0),
        (date(2024, 2, 29), 1, 0, 5),
    ]
    assert initial_files < set(balance_df.inputFiles())
    quarantine_df = stored.read_log("quarantine")
    assert collect_sorted_rows(quarantine_df, "reason", "amount") == [
        ("date is no month end", 5),
        ("unknown entity", -8),
    ]


def test_write_amplification_is_bounded_and_replaced_segments_are_unreferenced(
    spark, inbox, stored
):
    initial_rows = [
        make_ledger_row("2024-01-31", "Actual", "4001", n, f"Entity {n}")
        for n in range(20_000)
    ]
    write_table(inbox, "fact_pnl", initial_rows, "load")
    backdate_file(inbox / "load.parquet")
    for batch_idx in range(12):
        write_table(
            inbox, "fact_pnl", [initial_rows[batch_idx % 10]], f"sent-again-{batch_idx}"
        )
    duplicates_df = ledger.update_repeated_postings(
        read_table_stream(spark, inbox, "fact_pnl", files_per_batch=1), stored
    )
    assert collect_sorted_rows(duplicates_df, "amount", "copies") == [
        (n, 3 if n < 2 else 2) for n in range(10)
    ]

    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in Path(stored.location).rglob("part-*.parquet")
    )
    assert rows_written < len(initial_rows) + 3 * 12
    active_segments = get_latest_release(spark, stored.location).segments("rows")
    assert len(active_segments) <= 6
    segments_on_disk = sorted(
        map(str, Path(stored.location).glob("release-*/*.parquet"))
    )
    assert sorted([*stored.replaced_segments(), *active_segments]) == segments_on_disk


def test_stream_starts_with_empty_source_directory(spark, inbox, stored):
    def run_stream():
        return ledger.update_completeness(
            read_table_stream(spark, inbox, "fact_pnl"), stored
        )

    assert run_stream().isEmpty()
    write_table(
        inbox, "fact_pnl", [make_ledger_row("2024-01-31", "Budget", "4001", None)]
    )
    assert collect_sorted_rows(run_stream(), "status") == [("no_actual",)]


def test_replay_runs_multiple_batches_and_cleans_up_and_stale_checkpoint_is_rejected(
    spark, small_dir, stored
):
    with replay_table(spark, small_dir, "fact_pnl", batches=4) as stream_df:
        ledger.update_completeness(stream_df, stored)
    assert get_latest_release(spark, stored.location).notes["batch"] == 3
    assert not list(Path(get_scratch_dir(spark)).glob("*/fact_pnl-arrivals-*"))
    with pytest.raises(RuntimeError, match="older than the table"):
        stored.apply(
            table(spark, "fact_pnl", []),
            0,
            MergeRule(lambda batch_df, _: batch_df, "SELECT * FROM {rows}"),
        )


def test_multi_file_table_is_replayed_in_place(spark, tmp_path, stored):
    for file_idx in range(6):
        write_table(
            tmp_path / "fact_pnl.parquet",
            "fact_pnl",
            [make_ledger_row(None, "Actual", "4001", 1)],
            f"load-{file_idx}",
        )
    with replay_table(spark, str(tmp_path), "fact_pnl") as stream_df:
        assert collect_sorted_rows(
            ledger.update_monthly_kpis(stream_df, stored), "revenue"
        ) == [(6,)]
    assert get_latest_release(spark, stored.location).notes["batch"] == 2


def test_statements_are_upserted_by_arrival_time_not_batch_order(spark, inbox, stored):
    def ingest_batch(batch_name: str, files: list[dict]):
        write_table(inbox, "workbook_files", files, batch_name)
        model = update_model(
            read_table_stream(spark, inbox, "workbook_files"),
            stored.location,
            REFRESHED_AT,
        )
        january_df = model.table("fact_pnl").filter("month_number = 1")
        return collect_sorted_rows(
            january_df, "entity", "scenario", "account_code", "amount"
        )

    account_rows = [
        make_statement_row("4001", "Goods", "1"),
        make_statement_row("5001", "Parts", "-1"),
    ]
    original_workbook = build_workbook(
        {"Actual P&L 2024": account_rows, "Budget P&L 2024": account_rows[:1]}
    )
    ingest_batch(
        "first",
        [
            sent_file(5, original_workbook, arrived_at="2025-01-05"),
            sent_file(6, build_actuals_workbook("7"), "South"),
        ],
    )
    unusable_file = sent_file(
        7, build_workbook({"Budget P&L 2024": [["to follow"]]}), arrived_at="2025-01-30"
    )
    expected = [
        ("North", "ACTUAL", "4001", 2),
        ("North", "BUDGET", "4001", 1),
        ("South", "ACTUAL", "4001", 7),
    ]
    restated_file = sent_file(2, build_actuals_workbook("2"), arrived_at="2025-01-20")
    assert (
        ingest_batch("restated", [restated_file, unusable_file, sent_file(8, b"")])
        == expected
    )
    assert (
        ingest_batch(
            "overtaken",
            [
                sent_file(9, build_actuals_workbook("3"), arrived_at="2025-01-19"),
                restated_file,
                restated_file,
            ],
        )
        == expected
    )

    model = get_latest_release(spark, stored.location)
    assert collect_sorted_rows(model.table("unreadable_files"), "file_id") == [(8,)]
    assert collect_sorted_rows(model.table("unusable_sheets"), "file_id") == [(7,)]
    assert collect_sorted_rows(model.table("dim_account"), "account_code") == [
        ("4001",)
    ]
    coverage_df = model.table("coverage").filter("month_end_date = '2024-01-31'")
    assert collect_sorted_rows(
        coverage_df, "scenario", "row_count", "refreshed_at"
    ) == [
        ("ACTUAL", 2, REFRESHED_AT),
        ("BUDGET", 1, REFRESHED_AT),
    ]


def test_restatement_propagates_to_next_year_measures(spark, inbox, stored, dimensions):
    def ingest_batch(batch_name: str, files: list[dict]):
        write_table(inbox, "workbook_files", files, batch_name)
        stream_df = read_table_stream(spark, inbox, "workbook_files")
        measures_df = update_dashboard(
            stream_df, *dimensions, stored.location, REFRESHED_AT
        ).table("measures")
        may_revenue_df = measures_df.filter(
            "month_end = '2024-05-31' AND kpi = 'revenue'"
        )
        return collect_sorted_rows(
            may_revenue_df,
            "region",
            "actual",
            "prior_year",
            "yoy_pct",
            "actual_entities",
            "budget_entities",
        )

    first_batch = [
        sent_file(1, build_actuals_workbook("10", 2023)),
        sent_file(2, build_actuals_workbook("15")),
        sent_file(3, build_actuals_workbook(None), "South"),
    ]
    assert ingest_batch("first", first_batch) == [("Coast", 15, 10, 0.5, 1, 0)]
    second_batch = [
        sent_file(4, build_actuals_workbook("20", 2023)),
        sent_file(5, build_actuals_workbook("0"), "South"),
        sent_file(6, build_actuals_workbook(None), "?"),
    ]
    assert ingest_batch("later", second_batch) == [
        (None, 0, None, None, 0, 0),
        ("Coast", 15, 20, -0.25, 2, 0),
    ]
