"""Test that every query with a SQL equivalent returns the same rows as that SQL run in DuckDB.

DuckDB cannot read workbooks. In the edge-case dataset, however, the workbook files contain the same sheets as the
uploads, so file-based queries are compared with SQL run on the uploads.
"""

from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from ledgerloom.queries.catalog import QUERIES, load_equivalent_sql
from tests.support.awkward_tables import UNREADABLE_FILE_IDS
from tests.support.comparing import assert_matches_sql


def names_in(folder: str) -> list[str]:
    files = resources.files("ledgerloom.queries").joinpath(folder).iterdir()
    return sorted(file.name.removesuffix(".sql") for file in files if file.is_file())


CASES = [
    *((name, dataset) for name in names_in("sql") for dataset in ("awkward", "sample")),
    *((f"decoded/{name}", "awkward") for name in names_in("sql/decoded")),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, sample_dir):
    """Yield a future for each selected case, run concurrently because one small query leaves most cores idle."""

    def compare(sql_name: str, dataset: str) -> int:
        data_dir = {"awkward": awkward_dir, "sample": sample_dir}[dataset]
        name = sql_name.removeprefix("decoded/")
        sql = load_equivalent_sql(sql_name)
        if name == "workbook_scan":
            sql += f" UNION ALL BY NAME SELECT unnest({UNREADABLE_FILE_IDS}) AS file_id, 'unreadable' AS status"
        return assert_matches_sql(QUERIES[name](spark, data_dir), sql, data_dir)

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_equivalent_sql(comparisons, case):
    row_count = comparisons[case].result()
    assert row_count > 0


def test_audit_records_round_trip_through_json_export(spark, awkward_dir):
    records, exported = (
        QUERIES[name](spark, awkward_dir)
        for name in ("sheet_audit", "audit_json_export")
    )
    assert sorted(exported.collect()) == sorted(records.collect())
    headers = exported.select("workbook_id", "sheet", "header_row", "header_score")
    assert_matches_sql(headers, load_equivalent_sql("header_row_detect"), awkward_dir)
