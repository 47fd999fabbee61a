"""Test publishing outputs and staging intermediate results."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from ledgerloom.sources.releases import get_latest_release, publish
from ledgerloom.sources.scratch import CHECKPOINT_DIR_KEY, get_scratch_dir, stage
from ledgerloom.sources.storage import Storage
from tests.support.building import create_df
from tests.support.comparing import collect_sorted_rows


def test_rerun_replaces_all_outputs(spark, tmp_path):
    for years in ([2023, 2024], [2024]):
        with publish(spark, str(tmp_path)) as draft:
            draft.add_table(
                "facts",
                create_df(
                    spark, "year int, code string", [(year, "004") for year in years]
                ),
                ["year"],
            )
    facts = get_latest_release(spark, str(tmp_path)).table("facts")
    assert facts.dtypes == [("year", "int"), ("code", "string")]
    assert collect_sorted_rows(facts) == [(2024, "004")]


def test_failed_run_keeps_previous_release_and_does_not_block_next_run(spark, tmp_path):
    def publish_release(value: int, second_output_expr) -> None:
        with publish(spark, str(tmp_path)) as draft:
            draft.add_table("first", spark.range(value, value + 1))
            draft.add_table(
                "second", spark.range(1).select(second_output_expr.alias("id"))
            )

    publish_release(1, col("id"))
    with pytest.raises(PySparkException):
        publish_release(2, raise_error("stopped").cast("int"))
    assert collect_sorted_rows(
        get_latest_release(spark, str(tmp_path)).table("first")
    ) == [(1,)]
    publish_release(3, col("id"))
    assert collect_sorted_rows(
        get_latest_release(spark, str(tmp_path)).table("first")
    ) == [(3,)]


def test_get_latest_release_raises_when_none_exists(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        get_latest_release(spark, str(tmp_path))


def test_empty_partitioned_table_can_be_read_back(spark, tmp_path):
    with publish(spark, str(tmp_path)) as draft:
        draft.add_table(
            "facts", create_df(spark, "year int, code string", []), ["year"]
        )
    assert draft.release.table("facts").columns == ["year", "code"]
    assert draft.release.table("facts").isEmpty()


def test_special_characters_round_trip_through_csv(spark, tmp_path):
    texts = ["  indent ", "a,b", 'say "so"', "one\ntwo", "one\r\ntwo", "one\rtwo"]
    texts += ["back\\slash\\", "é\xa0", " ", "", None]
    df = create_df(spark, "n int, text string", list(enumerate(texts))).coalesce(1)
    with publish(spark, str(tmp_path)) as draft:
        draft.add_csv("export", df, order_by=["n"])
    assert collect_sorted_rows(draft.release.table("export")) == list(enumerate(texts))
    (csv_path,) = Path(draft.release.path("export")).glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert [row["text"] for row in csv.DictReader(csv_file)] == [
            text or "" for text in texts
        ]


def test_stage_writes_to_checkpoint_dir(spark):
    staged_df = stage(spark.range(3), "numbers")
    assert collect_sorted_rows(staged_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get(CHECKPOINT_DIR_KEY) in path for path in staged_df.inputFiles()
    )


def test_draft_cleans_up_only_its_own_staging_tables(spark, tmp_path):
    session_staged_df = stage(spark.range(3), "kept")
    with publish(spark, str(tmp_path)) as draft:
        draft_staged_df = draft.stage(session_staged_df, "working")
        draft.add_table("numbers", draft_staged_df)
    storage = Storage(spark)
    assert not any(map(storage.exists, draft_staged_df.inputFiles()))
    assert (
        collect_sorted_rows(draft.release.table("numbers"))
        == collect_sorted_rows(session_staged_df)
        == [(0,), (1,), (2,)]
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
