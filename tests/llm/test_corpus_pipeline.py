import corpus_pipeline
from ledgerloom.sources.tables import table_path
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support.comparing import collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
BENCHMARK_TEXT = generate_text("item", 25)


def write_tables(spark, data_dir, rows) -> str:
    with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    ).write.parquet(table_path(data_dir, "documents"))
    spark.createDataFrame(
        [(0, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(table_path(data_dir, "benchmark"))
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, tmp_path):
    long_text = generate_text("long", 50_000)
    clean = [(n, generate_text(n, 60), "xx", None) for n in range(10)] + [
        (10, long_text, None, "web")
    ]
    unknown_lang = [
        (20, None, "xx", "web"),
        (21, "", None, "web"),
        (22, "1 2 3", "xx", "web"),
        (23, "ωψ χφ", None, None),
    ]
    duplicates = [
        (30, clean[0][1], "xx", "web"),
        (31, long_text + " more", "xx", "web"),
        clean[1],
    ]
    contaminated = [
        (
            40,
            f"{generate_text('a', 30)} {BENCHMARK_TEXT.upper()}. {generate_text('b', 30)}",
            "xx",
            "web",
        )
    ]
    data_dir = write_tables(
        spark, tmp_path, clean + unknown_lang + duplicates + contaminated
    )
    docs_df = spark.read.parquet(table_path(data_dir, "documents"))
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES,
        (clean + duplicates + contaminated, clean + contaminated, clean),
    ):
        stage(spark, docs_df, data_dir).write.parquet(table_path(data_dir, name))
        filtered_df = spark.read.parquet(table_path(data_dir, name))
        assert filtered_df.schema == docs_df.schema
        assert collect_sorted_rows(
            filtered_df, "doc_id", "text", "lang", "source"
        ) == sorted(expected)
        docs_df = filtered_df
    encoded_df = corpus_pipeline.run(spark, data_dir).filter(
        "n_tokens = size(token_ids) AND n_tokens >= 60"
    )
    assert collect_sorted_rows(encoded_df, "doc_id", "restores_text") == [
        (row[0], True) for row in clean
    ]


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).count() == 0
