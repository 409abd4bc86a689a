"""Tests for the corpus pipeline. All data, including the password, is synthetic."""

from corpus_pipeline import STAGES, keep_known_languages, run
from taktwerk.runtime.session import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    keeps_clashing_columns,
    generate_text,
    with_clashing_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint"
BENCHMARK_ITEM = generate_text(100, 15)


def write_tables(spark, folder, rows):
    docs_df = with_clashing_columns(create_local_dataframe(spark, rows, SCHEMA))
    docs_df.write.parquet(str(folder / "documents.parquet"))
    benchmark_df = create_local_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(folder / "benchmark.parquet"))
    return docs_df


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path, plain_ids):
    clean = {n: generate_text(n, 60) for n in range(20)} | {
        20: generate_text(20, 30_000)
    }
    unredacted = {
        30: f"{generate_text(30, 40)} {BENCHMARK_ITEM} end",
        31: f"{generate_text(31, 40)} password=hunter22 end",
    }
    dropped = {
        40: None,
        41: "",
        42: "1234",
        43: clean[0],
        44: f"{clean[20]} ta",
        45: BENCHMARK_ITEM,
    }
    rows = [
        (doc_id, text, "aa", len(text or ""))
        for doc_id, text in (clean | unredacted | dropped).items()
    ]
    rows += [
        rows[1],
        (46, "日本語の文章", None, 6),
        (21, generate_text(21, 60), None, None),
    ]
    docs_df = write_tables(spark, tmp_path, rows)
    chunks = (
        run(spark, str(tmp_path), str(tmp_path / "out"))
        .orderBy("doc_id", "piece")
        .collect()
    )

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name)) for name, _ in STAGES[:-1]
    ]
    assert [stage_df.count() for stage_df in stage_dfs] == [28, 25, 24, 24]
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs)
    redacted = {
        30: f"{generate_text(30, 40)} […] end",
        31: f"{generate_text(31, 40)} password=[REDACTED] end",
    }
    expected = [
        (doc_id, text, "aa", len(text)) for doc_id, text in (clean | redacted).items()
    ] + rows[-1:]
    final_rows = stage_dfs[-1].collect()
    assert_same_rows([row[:4] for row in final_rows], expected)
    assert all(map(keeps_clashing_columns, final_rows))
    expected_token_bytes = b"".join(
        plain_ids(row[1]).tobytes() for row in sorted(expected)
    )
    assert b"".join(chunk.ids for chunk in chunks) == expected_token_bytes


def test_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert run(spark, str(tmp_path)).count() == 0


def test_unlabelled_corpus_keeps_all_texts_containing_letters(spark):
    docs_df = create_local_dataframe(
        spark, [(1, "words", None, 5), (2, "123", None, 3)], SCHEMA
    )
    assert [
        row.doc_id for row in keep_known_languages(spark, docs_df, "").collect()
    ] == [1]
