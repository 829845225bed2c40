"""End-to-end tests that every pipeline stage is applied and clean documents pass through unchanged."""

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from arrbook.llm import bpe
from tests.llm.support import create_documents_df, prose, with_conflicting_columns


def _generate_text(seed, inserted_text=""):
    return f"{' '.join(prose(seed, 60)).capitalize()} {inserted_text}{' '.join(prose(-seed - 1000, 60))}."


def _write_corpus(spark, corpus_dir, texts, labels, benchmark_items):
    with_conflicting_columns(create_documents_df(spark, texts)).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


def test_removes_injected_defects_and_preserves_clean_documents(spark, tmp_path):
    # The low-quality texts, benchmark passage and password are synthetic.
    passage = " ".join(prose(500, 12))
    password = "hx82klq0vn"
    clean_texts = [_generate_text(seed) for seed in range(30)]
    low_quality_texts = [
        _generate_text(seed).upper().replace(" ", "!! ") for seed in range(30, 50)
    ]
    injected_texts = [
        clean_texts[0],
        f"{clean_texts[1]} Added.",
        _generate_text(60, f"{passage} "),
        _generate_text(61, f"password: {password} "),
    ]
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(50)]
    input_dir = _write_corpus(
        spark,
        tmp_path,
        clean_texts + low_quality_texts + injected_texts,
        labels,
        [(1, passage)],
    )
    decoded_rows = bpe.decode(corpus_pipeline.run(spark, input_dir)).collect()
    assert {row.doc_id: row.decoded.decode() for row in decoded_rows} == {
        **dict(enumerate(clean_texts)),
        52: injected_texts[2].replace(passage, ""),
        53: injected_texts[3].replace(password, "[SECRET]"),
    }


def test_build_resumes_from_last_completed_stage_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    input_dir = _write_corpus(spark, tmp_path / "in", ["a", "b", "c"], [], [])
    output_dir = str(tmp_path / "out")
    conditions = {"first": "doc_id > 0", "second": "raise_error('stopped') IS NULL"}
    calls = []

    def make_stage(name):
        def filter_docs(spark, docs_df, sf_dir):
            calls.append(name)
            return docs_df.filter(conditions[name])

        return name, filter_docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    with pytest.raises(PySparkException, match="stopped"):
        corpus_pipeline.build(spark, input_dir, output_dir)
    conditions["second"] = "doc_id < 2"
    stage_paths = corpus_pipeline.build(spark, input_dir, output_dir)
    assert [
        row.text for row in spark.read.parquet(stage_paths["second"]).collect()
    ] == ["b"]
    assert corpus_pipeline.build(
        spark, input_dir, output_dir
    ) == stage_paths and calls == ["first", "second", "second"]

    spark.sql("SELECT 1L AS item_id, 'b' AS text").write.mode("append").parquet(
        f"{input_dir}/benchmark.parquet"
    )
    assert corpus_pipeline.build(spark, input_dir, output_dir) != stage_paths and calls[
        3:
    ] == ["first", "second"]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, _write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
