"""Test the pipeline end to end, checking that each stage's output feeds the next. All PII is synthetic."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

import corpus_pipeline
from mendwatch.llm.pieces import decode_documents
from mendwatch.storage import materialize
from tests.llm.corpus import (
    create_corpus_df,
    document,
    make_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)


def test_each_stage_processes_previous_stage_output(spark, odd_docs):
    clean_rows = [
        document(100 + seed, generate_text(200, seed + 50), source=f"s{seed % 3}")
        for seed in range(60)
    ]
    dirty_rows = [
        document(200, generate_text(200, 200).upper()),
        document(201, clean_rows[0]["text"]),
        document(202, clean_rows[1]["text"] + " and more"),
        document(203, generate_text(200, 203) + " ann@example.org"),
    ]
    docs_df = odd_docs.union(
        with_conflicting_columns(create_corpus_df(spark, clean_rows + dirty_rows))
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == odd_docs.dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"), name)
        stage_outputs[name] = docs_df.collect()

    def get_doc_ids(stage_name: str) -> list[int]:
        return sorted(
            row.doc_id for row in stage_outputs[stage_name] if row.doc_id in range(1000)
        )

    assert get_doc_ids("quality") == [4, 5, 5, 6, 6, *range(100, 160), 201, 202, 203]
    assert (
        get_doc_ids("near_duplicates")
        == get_doc_ids("personal_data")
        == [4, 5, 6, 6, *range(100, 160), 203]
    )
    assert [
        row.text[-8:] for row in stage_outputs["personal_data"] if row.doc_id == 203
    ] == [" [EMAIL]"]
    assert set() < set(stage_outputs["mixing"]) < set(stage_outputs["personal_data"])
    assert set(decode_documents(docs_df).collect()) == {
        (row.doc_id, row.text) for row in stage_outputs["mixing"]
    }


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def run_with_filters(*conditions: str) -> list[int]:
        stages = [
            lambda spark, docs_df, sf_dir, condition=condition: docs_df.filter(
                condition
            )
            for condition in conditions
        ]
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(zip(("first", "second"), stages))
        )
        return [
            row.doc_id
            for row in corpus_pipeline.run(
                spark, data_dir, str(tmp_path / "stages")
            ).collect()
        ]

    data_dir = write_corpus(tmp_path, make_documents(["a", "b", "c"]))
    failing_condition = "assert_true(doc_id < 0, 'made to fail') is null"
    with pytest.raises((PySparkException, Py4JJavaError), match="made to fail"):
        run_with_filters("doc_id > 0", failing_condition)
    assert run_with_filters(failing_condition, "doc_id < 2") == [1]


def test_cli_prints_row_count_and_output_path_per_stage(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [corpus_pipeline.STAGES[0], corpus_pipeline.STAGES[-1]],
    )
    data_dir = write_corpus(
        tmp_path,
        make_documents([generate_text(80, 1), "too short", generate_text(80, 2)]),
    )
    corpus_pipeline.main(["--data", data_dir, "--output", str(tmp_path / "stages")])
    names, counts, paths = zip(
        *(line.split("\t") for line in capsys.readouterr().out.splitlines())
    )
    assert (names, counts) == (("quality", "encoding"), ("2", "2"))
    assert sorted(row.doc_id for row in spark.read.parquet(paths[-1]).collect()) == [
        0,
        2,
    ]


def test_handles_empty_input(spark, tmp_path):
    encoded_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert (
        encoded_df.columns == ["doc_id", "n_tokens", "token_ids", "round_trip"]
        and encoded_df.collect() == []
    )
