"""Tests for the pipeline, using a synthetic corpus with a test case for each stage."""

import random

import pytest

import corpus_pipeline
from docketlake.operators.frames import constant_table, materialize
from docketlake.sources.warehouse import Warehouse
from tests.llm.support import with_conflicting_columns
from tests.support import pairs

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def generate_prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["th", "e", "an", "ing", "or", "st", "i"], k=3))
        for _ in range(num_words)
    )


QUESTION = generate_prose(100, 30)
PASSAGE = generate_prose(101, 60)
TEXTS = {
    1: generate_prose(1, 300),
    2: f"{generate_prose(2, 100)}\n{PASSAGE}",
    3: generate_prose(3, 30_000),
    10: None,
    11: "",
    12: "1234 5678 !!",
    13: "Совсем другой язык",
    20: generate_prose(1, 300),
    21: generate_prose(1, 295),
    30: f"{PASSAGE}\n{generate_prose(30, 100)}",
    31: PASSAGE,
    40: f"{generate_prose(40, 100)} {QUESTION.upper()}",
}


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = constant_table(
        spark, [(1, QUESTION), (2, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, data_dir):
    rows = [
        (doc_id, text, "en" if doc_id in (2, 3, 10) else None, None, 7)
        for doc_id, text in TEXTS.items()
    ]
    documents_df = constant_table(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA)
    documents_df = with_conflicting_columns(
        documents_df, "score", "row", "n_words", "kept", "distance"
    )
    expected_dtypes, remaining = documents_df.dtypes, dict(TEXTS)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [(10, 11, 12, 13), (20, 21), (31,), (40,)]
    ):
        documents_df = materialize(stage(spark, documents_df, data_dir))
        remaining = {
            doc_id: text
            for doc_id, text in remaining.items()
            if doc_id not in dropped_ids
        }
        assert documents_df.dtypes == expected_dtypes
        assert {row.doc_id for row in documents_df.collect()} == set(remaining)
    assert pairs(documents_df, "doc_id", "text") == remaining | {
        30: generate_prose(30, 100)
    }
    assert pairs(documents_df, "doc_id", "n_chars") == {
        1: 7,
        2: 7,
        3: 7,
        30: len(generate_prose(30, 100)),
    }
    token_counts = pairs(
        corpus_pipeline.tokenize(spark, documents_df, data_dir), "doc_id", "n_tokens"
    )
    assert token_counts.keys() == remaining.keys() and token_counts[3] >= 30_000


def test_handles_empty_corpus(spark, data_dir):
    constant_table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_interrupted_run_resumes_from_first_incomplete_stage(
    spark, data_dir, monkeypatch, capsys
):
    def interrupt(*_):
        raise InterruptedError

    documents_df = constant_table(
        spark,
        [(doc_id, TEXTS[doc_id], "en", None, 7) for doc_id in (1, 2, 12, 20, 31, 40)],
        DOCUMENTS_SCHEMA,
    )
    stages = dict(corpus_pipeline.STAGES)
    warehouse_root = f"{data_dir}/stages"
    for input_dir in (data_dir, f"{data_dir}/other"):
        documents_df.write.parquet(f"{input_dir}/documents.parquet")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        list((stages | {"substring_dedup": interrupt}).items()),
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.main([data_dir, warehouse_root])
    with pytest.raises(ValueError, match="another corpus"):
        corpus_pipeline.main([f"{data_dir}/other", warehouse_root])
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        list((stages | {"language_id": interrupt, "near_dedup": interrupt}).items()),
    )
    corpus_pipeline.main([data_dir, warehouse_root])
    assert capsys.readouterr().out.split()[1::2] == ["6", "5", "4", "3", "2", "2"]
    assert pairs(
        Warehouse(spark, warehouse_root)["bpe"], "doc_id", "n_tokens"
    ).keys() == {1, 2}
