"""Test that every pipeline stage takes effect and handles edge-case rows in isolation."""

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    apply_random_edits,
    random_words,
    table,
    with_conflicting_columns,
)

ITEM = random_words(1, 30)
FOOTER = " ".join(random_words(2, 12))
TEXTS = [
    " ".join(random_words(10, 100)) + "\n" + FOOTER,
    "too short",
    " ".join(random_words(11, 100)) + "\n" + FOOTER,
    " ".join(random_words(10, 100)) + "\n" + FOOTER,
    " ".join(apply_random_edits(random_words(11, 100), 1, 0)),
    " ".join(random_words(12, 100) + apply_random_edits(ITEM, 1, 0)),
    " ".join(random_words(13, 1_000)),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [(doc_id, text, len(text)) for doc_id, text in enumerate(TEXTS)]
    docs = table(spark, rows, DOCS_SCHEMA.append(pa.field("n_chars", pa.int64())))
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    make_docs_df(spark, [ITEM]).toDF("item_id", "text").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_expected_documents(spark, data_dir, monkeypatch):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def wrapper(session, docs, sf_dir):
            stage_inputs[name] = {row.doc_id: row for row in docs.collect()}
            return stage(session, docs, sf_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    assert [sorted(docs) for docs in stage_inputs.values()] == [
        [0, 1, 2, 3, 4, 5, 6],
        [0, 2, 3, 4, 5, 6],
        [0, 2, 4, 5, 6],
        [0, 2, 5, 6],
        [0, 2, 6],
    ]
    assert [FOOTER in stage_inputs["packing"][doc_id].text for doc_id in (0, 2)] == [
        True,
        False,
    ]
    assert all(row.n_chars == len(row.text) for row in stage_inputs["packing"].values())
    assert {piece.doc_id for piece in pieces} == {0, 2, 6}
    assert all(piece.offset + piece.length <= 2048 for piece in pieces)


def test_detects_benchmark_item_after_line_dedup_removes_its_middle_line(
    spark, tmp_path
):
    item = "\n".join(
        " ".join(random_words(seed, length)) for seed, length in enumerate([11, 30, 11])
    )
    contaminated = [
        [*random_words(seed, 60), item, *random_words(seed + 10, 60)]
        for seed in (20, 21)
    ]
    make_docs_df(spark, [*contaminated, random_words(40, 100)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_docs_df(spark, [item]).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert {
        piece.doc_id for piece in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == {2}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_handles_edge_case_rows_and_conflicting_columns(spark, data_dir, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, TEXTS[2]),
        (50, TEXTS[6]),
        (50, TEXTS[6]),
    ]
    docs = with_conflicting_columns(table(spark, rows)).selectExpr(
        "*", "1 AS runs", "1 AS given"
    )
    result = stage(spark, docs, data_dir)
    assert name == "packing" or result.dtypes == docs.dtypes
    assert 50 in {row.doc_id for row in result.collect()}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_handles_empty_input(spark, data_dir, name, stage):
    assert stage(spark, make_docs_df(spark, []), data_dir).collect() == []
