"""Tests that named queries match their reference SQL on sample and edge-case tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_table, connect_duckdb
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_TEXTS, random_words
from tests.llm.test_url_filter import CASES, PAGES_SCHEMA
from wattmill.llm import queries, queries_sql

SQL_BY_QUERY = {
    queries.deduplicated_passages: queries_sql.DEDUPLICATED_PASSAGES,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.quality_verdicts: queries_sql.QUALITY_VERDICTS,
}


@pytest.fixture(scope="module")
def odd_texts_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("texts")
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(random_words(0, 60)),
        "\n".join(["new", *random_words(0, 50)]),
        "so " * 99,
    ]
    for name, schema, values in ("documents", DOCS_SCHEMA, texts), (
        "pages",
        PAGES_SCHEMA,
        list(CASES),
    ):
        pq.write_table(
            pa.table([range(len(values)), values], schema=schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_texts_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    expected = connect_duckdb(data_dir).sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert_same_table(query(spark, data_dir).toArrow(), expected)


def test_detects_all_verbatim_benchmark_leaks_in_sample(spark, sample_dir):
    docs, benchmark_items = (
        pq.read_table(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    verbatim_matches = {
        (doc["doc_id"], item["item_id"])
        for doc in docs.to_pylist()
        for item in benchmark_items.to_pylist()
        if item["text"] in doc["text"]
    }
    result = queries.benchmark_leaks(spark, sample_dir).collect()
    assert len(result) == len(docs)
    assert (
        set()
        < verbatim_matches
        <= {(row.doc_id, item_id) for row in result for item_id in row.item_ids}
    )
