"""Test that leak detection meets its target recall, with exact distances and no false positives."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    apply_random_edits,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.llm.test_alignment import reference_edit_distance
from wattmill.llm.cgk import CgkIndex
from wattmill.llm.decontamination import (
    LeakConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)

ITEMS_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def make_benchmark_df(spark, items):
    return make_docs_df(spark, items).withColumnRenamed("doc_id", "item_id")


# No item has a 1,000-word passage, so in that case the embeddings alone must meet the target recall.
@pytest.mark.parametrize("passage_words", [8, 1_000])
@pytest.mark.parametrize(
    "leak", [LeakConfig(), LeakConfig(edit_rate=0.25, recall=0.9, block_bytes=8_000)]
)
def test_meets_recall_at_max_edit_rate_with_exact_distances(spark, leak, passage_words):
    leak = replace(leak, passage_words=passage_words)
    items = [
        random_words(seed, length, 500)
        for seed, length in enumerate([*range(4, 64), 150, 400])
    ]
    expected_item_ids = [item_id for item_id in range(len(items)) for _ in range(10)]
    texts = []
    for seed, item_id in enumerate(expected_item_ids, 1_000):
        num_edits = int(len(items[item_id]) * leak.edit_rate) if seed % 10 else 0
        texts.append(
            random_words(seed, seed % 37, 500)
            + apply_random_edits(items[item_id], num_edits, seed)
            + random_words(7, 5)
        )
    matches = find_leaks(
        make_docs_df(spark, texts), make_benchmark_df(spark, items), leak
    ).collect()
    assert all(row.item_id == expected_item_ids[row.doc_id] for row in matches)
    assert all(
        row.edits == reference_edit_distance(items[row.item_id], texts[row.doc_id])
        for row in matches
    )
    assert {row.doc_id for row in matches} >= set(range(0, len(texts), 10))
    assert sum(row.doc_id % 10 > 0 for row in matches) >= leak.recall * 0.9 * len(texts)


def test_flags_only_contaminated_documents(spark):
    item = random_words(1, 40)
    other_item = random_words(2, 20)
    texts = [
        random_words(3, 200_000) + item,
        " | ".join(item).upper().replace("1", "1!"),
        other_item + item + other_item,
        ["changed" if i % 7 == 2 else word for i, word in enumerate(item)][:35],
        item[:20],
        item[20:],
        item[::-1],
        ["la"] * 5_000,
        *EDGE_CASE_TEXTS,
    ]
    benchmark = make_benchmark_df(
        spark, [item, other_item, ["la"] * 12, "one", None, ""]
    )
    result = collect_by_id(flag_contaminated(make_docs_df(spark, texts), benchmark))
    assert len(result) == len(texts)
    contaminated = {
        doc_id: (row.item_ids, row.least_edits)
        for doc_id, row in result.items()
        if row.contaminated
    }
    partial_matches = {4: ([0], 20), 5: ([0], 20)}
    assert (
        contaminated
        == {0: ([0], 0), 1: ([0], 0), 2: ([0, 1], 0), 7: ([2], 0)} | partial_matches
    )


def test_long_line_matches_as_copy_and_short_line_as_passage(spark):
    lines = [
        " ".join(random_words(seed, length)) for seed, length in enumerate([13, 12, 30])
    ]
    matches = find_leaks(
        make_docs_df(spark, lines[:2]), make_benchmark_df(spark, ["\n".join(lines)])
    )
    assert sorted(map(tuple, matches.collect())) == [(0, 0, 0), (1, 0, 43)]


def test_matches_every_passage_but_not_across_document_boundaries(spark):
    item = random_words(1, 30)
    passage_texts = [
        random_words(100 + i, 9) + item[i : i + 8] + random_words(200 + i, 9)
        for i in range(23)
    ]
    docs = (
        make_docs_df(spark, [*passage_texts, item[:7], item[7:14]])
        .coalesce(1)
        .orderBy("doc_id")
    )
    matches = find_leaks(docs, make_benchmark_df(spark, [item]))
    assert sorted(map(tuple, matches.collect())) == [
        (doc_id, 0, 22) for doc_id in range(23)
    ]


def test_block_indexes_are_built_on_executors(spark, monkeypatch):
    def build_index_in_task(*args):
        if TaskContext.get() is None:
            raise RuntimeError("an index was built outside a task")
        return CgkIndex(*args)

    monkeypatch.setattr("wattmill.llm.decontamination.CgkIndex", build_index_in_task)
    items = [random_words(seed, 20) for seed in range(4)]
    docs = make_docs_df(spark, items)
    matches = find_leaks(
        docs, make_benchmark_df(spark, items), LeakConfig(block_bytes=200)
    )
    assert sorted(map(tuple, matches.collect())) == [(i, i, 0) for i in range(4)]


def test_repetitive_item_needs_no_extra_cgk_walks():
    item = np.array([1] * 56 + [3, 5, 7, 9], np.uint32)
    index = CgkIndex([item], edit_rate=0.15, recall=0.95)
    assert len(index.classes[0].buckets) < 12
    assert len(index.candidates(item))


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    item = " ".join(random_words(1, 20))
    rows = [
        (None, item),
        (1, item),
        (1, "clean"),
        (2, "clean"),
        (2, "clean"),
        (3, None),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    benchmark = with_conflicting_columns(
        table(spark, [(None, item), (None, item)], ITEMS_SCHEMA)
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 2, 3]


def test_handles_empty_inputs(spark):
    assert (
        flag_contaminated(
            make_docs_df(spark, []), make_benchmark_df(spark, [random_words(1, 9)])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_docs_df(spark, ["a b c d"]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
