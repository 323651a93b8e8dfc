"""Tests that Order MinHash finds the same near-duplicate classes as all-pairs alignment."""

from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    apply_random_edits,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.llm.test_alignment import reference_lcs_length
from wattmill.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from wattmill.llm.order_minhash import Shingles, sketch


def classes_by_brute_force(texts):
    shingles = [
        [hash(tuple(text[start : start + 5])) for start in range(len(text) - 4)]
        for text in texts
    ]
    class_ids = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingles), 2):
        scaled_threshold, right_set = 4 * max(len(left), len(right)), set(right)
        if (
            class_ids[left_id] == class_ids[right_id]
            or 5 * sum(s in right_set for s in left) < scaled_threshold
        ):
            continue
        if 5 * reference_lcs_length(left, right) >= scaled_threshold:
            min_id, max_id = sorted([class_ids[left_id], class_ids[right_id]])
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return class_ids


def collect_class_ids(spark, texts, **settings):
    result = collect_by_id(
        near_duplicate_classes(make_docs_df(spark, texts), SimilarityConfig(**settings))
    )
    assert all(row.kept == (row.doc_id == row.class_id) for row in result.values())
    return [result[doc_id].class_id for doc_id in range(len(texts))]


@pytest.mark.parametrize("small_bucket", [1, 8, 1_000])
def test_clusters_edit_chains_and_shared_passages_match_brute_force(
    spark, small_bucket
):
    original = random_words(1, 80)
    passage = random_words(2, 60)
    edit_chain = [random_words(3, 70)]
    for seed in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, seed))
    texts = [
        apply_random_edits(original, seed % 6, seed) for seed in range(100, 170)
    ] + edit_chain
    texts += [
        random_words(seed, seed % 30) + passage + random_words(seed + 500, 4)
        for seed in range(200, 290)
    ]
    texts += [
        apply_random_edits(text, 1, seed) for seed, text in enumerate(texts[-20:], 300)
    ]
    texts += [random_words(seed, 50) for seed in range(400, 420)]
    assert collect_class_ids(
        spark, texts, small_bucket=small_bucket
    ) == classes_by_brute_force(texts)


def test_no_false_negatives_at_similarity_threshold(spark):
    texts = [apply_random_edits(random_words(1, 60), 3, seed) for seed in range(300)]
    expected = classes_by_brute_force(texts)
    assert 30 < len(set(expected)) < 270
    assert collect_class_ids(spark, texts) == expected


def test_word_order_case_repetition_and_very_long_texts(spark):
    text = random_words(1, 200)
    long_text = random_words(2, 150_000)
    texts = [
        text,
        text[100:] + text[:100],
        "\n".join(text).upper(),
        long_text,
        apply_random_edits(long_text, 500, 1),
        long_text[:100_000] + random_words(3, 50_000),
        ["again"] * 1_000,
        ["again"] * 900,
        ["again"] * 300,
    ]
    assert collect_class_ids(spark, texts) == [0, 1, 0, 3, 3, 5, 6, 6, 8]


def test_sketches_are_sensitive_to_order_and_repetition():
    text = random_words(1, 400)
    variants = [text, text[200:] + text[:200], text * 3, apply_random_edits(text, 2, 1)]
    keys = sketch(
        Shingles.of(pa.array(map(" ".join, variants)), 5), tables=400, samples=3
    )
    swapped_similarity, tripled_similarity, edited_similarity = (
        keys[1:] == keys[0]
    ).mean(axis=1)
    assert (
        swapped_similarity < 0.35
        and tripled_similarity < 0.1
        and edited_similarity > 0.8
    )


def test_edge_case_texts_match_only_when_equal_after_normalization(spark):
    assert collect_class_ids(spark, [*EDGE_CASE_TEXTS, "ONE", "one two"]) == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        7,
        3,
        9,
    ]


def test_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [(None, "a"), (-1, "a"), (-1, "a"), (2, "a"), (3, "a"), (3, "b")]
    docs_df = with_conflicting_columns(table(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert {
        doc_id: row.text for doc_id, row in collect_by_id(deduplicated_df).items()
    } == {-1: "a", 3: "b"}


def test_empty_input(spark):
    assert collect_class_ids(spark, []) == []
