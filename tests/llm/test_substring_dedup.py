"""Tests that seed-and-extend deduplication matches a brute-force comparison of all windows."""

import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    random_words,
    table,
    with_conflicting_columns,
    words,
)
from wattmill.llm.substring_dedup import remove_repeated_passages


def kept_by_brute_force(texts, length):
    seen, result = set(), []
    for tokens in map(words, texts):
        windows = [
            tuple(tokens[start : start + length])
            for start in range(len(tokens) - length + 1)
        ]
        removed_positions = {
            start + i
            for start, window in enumerate(windows)
            if window in seen
            for i in range(length)
        }
        result.append(
            [word for pos, word in enumerate(tokens) if pos not in removed_positions]
        )
        seen.update(windows)
    return result


def assert_exact(spark, texts, length, anchor):
    result = collect_by_id(
        remove_repeated_passages(make_docs_df(spark, texts), length, anchor)
    )
    for doc_id, expected_words in enumerate(kept_by_brute_force(texts, length)):
        assert words(result[doc_id].text) == expected_words
        assert result[doc_id].n_removed == len(words(texts[doc_id])) - len(
            expected_words
        )


@pytest.mark.parametrize("length, anchor", [(8, 3), (6, 6), (7, 1)])
def test_small_vocabulary_with_shared_anchors_matches_brute_force(
    spark, length, anchor
):
    texts = [" ".join(random_words(seed, seed, vocabulary=3)) for seed in range(90)]
    assert_exact(spark, texts + EDGE_CASE_TEXTS, length, anchor)


def test_edited_copies_shared_passage_and_long_texts_match_brute_force(spark, crowded):
    passage = random_words(1, 120)
    long_text = random_words(2, 120_000)
    rng = random.Random(0)
    texts = [
        long_text,
        ["same"] * 3_000,
        ["same"] * 70,
        long_text[5:90_000] + passage[:49],
    ]
    for seed in range(100):
        edited_passage = list(passage)
        edited_passage[rng.randrange(0, 120, 15)] = "changed"
        texts.append(
            random_words(seed + 10, 30) + edited_passage + random_words(seed + 200, 30)
        )
    assert_exact(spark, [" ".join(text) for text in texts], 50, 20)


def test_duplicate_spans_are_maximal_and_other_whitespace_is_preserved(spark):
    texts = ["a b c d", "c d e f a b c d", "x\n\ta  b c d e f\ny  z x y z x y z"]
    result = collect_by_id(remove_repeated_passages(make_docs_df(spark, texts), 3, 2))
    assert [tuple(span) for span in result[2].repeats] == [(1, 7)]
    assert result[2].text == "x\n\ty  z x y z x y z"
    assert (result[0].text, result[0].repeats) == ("a b c d", [])


def test_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, "a b c"),
        (2, "a b c d"),
        (3, None),
    ]
    result = collect_by_id(
        remove_repeated_passages(with_conflicting_columns(table(spark, rows)), 3, 2)
    )
    assert {doc_id: row.text for doc_id, row in result.items()} == {
        1: "a b c",
        2: "d",
        3: None,
    }
    assert result[2]["a.b"] == result[2]["found"] == {"k": "v"}


def test_empty_input(spark):
    assert remove_repeated_passages(make_docs_df(spark, [])).collect() == []
