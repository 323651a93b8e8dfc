"""Test dictionary-based language identification on held-out texts and low-margin rejection."""

import random

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    DOCS_SCHEMA,
    collect_by_id,
    make_docs_df,
    table,
    with_conflicting_columns,
)
from wattmill.llm.language import identify_languages, train_dictionaries
from wattmill.llm.queries import predicted_languages
from wattmill.llm.tables import read_table

LABELLED_SCHEMA = DOCS_SCHEMA.append(pa.field("lang", pa.string()))
# Two synthetic test languages.
SYLLABLES = {
    "ka": ["ka", "to", "mi", "ru", "sen"],
    "zo": ["zöl", "bré", "ung", "wach", "il"],
}


def random_text(lang, length, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(length))


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (i, random_text(lang, 40, i), lang)
        for i, lang in enumerate(["ka", "zo", "ka"] * 30)
    ]
    rows += [
        (None, random_text("zo", 40, 0), "zo"),
        (90, "unlabelled", None),
        (91, None, "xx"),
    ] * 2
    return train_dictionaries(
        with_conflicting_columns(table(spark, rows, LABELLED_SCHEMA)), 20, 1_000
    )


def test_dictionaries_are_size_limited_and_skip_languages_without_text(dictionaries):
    assert list(dictionaries) == ["ka", "zo"]
    assert all(500 < len(content) <= 1_001 for content in dictionaries.values())


def test_predicts_language_and_returns_und_for_ties_or_no_letters(spark, dictionaries):
    texts = [
        random_text("ka", 12, 100),
        random_text("zo", 12, 101).upper(),
        "q",
        None,
        "",
        "12 ... 😀",
    ]
    result = collect_by_id(identify_languages(make_docs_df(spark, texts), dictionaries))
    predictions = [(result[i].best_lang, result[i].lang) for i in range(len(texts))]
    assert (
        predictions
        == [("ka", "ka"), ("zo", "zo"), ("ka", "und")] + [("und", "und")] * 3
    )
    assert result[0].score > 0.99
    assert [result[i].score for i in (2, 3)] == [0.5, 0]


def test_very_long_text_is_not_truncated(spark, dictionaries):
    texts = [random_text("ka", 2_000, 1) + " " + random_text("zo", 200_000, 2)]
    assert (
        identify_languages(make_docs_df(spark, texts), dictionaries).first().best_lang
        == "zo"
    )


def test_handles_null_ids_duplicates_and_conflicting_columns(spark, dictionaries):
    docs = with_conflicting_columns(
        table(spark, [(None, random_text("zo", 20, 5), "ka")] * 2, LABELLED_SCHEMA)
    )
    assert [row.lang for row in identify_languages(docs, dictionaries).collect()] == [
        "zo",
        "zo",
    ]


def test_handles_invalid_utf8(spark, dictionaries):
    # Deliberately corrupt the text by appending an invalid UTF-8 byte.
    valid_docs = make_docs_df(spark, [random_text("zo", 20, 5)])
    docs = valid_docs.selectExpr("doc_id", "text || string(X'FF') AS text")
    assert identify_languages(docs, dictionaries).first().lang == "zo"


def test_handles_empty_inputs(spark, dictionaries):
    assert train_dictionaries(table(spark, [], LABELLED_SCHEMA)) == {}
    assert identify_languages(make_docs_df(spark, ["text"]), {}).first().lang == "und"
    assert identify_languages(make_docs_df(spark, []), dictionaries).collect() == []


def test_held_out_accuracy(spark, sample_dir):
    labels = read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    rows = (
        predicted_languages(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.97 * len(rows) > 0
    assert all(0 <= row.score <= 1 for row in rows)
