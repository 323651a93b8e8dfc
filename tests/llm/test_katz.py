"""Test that the distributed Katz model matches an in-memory reference and is normalized."""

import random
from collections import Counter
from dataclasses import replace
from functools import cache
from math import log10

import pytest
from pyspark.sql import functions as F

from tests.costs import stages_run
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    table,
    with_conflicting_columns,
    words,
)
from wattmill.llm import shards
from wattmill.llm.katz import KatzModel, good_turing_counts, score_corpus, train_katz
from wattmill.llm.queries import language_model_scores
from wattmill.llm.token_blocks import encode_corpus

START, END = "<start> ", "<end> "


def tokens_of(text):
    return [word.encode().lower().decode() for word in words(text)] + [END]


def build_reference_model(texts, order, min_count):
    """Return a function giving the textbook Katz probability of an n-gram's last token."""
    counts = Counter(
        tuple(tokens[end - length : end])
        for tokens in ([START, *tokens_of(text)] for text in texts)
        for length in range(1, order + 1)
        for end in range(max(length, 2), len(tokens) + 1)
    )
    vocabulary = [ngram[0] for ngram in counts if len(ngram) == 1] + [None]

    @cache
    def get_discounted_counts(length):
        count_of_counts = Counter(
            count for ngram, count in counts.items() if len(ngram) == length
        )
        return dict(enumerate(good_turing_counts(count_of_counts, 5), 1))

    @cache
    def get_distribution(context):
        observed = {word: counts[*context, word] for word in vocabulary}
        cutoff = min_count if context else 1
        discounted = get_discounted_counts(len(context) + 1)
        adjusted = {
            word: discounted.get(count, count)
            for word, count in observed.items()
            if count >= cutoff
        }
        total = sum(observed.values()) + (
            sum(adjusted.values()) >= sum(observed.values())
        )
        lower_order = get_distribution(context[1:]) if context else {None: 1}
        backoff_probs = {
            word: prob for word, prob in lower_order.items() if word not in adjusted
        }
        weight = (1 - sum(adjusted.values()) / total) / sum(backoff_probs.values())
        return {w: c / total for w, c in adjusted.items()} | {
            w: weight * p for w, p in backoff_probs.items()
        }

    return lambda ngram: get_distribution(ngram[:-1])[
        ngram[-1] if counts[ngram[-1:]] else None
    ]


def markov_texts(count):
    """Generate texts in which each word is usually determined by the previous word."""
    rng, texts = random.Random(0), []
    for _ in range(count):
        word_ids = [int(rng.paretovariate(0.7))]
        while rng.random() < 0.95:
            follows_previous = rng.random() < 0.6
            word_ids.append(
                word_ids[-1] * 7 % 23
                if follows_previous
                else int(rng.paretovariate(0.7))
            )
        texts.append(" ".join(rng.choice("wW") + str(word_id) for word_id in word_ids))
    return texts


@pytest.mark.parametrize("order, min_count", [(1, 1), (3, 2), (4, 1)])
def test_scores_match_reference_model(spark, order, min_count):
    texts = markov_texts(150) + EDGE_CASE_TEXTS * 2
    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 5]
    corpus = encode_corpus(make_docs_df(spark, texts), F.col("doc_id") % 5 != 0)
    model = train_katz(corpus, order, min_count=min_count)
    result = collect_by_id(score_corpus(model, corpus))

    probability = build_reference_model(train_texts, order, min_count)
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    for doc_id, tokens in enumerate(map(tokens_of, texts)):
        ngrams = [(START, *tokens[: i + 1])[-order:] for i in range(len(tokens))]
        base_score = sum(
            log10((counts[t] + 1) / (counts.total() + len(counts) + 1)) for t in tokens
        )
        row = result[doc_id]
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(t in counts for t in tokens),
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-12)
        assert row.score == pytest.approx(
            sum(log10(probability(g)) for g in ngrams), rel=1e-6
        )


def test_named_query_keeps_singleton_ngrams(spark, tmp_path):
    texts = markov_texts(60)
    make_docs_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = language_model_scores(spark, str(tmp_path)).collect()
    train_texts = [texts[row.doc_id] for row in rows if not row.held_out]
    assert 0 < len(train_texts) < len(rows) == len(texts)

    probability = build_reference_model(train_texts, order=3, min_count=1)
    for row in rows:
        tokens = tokens_of(texts[row.doc_id])
        ngrams = [(START, *tokens[: i + 1])[-3:] for i in range(len(tokens))]
        assert row.score == pytest.approx(
            sum(log10(probability(g)) for g in ngrams), rel=1e-6
        )


def test_does_not_shuffle_one_row_per_ngram(spark):
    rng = random.Random(0)
    texts = [
        " ".join(f"w{rng.randrange(500)}" for _ in range(2_000)) for _ in range(100)
    ]
    corpus = encode_corpus(make_docs_df(spark, texts))
    with stages_run(spark) as stages:
        assert len(score_corpus(train_katz(corpus), corpus).collect()) == len(texts)
    assert max(stage.rows_shuffled for stage in stages) < 2_000
    assert max(stage.bytes_shuffled for stage in stages) < 8 * 200_000


def test_multiple_passes_and_shuffle_relays_preserve_scores(spark, monkeypatch):
    texts = markov_texts(40)
    corpus = replace(
        encode_corpus(make_docs_df(spark, texts).coalesce(2)), shards=6, passes=2
    )
    monkeypatch.setattr(shards, "FAN_OUT", 2)
    result = collect_by_id(score_corpus(train_katz(corpus), corpus))

    probability = build_reference_model(texts, order=3, min_count=1)
    for doc_id, tokens in enumerate(map(tokens_of, texts)):
        ngrams = [(START, *tokens[: i + 1])[-3:] for i in range(len(tokens))]
        expected = sum(log10(probability(ngram)) for ngram in ngrams)
        assert result[doc_id].score == pytest.approx(expected, rel=1e-10)


def test_multi_pass_training_scans_no_extra_rows(spark):
    corpus = encode_corpus(make_docs_df(spark, markov_texts(40)))
    rows_scanned = []
    for passes in (1, 3):
        with stages_run(spark) as stages:
            train_katz(replace(corpus, shards=6, passes=passes), order=2)
        rows_scanned.append(sum(stage.rows_scanned for stage in stages))
    assert rows_scanned[0] == rows_scanned[1]


@pytest.fixture(scope="module")
def model(spark):
    return train_katz(encode_corpus(make_docs_df(spark, markov_texts(300))))


def test_probabilities_sum_to_one_for_every_context(model):
    entries = {
        row[:length]: row
        for length, df in enumerate(model.tables, 1)
        for row in df.collect()
    }
    vocabulary = [ngram[0] for ngram in entries if len(ngram) == 1] + [None]

    def probability(ngram):
        context = entries.get(ngram[:-1])
        discounted = dict(enumerate(model.discounts[len(ngram) - 1], 1))
        total = context.total if context else model.unigram_total
        if ngram in entries:
            return (
                discounted.get(entries[ngram]["count"], entries[ngram]["count"]) / total
            )
        if len(ngram) == 1:
            return model.spare / total
        return (context.backoff if context else 1) * probability(ngram[1:])

    for context in [(), *(ngram for ngram in entries if len(ngram) < 3)]:
        assert sum(probability((*context, w)) for w in vocabulary) == pytest.approx(
            1, abs=1e-10
        )


def test_saved_model_scores_unseen_long_and_duplicate_rows(spark, model, tmp_path):
    model.save(str(tmp_path / "model"))
    loaded = KatzModel.load(spark, str(tmp_path / "model"))
    held_out_words = words(" ".join(markov_texts(400)[300:]))
    shuffled_words = random.Random(1).sample(held_out_words, len(held_out_words))
    rows = [
        (1, " ".join(held_out_words)),
        (2, " ".join(shuffled_words)),
        (3, "w1 " * 2_000_000),
    ]
    docs = with_conflicting_columns(table(spark, [*rows, (None, "w1"), (None, "w1")]))
    scored_df = score_corpus(loaded, encode_corpus(docs, vocabulary=loaded.vocabulary))
    first, second, held_out_row, shuffled_row, long_row = scored_df.orderBy(
        "doc_id"
    ).collect()
    assert first == second and first.n_tokens == 2
    assert held_out_row.score > held_out_row.base_score > shuffled_row.score
    assert long_row.n_known == 2_000_001


def test_total_discount_equals_singleton_mass():
    count_of_counts = {1: 1_000, 2: 300, 3: 140, 4: 80, 5: 52, 6: 36}
    discounted = good_turing_counts(count_of_counts, 5)
    assert discounted[0] == pytest.approx((0.6 - 0.216) / (1 - 0.216))
    total_discount = sum(
        count_of_counts[count] * (count - value)
        for count, value in enumerate(discounted, 1)
    )
    assert total_discount == pytest.approx(1_000)
    assert good_turing_counts({2: 4}, 2) == [0.5, 1.5]


def test_handles_empty_training_set_and_empty_input(spark):
    corpus = encode_corpus(make_docs_df(spark, ["a b"]), F.lit(False))
    model = train_katz(corpus, order=2)
    assert [tuple(row) for row in score_corpus(model, corpus).collect()] == [
        (0, 3, 0, 0.0, 0.0)
    ]
    assert score_corpus(model, encode_corpus(make_docs_df(spark, []))).collect() == []
