"""Tests that quality metrics are exact and rule ordering saves work without changing verdicts."""

from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    random_words,
    table,
    with_conflicting_columns,
    words,
)
from wattmill.llm.quality import (
    RULES,
    Rule,
    RuleProfile,
    cascade_order,
    evaluate_quality,
    filter_by_quality,
    profile_rules,
    rejection_reason,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
GOOD_WORDS = random_words(0, 60)


def counts_by_brute_force(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    texts = [
        " ".join(random_words(seed, seed, vocabulary=2)) for seed in range(60)
    ] + EDGE_CASE_TEXTS
    texts += [
        "a\n \n \na\na\r\nb <c>",
        "a " * 8,
        "a " * 9,
        " ".join(random_words(1, 100_000, vocabulary=6)),
    ]
    result = collect_by_id(
        evaluate_quality(make_docs_df(spark, texts), RULES[:1], COUNT_COLUMNS)
    )
    assert [result[doc_id][1:6] for doc_id in range(len(texts))] == list(
        map(counts_by_brute_force, texts)
    )


def test_each_rule_rejects_matching_low_quality_text(spark):
    # The low-quality samples are synthetic.
    texts_by_rule = {
        None: GOOD_WORDS,
        "too_short": GOOD_WORDS[:19],
        "repeated_phrases": GOOD_WORDS + GOOD_WORDS[:15],
        "repeated_lines": "\n".join([" ".join(GOOD_WORDS), *["Share"] * 4]),
        "many_symbols": [f"{word}###" for word in GOOD_WORDS],
        "shouting": [f"LOUDLY{word}" for word in GOOD_WORDS],
        "odd_word_length": [word * 5 for word in GOOD_WORDS],
    }
    result = collect_by_id(
        evaluate_quality(make_docs_df(spark, texts_by_rule.values()))
    )
    assert [result[doc_id].rejected_by for doc_id in range(len(texts_by_rule))] == list(
        texts_by_rule
    )
    assert [doc_id for doc_id, row in result.items() if row.kept] == [0]


def test_rules_are_ordered_by_rejections_per_cost():
    expensive, cheap, cheap_noop, expensive_noop = RULES[:4]
    rule_stats = [
        (expensive_noop, 0, 9),
        (expensive, 0.9, 10),
        (cheap_noop, 0, 1),
        (cheap, 0.1, 1),
    ]
    assert cascade_order([RuleProfile(*stats) for stats in rule_stats]) == [
        cheap,
        expensive,
        cheap_noop,
        expensive_noop,
    ]


def test_profiling_estimates_rule_selectivity_from_sample(spark):
    profiles = profile_rules(
        make_docs_df(spark, [GOOD_WORDS, "too short", "also short", "short again"])
    )
    assert [profile.selectivity for profile in profiles] == [0.75, 0, 0, 0, 0, 0]
    assert cascade_order(profiles)[0].name == "too_short"


def test_rejection_short_circuits_later_rules(spark):
    raising_rule = Rule("trap", lambda text: F.raise_error(text).cast("boolean"))
    assert (
        make_docs_df(spark, ["short"])
        .select(rejection_reason([RULES[0], raising_rule]))
        .first()[0]
        == "too_short"
    )


def test_nulls_duplicate_rows_and_conflicting_columns(spark):
    valid_text = " ".join(GOOD_WORDS)
    docs_df = with_conflicting_columns(
        table(spark, [(None, valid_text), (1, valid_text), (1, valid_text), (2, None)])
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {None: 1, 1: 2}


def test_empty_input(spark):
    assert evaluate_quality(make_docs_df(spark, [])).collect() == []
