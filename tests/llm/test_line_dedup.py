"""Tests that suffix-array line deduplication matches a brute-force comparison of all positions."""

import os.path
import random

import pyarrow as pa

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    random_words,
    table,
    with_conflicting_columns,
    words,
)
from wattmill.llm.line_dedup import remove_repeated_lines
from wattmill.llm.suffix_array import longest_earlier_matches

SYMBOLS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "place": pa.int32(), "symbol": pa.int64()}
)


def longest_by_brute_force(sequences):
    seen_suffixes, longest_matches = [], {}
    for doc_id, sequence in enumerate(sequences):
        for pos in range(len(sequence)):
            prefix_lengths = [
                len(os.path.commonprefix([sequence[pos:], suffix]))
                for suffix in seen_suffixes
            ]
            longest_matches[doc_id, pos] = max(prefix_lengths, default=0)
            seen_suffixes.append(sequence[pos:])
    return longest_matches


def test_longest_earlier_matches_across_many_small_blocks(spark, crowded):
    rng = random.Random(1)
    sequences = [
        [rng.randrange(3) for _ in range(rng.randrange(1, 15))] for _ in range(70)
    ]
    sequences += [[0] * 16, [0, 1] * 8, sequences[3], sequences[5][2:]]
    rng.shuffle(sequences)
    rows = [
        (doc_id, pos, symbol)
        for doc_id, sequence in enumerate(sequences)
        for pos, symbol in enumerate(sequence)
    ]
    matches = longest_earlier_matches(
        table(spark, rows, SYMBOLS_SCHEMA), block_rows=64
    ).collect()
    assert sorted(((r.doc_id, r.place), r.length) for r in matches) == sorted(
        longest_by_brute_force(sequences).items()
    )
    for row in (row for row in matches if row.length):
        assert (row.source_id, row.source_place) < (row.doc_id, row.place)
        source = sequences[row.source_id][row.source_place :]
        assert source[: row.length] == sequences[row.doc_id][row.place :][: row.length]


def test_removed_lines_match_brute_force(spark):
    rng = random.Random(2)
    common_lines = ["", "}", "yes", "  indented  ", "a longer line"]
    texts = [
        [
            rng.choice([*common_lines, f"only {n} {i}"])
            for i in range(rng.randrange(2, 12))
        ]
        for n in range(60)
    ]
    result = collect_by_id(
        remove_repeated_lines(
            make_docs_df(spark, map("\n".join, texts)), 12, min_lines=2
        )
    )
    removed_positions = {
        (doc_id, pos + offset)
        for (doc_id, pos), length in longest_by_brute_force(texts).items()
        if length >= 2
        and sum(len(line.strip()) for line in texts[doc_id][pos:][:length]) >= 12
        for offset in range(length)
    }
    assert removed_positions
    for doc_id, lines in enumerate(texts):
        expected_lines = [
            line
            for pos, line in enumerate(lines)
            if (doc_id, pos) not in removed_positions
        ]
        assert result[doc_id].text == "\n".join(expected_lines)
        assert result[doc_id].n_lines - result[doc_id].n_removed == len(expected_lines)


def test_reports_long_run_once_and_handles_edge_case_texts(spark):
    lines = [f"line {i}" for i in range(20_000)]
    long_line = " ".join(random_words(0, 100_000))
    texts = [
        "\n".join(lines),
        "\n".join(["new", *lines[7:107], "}"]),
        long_line,
        long_line,
        "}",
    ]
    result = collect_by_id(
        remove_repeated_lines(make_docs_df(spark, texts + EDGE_CASE_TEXTS * 2))
    )
    assert [tuple(run) for run in result[1].runs] == [(1, 101, 0, 7)]
    deduplicated_edge_cases = ["" if words(text) else text for text in EDGE_CASE_TEXTS]
    expected = [
        texts[0],
        "new\n}",
        long_line,
        "",
        "",
        *EDGE_CASE_TEXTS,
        *deduplicated_edge_cases,
    ]
    assert [result[doc_id].text for doc_id in sorted(result)] == expected


def test_deduplicates_short_lines_and_preserves_blanks_between_unique_lines(spark):
    footer = "All rights reserved."
    bodies = [f"title {i}\n\nbody {i}" for i in range(30)]
    texts = [f"{body}\n{footer}" for body in bodies] + ["a\nok\nb", "c\nok\nd"]
    result = collect_by_id(remove_repeated_lines(make_docs_df(spark, texts)))
    expected = [texts[0], *bodies[1:], "a\nok\nb", "c\nd"]
    assert [result[doc_id].text for doc_id in sorted(result)] == expected


def test_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [(None, "a"), (1, "a"), (1, "a"), (2, "a"), (2, "a\nb")]
    result = collect_by_id(
        remove_repeated_lines(with_conflicting_columns(table(spark, rows)), min_chars=1)
    )
    assert {doc_id: row.text for doc_id, row in result.items()} == {1: "a", 2: "b"}
    assert result[2]["a.b"] == result[2]["doc"] == {"k": "v"}


def test_empty_input(spark):
    assert remove_repeated_lines(make_docs_df(spark, [])).collect() == []
