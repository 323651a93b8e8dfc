"""Document-level text metrics as Spark SQL expressions. The input text must not be null."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattmill.llm.arrays import array_sum, let
from wattmill.llm.words import SPACE, WORD, split_words

_WINDOW_WORDS = 8


def n_words(text: Column) -> Column:
    """Count the words in the text."""
    return F.size(split_words(text))


def word_chars(text: Column) -> Column:
    """Count non-whitespace code points."""
    return _length_without(text, f"{SPACE}+")


def n_symbols(text: Column) -> Column:
    """Count markup and decorative symbol characters."""
    return F.regexp_count(text, F.lit(r"[#*$%&|<>]"))


def n_dup_lines(text: Column) -> Column:
    """Count non-blank lines that duplicate an earlier line."""
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def n_lines(text: Column) -> Column:
    """Count non-blank lines."""
    return F.size(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)))


def n_capitals(text: Column) -> Column:
    """Count uppercase letters in any script."""
    return F.length(text) - _length_without(text, r"\p{Lu}+")


def n_repeat_words(text: Column) -> Column:
    """Count words covered by duplicate eight-word windows, including their first occurrences.

    Distinct hashes imply distinct windows, which gives a fast path for most texts. The window
    strings are only compared if a hash repeats.
    """

    def count_repeated_words(words: Column) -> Column:
        num_distinct_hashes = F.size(
            F.array_distinct(_build_windows(words, F.xxhash64))
        )
        window_texts = _build_windows(
            words, lambda left, right: F.concat_ws(" ", left, right)
        )
        return F.when(num_distinct_hashes > F.size(words) - _WINDOW_WORDS, 0).otherwise(
            let(_duplicate_positions(window_texts), _count_covered_words)
        )

    return let(split_words(text), count_repeated_words)


MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": n_words,
    "word_chars": word_chars,
    "n_symbols": n_symbols,
    "n_dup_lines": n_dup_lines,
    "n_repeat_words": n_repeat_words,
    "n_lines": n_lines,
    "n_capitals": n_capitals,
}


def _length_without(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, ""))


def _slice_from(items: Column, offset: int) -> Column:
    return F.slice(items, offset + 1, F.size(items))


def _build_windows(
    ngrams: Column, merge: Callable[[Column, Column], Column], width: int = 1
) -> Column:
    """Build sliding windows by repeatedly merging adjacent n-grams of ``width`` words."""
    if width == _WINDOW_WORDS:
        return ngrams

    def merge_adjacent(items: Column) -> Column:
        left_halves = F.slice(items, 1, F.greatest(F.size(items) - width, F.lit(0)))
        return F.zip_with(
            left_halves,
            _slice_from(items, width),
            lambda left, right: merge(left, right),
        )

    return _build_windows(let(ngrams, merge_adjacent), merge, 2 * width)


def _duplicate_positions(items: Column) -> Column:
    """Return the positions of elements that occur more than once, in ascending order."""

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry.item.isin(
                F.get(sorted_items, index - 1).item, F.get(sorted_items, index + 1).item
            )

        return F.sort_array(F.filter(sorted_items, is_duplicate).place)

    indexed = F.transform(
        items, lambda item, i: F.struct(item.alias("item"), i.alias("place"))
    )
    return let(F.sort_array(indexed), find_adjacent_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count words covered by at least one window. ``starts`` must be sorted ascending."""
    covered_lengths = F.zip_with(
        starts,
        _slice_from(starts, 1),
        lambda start, next_start: F.least(next_start - start, F.lit(_WINDOW_WORDS)),
    )
    return array_sum(covered_lengths)
