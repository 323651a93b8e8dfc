"""Deduplicate runs of consecutive lines using a suffix array over line ids.

Whether a line is removed depends on the longest repeated run containing it, so a blank line is
removed within a duplicate passage but kept between unique ones. A line that occurs only once
terminates any run and is not assigned an id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.llm.arrays import array_sum, covered_length, remove_spans
from wattmill.llm.balance import salted_join
from wattmill.llm.suffix_array import longest_earlier_matches
from wattmill.llm.tables import (
    deduplicate_by_doc_id,
    stored,
    select_texts,
    join_doc_results,
)

_WHITE_SPACE = " \t\x0b\x0c\r"


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = 1, min_lines: int = 1
) -> DataFrame:
    """Remove from ``text`` every run of lines that duplicates a run starting at an earlier line.

    Lines are split on line feeds and compared exactly. They are ordered by ``doc_id`` and then by
    position, so the first occurrence of every line is kept. By default, runs of any length are
    removed unless entirely blank. To keep short runs, raise ``min_lines`` or ``min_chars``; the
    latter excludes each line's leading and trailing whitespace.

    Adds ``n_lines`` (input line count), ``n_removed`` and ``runs``: the maximal ``[start, end)``
    runs, each with the ``source_id`` and ``source_start`` of an earlier occurrence.

    A null text has no lines and stays null; a text with all lines removed becomes empty. Blank
    lines are removed only as part of a run. Rows with a null id are dropped, and duplicate ids keep
    the row whose text sorts last. Other columns pass through unless an output column has the same
    name. Texts and runs may be of any length; the number of passes is logarithmic in the length of
    the longest run.
    """
    docs = deduplicate_by_doc_id(docs)
    repeated_runs = stored(
        _find_repeated_runs(select_texts(docs), min_chars, min_lines)
    )
    text = F.col("doc.text").cast("string")
    runs = F.col("found.runs")
    deduped_text = F.array_join(remove_spans(F.split(text, "\n"), runs), "\n")
    return join_doc_results(
        docs,
        repeated_runs,
        text=F.when(runs.isNull(), text).otherwise(deduped_text),
        n_lines=F.coalesce(F.array_size(F.split(text, "\n")), F.lit(0)).cast("long"),
        n_removed=covered_length(runs),
        runs=F.coalesce(runs, F.array()),
    )


def _duplicate_line_ids(texts: DataFrame) -> DataFrame:
    """Return ``doc_id, place, symbol, chars`` for each line that occurs more than once."""
    exploded = texts.filter(F.col("text") != "").select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line")
    )
    n_chars = F.length(F.btrim("line", F.lit(_WHITE_SPACE)))
    lines = stored(
        exploded.select(
            "doc_id",
            "place",
            F.unhex(F.md5("line")).alias("digest"),
            n_chars.alias("chars"),
        )
    )
    duplicates = (
        lines.groupBy("digest").count().filter(F.col("count") > 1).orderBy("digest")
    )
    line_ids = stored(
        duplicates.select("digest", F.monotonically_increasing_id().alias("symbol"))
    )
    return salted_join(lines, line_ids, ["digest"], ["doc_id", "place"]).drop("digest")


def _find_repeated_runs(texts: DataFrame, min_chars: int, min_lines: int) -> DataFrame:
    """Return the maximal repeated ``runs`` that meet both thresholds, for documents that have any."""
    lines = stored(_duplicate_line_ids(texts))
    matches = longest_earlier_matches(lines).join(lines, ["doc_id", "place"])
    candidate_run = F.struct(
        F.col("place").alias("start"),
        (F.col("place") + F.col("length")).alias("end"),
        "source_id",
        F.col("source_place").alias("source_start"),
        "chars",
    )

    def is_removable(run: Column, index: Column) -> Column:
        length = run["end"] - run["start"]
        is_maximal = ~F.get("lines", index - 1)["end"].eqNullSafe(run["end"])
        n_chars = array_sum(F.slice("lines", index + 1, length)["chars"])
        return F.when(is_maximal & (length >= max(min_lines, 1)), n_chars >= min_chars)

    runs = F.transform(
        F.filter("lines", is_removable), lambda run: run.dropFields("chars")
    )
    return (
        matches.groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(candidate_run)).alias("lines"))
        .select("doc_id", runs.alias("runs"))
        .filter(F.size("runs") > 0)
    )
