"""Exact substring deduplication across documents, using seed-and-extend.

1. Winnowing selects one anchor for each window of ``min_words`` words: the n-gram of
   ``anchor_words`` words with the minimum hash. Identical windows get the same anchor, and most
   adjacent windows share one.
2. Anchors that occur in multiple documents become seeds. Each seed is joined to the earliest seed
   with the same anchor and extended word by word in both directions, up to its windows' bounds.
3. A window not contained in such a match may still be shared by two later documents. These
   unmatched windows are compared in full, so the result is exact without an all-pairs comparison
   of the documents that share an anchor.
4. Matches of at least ``min_words`` words are merged into maximal duplicate spans.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmill.llm.arrays import common_prefix_length, covered_length, let, remove_spans
from wattmill.llm.balance import salted_join
from wattmill.llm.tables import (
    hint_shuffle_hash,
    deduplicate_by_doc_id,
    stored,
    select_texts,
    join_doc_results,
)
from wattmill.llm.word_arrays import Words, iter_chunks, concat_ranges, rolling_hashes
from wattmill.llm.words import SPACE, WORD, split_words

_CHUNK_BYTES = 2 * 2**20
_POSITION_MASK = np.uint64(2**32 - 1)
_ANCHOR_SCHEMA = "doc_id long, anchor long, place int, first int, last int"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 20
) -> DataFrame:
    """Remove from ``text`` every word window that also occurs in a document with a lower id.

    Adds ``n_removed`` and ``repeats``, the removed spans as ``[start, end)`` word offsets into the
    input. Windows are matched against the original text, and duplicates within a single document
    are kept. Each word is removed with its trailing whitespace; all other whitespace is preserved.
    ``anchor_words`` affects performance only.

    Null, empty and short texts are unchanged, and long texts are never truncated. Rows with a null
    ``doc_id`` are dropped, and for duplicate ids the row with the greatest text is kept. Other
    columns pass through unless an output column has the same name.
    """
    docs = deduplicate_by_doc_id(docs)
    spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    spans_by_doc = (
        find_repeats(select_texts(docs), min_words, anchor_words)
        .groupBy("doc_id")
        .agg(spans)
    )
    text = F.col("doc.text").cast("string")
    repeats = F.col("found.spans")
    words_with_spacing = F.regexp_extract_all(text, F.lit(f"{SPACE}*{WORD}{SPACE}*"), 0)
    deduped_text = F.array_join(remove_spans(words_with_spacing, repeats), "")
    return join_doc_results(
        docs,
        stored(spans_by_doc),
        text=F.when(repeats.isNull(), text).otherwise(deduped_text),
        n_removed=covered_length(repeats),
        repeats=F.coalesce(repeats, F.array()),
    )


def find_repeats(texts: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Return maximal duplicate spans as ``doc_id, start, end``. Input ids must be unique."""
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            yield winnow(chunk, min_words, anchor_words)

    anchors = stored(texts.mapInArrow(extract_anchors, _ANCHOR_SCHEMA))
    matches = stored(
        _extend_seeds(stored(_build_seeds(texts, anchors, min_words)), min_words)
    )
    repeats = matches.filter(
        ~F.col("earliest") & (F.col("end") - F.col("start") >= min_words)
    )
    duplicate_windows = _find_duplicate_windows(
        matches.select("doc_id", F.inline("loose_windows")), min_words
    )
    return _merge_spans(
        repeats.select("doc_id", "start", "end").union(duplicate_windows)
    )


def winnow(chunk: pa.RecordBatch, min_words: int, anchor_words: int) -> pa.RecordBatch:
    """Return each anchor, its position, and the starts of the first and last window to select it."""
    words = Words.of(chunk["text"])
    ngram_hashes = rolling_hashes(words.hashes(), anchor_words)
    # Store the position in the low bits so that ties go to the leftmost n-gram in a window.
    min_hashes = (ngram_hashes & ~_POSITION_MASK) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    width = 1
    ngrams_per_window = min_words - anchor_words + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step

    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - min_words + 1, 0)
    )
    selected = (min_hashes[window_starts] & _POSITION_MASK).astype(np.int64)
    is_first = np.diff(selected, prepend=-1) != 0
    is_last = np.diff(selected, append=-1) != 0
    positions = selected[is_first]
    doc_indices = words.text_at(positions)
    offsets = {
        "place": positions,
        "first": window_starts[is_first],
        "last": window_starts[is_last],
    }
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "anchor": ngram_hashes[positions].view(np.int64),
        }
        | {
            name: (offset - words.bounds[doc_indices]).astype(np.int32)
            for name, offset in offsets.items()
        }
    )


def _find_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that occur in multiple documents.

    ``oldest`` is the key's lowest ``doc_id``, and ``contested`` flags more than two occurrences.
    """
    min_doc_id = F.min("doc_id").alias("oldest")
    max_doc_id = F.max("doc_id").alias("newest")
    key_stats = df.groupBy(key).agg(
        min_doc_id, max_doc_id, (F.count("*") > 2).alias("contested")
    )
    return stored(key_stats.filter("oldest < newest").drop("newest"))


def _build_seeds(texts: DataFrame, anchors: DataFrame, min_words: int) -> DataFrame:
    """Return shared anchors with the ``leftward`` and ``rightward`` context their windows cover."""
    is_earliest = (F.col("doc_id") == F.col("oldest")).alias("earliest")
    seed = F.struct("anchor", "place", "first", "last", "contested", is_earliest)
    seeds_by_doc = (
        salted_join(
            anchors,
            _find_shared_keys(anchors, "anchor"),
            ["anchor"],
            ["doc_id", "place"],
        )
        .groupBy("doc_id")
        .agg(F.collect_list(seed).alias("seeds"))
    )

    def with_context(seed: Column, words: Column) -> Column:
        left = F.reverse(F.slice(words, seed.first + 1, seed.place - seed.first))
        right = F.slice(words, seed.place + 1, seed.last + min_words - seed.place)
        with_left = seed.withField("leftward", F.concat_ws(" ", left))
        return with_left.withField("rightward", F.concat_ws(" ", right))

    seeds = let(
        split_words(F.col("text")),
        lambda w: F.transform("seeds", lambda s: with_context(s, w)),
    )
    joined = texts.join(hint_shuffle_hash(seeds_by_doc), "doc_id")
    return joined.select("doc_id", F.inline(seeds))


def _extend_seeds(seeds: DataFrame, min_words: int) -> DataFrame:
    """Return each seed's match ``[start, end)`` with the earliest seed, and its unmatched windows."""
    sources = stored(
        seeds.filter("earliest")
        .groupBy("anchor")
        .agg(F.min(F.struct("place", "leftward", "rightward")).alias("source"))
    )
    anchor_pos, first, last, start, end = map(
        F.col, ("place", "first", "last", "start", "end")
    )

    def count_matching_words(side: str, context_length: Column) -> Column:
        context = F.col(side)
        source_context = F.col("source")[side]
        prefix_length = common_prefix_length(
            F.split(context, " "), F.split(source_context, " ")
        )
        return F.when(context == source_context, context_length).otherwise(
            prefix_length
        )

    def hash_unmatched_windows(words: Column) -> Column:
        def hash_window(pos: Column) -> Column:
            digest = F.unhex(
                F.md5(F.concat_ws(" ", F.slice(words, pos - first + 1, min_words)))
            )
            return F.struct(pos.alias("start"), digest.alias("digest"))

        unmatched_starts = F.filter(
            F.sequence(first, last), lambda pos: (pos < start) | (pos + min_words > end)
        )
        return F.transform(unmatched_starts, hash_window)

    words = F.concat(
        F.reverse(split_words(F.col("leftward"))), split_words(F.col("rightward"))
    )
    needs_window_check = F.col("contested") & (
        (start > first) | (end < last + min_words)
    )
    return (
        salted_join(seeds, sources, ["anchor"], ["doc_id", "place"])
        .withColumn(
            "start", anchor_pos - count_matching_words("leftward", anchor_pos - first)
        )
        .withColumn(
            "end",
            anchor_pos
            + count_matching_words("rightward", last + min_words - anchor_pos),
        )
        .withColumn(
            "loose_windows",
            F.when(needs_window_check, let(words, hash_unmatched_windows)),
        )
        .select("doc_id", "start", "end", "earliest", "loose_windows")
    )


def _find_duplicate_windows(windows: DataFrame, min_words: int) -> DataFrame:
    """Return the spans of windows whose digest also occurs in an earlier document."""
    return (
        salted_join(
            windows,
            _find_shared_keys(windows, "digest"),
            ["digest"],
            ["doc_id", "start"],
        )
        .filter(F.col("doc_id") > F.col("oldest"))
        .select("doc_id", "start", (F.col("start") + min_words).alias("end"))
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("apart", F.col("start") > prev_max_end)
        .withColumn("chain", F.count_if("apart").over(doc_window))
        .groupBy("doc_id", "chain")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("chain")
    )
