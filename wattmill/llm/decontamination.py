"""Detect exact and near-duplicate copies of benchmark items in training documents.

Item-sized windows across each document are looked up in a :class:`~wattmill.llm.cgk.CgkIndex`, and
each candidate is verified by its exact word-level edit distance. Verbatim excerpts are matched by
passage hash. Tasks index the benchmark in bounded-size blocks and write the indexes to shared
storage. Search tasks read them from there, so the search does not shuffle any text.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as arrow_files
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmill.llm.alignment import least_edits
from wattmill.llm.cgk import CgkIndex, max_allowed_edits, symbols_of
from wattmill.llm.tables import stored, select_texts
from wattmill.llm.word_arrays import Words, iter_chunks, concat_ranges, rolling_hashes
from wattmill.llm.words import split_words
from wattmill.operators.ordered import running_totals
from wattmill.operators.skew import get_shuffle_partitions
from wattmill.scratch import new_scratch_path
from wattmill.sources.landing import to_arrow_uri

_CHUNK_BYTES = 2 * 2**20
_LEAK_SCHEMA = "doc_id long, item_id long, edits int"


@dataclass(frozen=True)
class LeakConfig:
    """Match thresholds and search settings for benchmark leak detection.

    Up to ``edit_rate`` of an item's words may be inserted, deleted or replaced. Exact copies are
    always found; ``recall`` is the minimum recall at the maximum allowed edit distance. Items under
    ``min_words`` words are skipped because they match by chance. A single line of an item, such as
    a question without its answers, counts as a leak if it has at least ``line_words`` words.
    So does an exact copy of any ``passage_words`` consecutive words of the item.

    The benchmark is split into blocks of ``block_bytes`` plus at most one item, and the documents
    are scanned once per block.
    """

    edit_rate: float = 0.15
    recall: float = 0.95
    min_words: int = 4
    line_words: int = 13
    block_bytes: int = 2**20
    passage_words: int = 8

    def __post_init__(self):
        if not (
            0 <= self.edit_rate <= 0.4 and 0 < self.recall < 1 and self.min_words >= 1
        ):
            raise ValueError(
                "needs edit_rate in [0, 0.4], recall in (0, 1) and min_words >= 1"
            )
        if self.passage_words < 1:
            raise ValueError("passage_words must be positive")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Return a ``doc_id, item_id, edits`` row for each ``benchmark`` item found in a document.

    ``edits`` is the edit distance to the closest match of the item or one of its long lines. For a
    passage-only match it includes the missing words, so it may exceed the edit rate.

    Words are lowercased and compared on letters and digits only. Null and empty texts never match,
    and long texts are not truncated. Rows that share an id, including null, are treated as one
    document or item. Other columns are ignored, and empty input returns no rows.
    """
    text = F.col("text").cast("string")
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.size(split_words(line)) >= config.line_words
    )
    search_text = F.explode(F.array_append(lines, text)).alias("text")
    items = benchmark.select(F.col("item_id").cast("long"), search_text).distinct()
    with_sizes = items.withColumns({"bytes": F.octet_length("text"), "all": F.lit(0)})
    with_offsets = running_totals(with_sizes, ["all"], ["item_id", "text"], "bytes")
    block = F.floor(F.col("bytes_before") / config.block_bytes).alias("block")
    index_uris = _index_blocks(with_offsets.select("item_id", "text", block), config)
    block_matches = [
        stored(_search_index(select_texts(docs), uri)) for uri in index_uris
    ]
    leaks = reduce(
        DataFrame.union,
        block_matches or [docs.sparkSession.createDataFrame([], _LEAK_SCHEMA)],
    )
    return leaks.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, matched ``item_ids`` and ``least_edits`` for each row."""
    leaks_by_doc = (
        find_leaks(docs, benchmark, config)
        .groupBy(F.col("doc_id").alias("found_id"))
        .agg(
            F.sort_array(F.collect_list("item_id")).alias("ids"),
            F.min("edits").alias("edits"),
        )
    )
    joined = docs.select("doc_id").join(
        leaks_by_doc, F.expr("doc_id <=> found_id"), "left"
    )
    return joined.select(
        "doc_id",
        F.col("edits").isNotNull().alias("contaminated"),
        F.coalesce("ids", F.array()).alias("item_ids"),
        F.col("edits").alias("least_edits"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Drop the documents matched by :func:`find_leaks`, preserving all columns."""
    contaminated_ids = stored(
        find_leaks(docs, benchmark, config).select("doc_id").distinct()
    )
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def _normalize_words(texts: pa.Array) -> Words:
    words = Words.of(texts)
    lowercased = pc.utf8_lower(words.distinct)
    non_alnum_mask = pc.invert(pc.utf8_is_alnum(lowercased))
    stripped = pc.replace_substring_regex(
        lowercased.filter(non_alnum_mask), r"[^\p{L}\p{N}\p{M}]+", ""
    )
    return words.respelled(pc.replace_with_mask(lowercased, non_alnum_mask, stripped))


class _PassageIndex:
    """Index of every ``length``-word passage in the given items, sorted by hash."""

    def __init__(self, items: list[np.ndarray], length: int):
        sizes = np.array([len(item) for item in items], int)
        counts = np.maximum(sizes - length + 1, 0)
        self.length = length
        self.words = np.concatenate([np.empty(0, np.uint64), *items])
        self.firsts = np.cumsum(sizes) - sizes
        starts = concat_ranges(self.firsts, counts)
        item_indices = np.repeat(np.arange(len(items)), counts)
        keys = rolling_hashes(self.words, length)[starts]
        _, unique_idx = np.unique(
            np.rec.fromarrays([keys, item_indices]), return_index=True
        )
        self.keys = keys[unique_idx]
        self.items = item_indices[unique_idx]
        self.starts = starts[unique_idx]

    def copies(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Return exact passage matches as rows of (item index, match start, offset in the item)."""
        keys = rolling_hashes(hashes, self.length)
        hits = np.flatnonzero(pc.is_in(pa.array(keys), pa.array(self.keys)))
        hits = hits[words.text_at(hits) == words.text_at(hits + self.length - 1)]
        lower_bounds = np.searchsorted(self.keys, keys[hits])
        counts = np.searchsorted(self.keys, keys[hits], side="right") - lower_bounds
        windows = np.repeat(hits, counts)
        entries = concat_ranges(lower_bounds, counts)
        items = self.items[entries]
        starts = self.starts[entries]
        is_match = np.ones(len(windows), bool)
        for offset in range(self.length):
            is_match &= hashes[windows + offset] == self.words[starts + offset]
        return np.column_stack([items, windows, starts - self.firsts[items]])[is_match]


class _Block:
    """A block of benchmark items and its search indexes."""

    def __init__(self, items: pa.Table, config: LeakConfig):
        words = _normalize_words(items["text"].combine_chunks())
        eligible_indices = np.flatnonzero(np.diff(words.bounds) >= config.min_words)
        hashes = np.split(words.hashes(), words.bounds[1:-1])
        self.item_ids = items["item_id"].combine_chunks().take(eligible_indices)
        self.items = [hashes[i] for i in eligible_indices]
        self.lengths = np.diff(words.bounds)[eligible_indices]
        self.allowances = np.array(
            [max_allowed_edits(n, config.edit_rate) for n in self.lengths], int
        )
        self.index = CgkIndex(
            list(map(symbols_of, self.items)), config.edit_rate, config.recall
        )
        self.passages = _PassageIndex(self.items, config.passage_words)

    def leaks_in(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Return the verified matches in a chunk of documents."""
        words = _normalize_words(chunk["text"])
        hashes = words.hashes()
        matches = []
        for item_idx, text_idx, start, end, has_passage in self._stretches(
            words, hashes
        ):
            item_hashes = self.items[item_idx].tolist()
            span_hashes = hashes[start:end].tolist()
            if (
                has_passage
                or len(set(item_hashes).difference(span_hashes))
                <= self.allowances[item_idx]
            ):
                distance = least_edits(item_hashes, span_hashes)
                if has_passage or distance <= self.allowances[item_idx]:
                    matches.append((text_idx, item_idx, distance))
        text_indices, item_indices, edits = np.array(matches, np.int32).reshape(-1, 3).T
        columns = {
            "doc_id": chunk["doc_id"].take(text_indices),
            "item_id": self.item_ids.take(item_indices),
        }
        return pa.record_batch(columns | {"edits": edits})

    def _stretches(self, words: Words, hashes: np.ndarray) -> list[list[int]]:
        """Return padded spans around the candidates, merging overlapping spans for each item.

        Each row is ``item_idx, text_idx, start, end, has_passage``, where ``has_passage`` indicates
        that the span contains a verbatim passage of the item.
        """
        passage_matches = self.passages.copies(words, hashes)
        items, windows, offsets = np.vstack(
            [passage_matches, self.index.candidates(symbols_of(hashes))]
        ).T
        texts = words.text_at(windows)
        padding = self.lengths[items] // 2 + self.allowances[items]
        starts = np.maximum(windows - offsets - padding, words.bounds[texts])
        ends = np.minimum(
            windows - offsets + self.lengths[items] + padding, words.bounds[texts + 1]
        )
        order = np.lexsort((ends, starts, items))
        items = items[order]
        texts = texts[order]
        starts = starts[order]
        ends = ends[order]
        is_first = (np.diff(items, prepend=-1) != 0) | (starts >= np.roll(ends, 1))
        is_last = np.roll(is_first, -1)
        has_passage = np.logical_or.reduceat(
            order < len(passage_matches), np.flatnonzero(is_first)
        )
        merged = [
            items[is_first],
            texts[is_first],
            starts[is_first],
            ends[is_last],
            has_passage,
        ]
        return np.column_stack(merged).tolist()


def _index_blocks(items: DataFrame, config: LeakConfig) -> list[str]:
    """Build each block's index in a Spark task and return the URIs of the index files.

    Each task attempt writes to a unique file, so output from a failed attempt is never read.
    """
    spark = items.sparkSession
    base_uri = to_arrow_uri(spark, new_scratch_path(spark, "indexes"))

    def build_index(rows: pa.Table) -> pa.Table:
        (fs, root), filename = (
            arrow_files.FileSystem.from_uri(base_uri),
            uuid.uuid4().hex,
        )
        fs.create_dir(root)
        block = _Block(
            rows.sort_by([("item_id", "ascending"), ("text", "ascending")]), config
        )
        with fs.open_output_stream(f"{root}/{filename}") as stream:
            stream.write(cloudpickle.dumps(block))
        return pa.table({"uri": [f"{base_uri}/{filename}"]})

    # Blocks are small but slow to index, so repartition to stop Spark coalescing them by size.
    blocks = items.repartition(get_shuffle_partitions(items), "block").groupBy("block")
    return [row.uri for row in blocks.applyInArrow(build_index, "uri string").collect()]


def _search_index(texts: DataFrame, index_uri: str) -> DataFrame:
    def search_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = arrow_files.FileSystem.from_uri(index_uri)
        with fs.open_input_file(path) as stream:
            block = cloudpickle.loads(stream.read())
        return map(block.leaks_in, iter_chunks(batches, _CHUNK_BYTES))

    return texts.mapInArrow(search_chunks, _LEAK_SCHEMA)
