"""Near-duplicate detection using Order MinHash, verified by banded sequence alignment.

Two texts match if an alignment of their shingle sequences covers at least ``threshold`` of the
longer one. A class is a connected component of the graph of matching pairs.

1. Deduplicate exact copies, then group the texts into LSH buckets by sketch key.
2. Compare texts pairwise within each small bucket.
3. Use prefix filtering for oversized ("crowded") buckets instead of comparing all pairs or
   truncating. Each text is indexed by enough of its rarest shingles that matching texts must share
   one, which separates texts that only have a passage in common. Each text is compared with the
   most representative text in its posting list, and then only with texts not yet in its class.
   No match between texts in oversized buckets is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmill.llm.alignment import has_common_subsequence
from wattmill.llm.balance import salted_join
from wattmill.llm.order_minhash import Shingles, sketch
from wattmill.llm.tables import (
    hint_shuffle_hash,
    column,
    deduplicate_by_doc_id,
    stored,
    select_texts,
)
from wattmill.llm.word_arrays import iter_chunks
from wattmill.operators.components import connected_components
from wattmill.operators.skew import get_shuffle_partitions

_CHUNK_BYTES = 2**20
# Floating-point tolerance, so a product such as 0.8 * 15 cannot end up just above an integer.
_EPSILON = 1e-9
# Approximate maximum number of cross-class pairs per index entry in the first batch.
_INITIAL_BATCH_SIZE = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold collides in a table with probability 0.3 and
    is missed by all 32 about once in 70,000 times. ``small_bucket`` only affects performance.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tables: int = 32
    samples: int = 3
    small_bucket: int = 8

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.tables, self.samples) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and the counts must be positive"
            )

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sequences are near duplicates."""
        return has_common_subsequence(
            left, right, ceil(self.threshold * max(len(left), len(right)) - _EPSILON)
        )


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in the class) and ``kept`` per document.

    Matching ignores case and whitespace differences. Texts shorter than a shingle match only if
    their words are equal, so null and blank texts form one class. Texts are never truncated. Rows
    with a null id are dropped, and duplicate ids resolve to the maximum text value. Other columns
    are ignored.
    """
    return _assign_classes(select_texts(deduplicate_by_doc_id(docs)), config)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document in each of the :func:`near_duplicate_classes`, with all columns."""
    docs = deduplicate_by_doc_id(docs)
    duplicate_ids = (
        _assign_classes(select_texts(docs), config)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    return docs.join(hint_shuffle_hash(duplicate_ids), "doc_id", "left_anti").select(
        *map(column, docs.columns)
    )


def _assign_classes(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketches = stored(_compute_sketches(texts, config))
    unique_sketches = stored(
        sketches.groupBy("digest")
        .agg(F.min("doc_id"), F.first("keys"))
        .toDF(*sketches.columns)
    )
    members = stored(_bucket_members(unique_sketches, config))
    candidate_ids = members.groupBy("doc_id").agg(F.max("crowded").alias("crowded"))
    candidates = stored(texts.join(hint_shuffle_hash(candidate_ids), "doc_id"))
    prefix_index = stored(_build_prefix_index(candidates.filter("crowded"), config))

    leader_pairs = prefix_index.select("doc_id", F.col("leader").alias("partner"))
    edges = _verify_pairs(
        _small_bucket_pairs(members).union(leader_pairs), candidates, config
    )
    root_mappings = [connected_components(edges.toDF("node", "other"))]
    root_mappings += _merge_classes(prefix_index, root_mappings[0], candidates, config)

    singletons = unique_sketches.select(
        "digest", "doc_id", F.col("doc_id").alias("class_id")
    )
    classes = reduce(_resolve_roots, root_mappings, singletons).drop("doc_id")
    return salted_join(sketches, classes, ["digest"], ["doc_id"]).select(
        "doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept")
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each text's LSH ``keys`` and a ``digest`` for exact deduplication."""

    def sketch_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            shingles = Shingles.of(chunk["text"], config.shingle_words)
            keys = sketch(shingles, config.tables, config.samples).view(np.int64)
            digests = [xxhash.xxh3_128_digest(hashes) for hashes in shingles.per_text()]
            columns = {"digest": digests, "doc_id": chunk["doc_id"], "keys": list(keys)}
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        sketch_chunks, "digest binary, doc_id long, keys array<long>"
    )


def _bucket_members(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the members of shared buckets, flagging texts in any oversized bucket as ``crowded``."""
    entries = sketches.select("doc_id", F.explode("keys").alias("bucket"))
    is_small = (F.col("count") <= config.small_bucket).alias("small")
    shared_buckets = (
        entries.groupBy("bucket")
        .count()
        .filter(F.col("count") > 1)
        .select("bucket", is_small)
    )
    members = salted_join(entries, stored(shared_buckets), ["bucket"], ["doc_id"])
    return members.withColumn(
        "crowded", ~F.min("small").over(Window.partitionBy("doc_id"))
    )


def _small_bucket_pairs(members: DataFrame) -> DataFrame:
    """Generate candidate pairs within small buckets.

    Pairs of two ``crowded`` texts are skipped because the prefix index covers them.
    """
    return (
        members.filter("small")
        .groupBy("bucket")
        .agg(F.collect_list(F.struct("doc_id", "crowded")).alias("texts"))
        .select("texts", F.explode("texts").alias("one"))
        .select("one", F.explode("texts").alias("another"))
        .filter("one.doc_id > another.doc_id AND NOT (one.crowded AND another.crowded)")
        .select("one.doc_id", F.col("another.doc_id").alias("partner"))
    )


def _build_prefix_index(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Index each text by the shingles that could be the rarest it shares with a near duplicate.

    With a text's shingles sorted by ascending frequency, ``room`` counts those from the indexed
    shingle onward, an upper bound on the overlap. ``rarer`` is the preceding shingle in that order.
    A posting list's ``leader`` is the text with the most frequent shingles; its own row is omitted.
    """

    def shingle_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            labelled = Shingles.of(chunk["text"], config.shingle_words).labelled()
            hash_lists = pa.ListArray.from_arrays(
                labelled.bounds, labelled.hashes.view(np.int64)
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "shingles": hash_lists})

    doc_shingles = stored(
        texts.mapInArrow(shingle_chunks, "doc_id long, shingles array<long>")
    )
    with_size = doc_shingles.withColumn("size", F.size("shingles"))
    shingles = with_size.select(
        "doc_id", "size", F.explode("shingles").alias("shingle")
    )
    shingle_counts = stored(
        shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    doc_window = Window.partitionBy("doc_id")
    frequency_window = doc_window.orderBy(F.desc("count"), "shingle")
    postings = stored(
        salted_join(shingles, shingle_counts, ["shingle"], ["doc_id"])
        .withColumn("room", F.row_number().over(frequency_window))
        .withColumn("rarer", F.lead("shingle").over(frequency_window))
        .withColumn("typical", F.sum("count").over(doc_window) / F.col("size"))
        .filter(_meets_threshold("room", "size", config))
    )
    leader_id = F.max_by("doc_id", F.struct("typical", "doc_id")).alias("leader")
    leaders = stored(postings.groupBy("shingle").agg(leader_id))
    non_leaders = salted_join(postings, leaders, ["shingle"], ["doc_id"]).filter(
        "doc_id != leader"
    )
    return non_leaders.select("shingle", "doc_id", "size", "room", "rarer", "leader")


def _meets_threshold(
    overlap_col: str, size_col: str, config: SimilarityConfig
) -> Column:
    return F.col(overlap_col) >= config.threshold * F.col(size_col) - _EPSILON


def _merge_classes(
    prefix_index: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> Iterator[DataFrame]:
    """Verify cross-class pairs within each posting list and yield the resulting root mappings.

    Only texts outside a posting list's main class probe for matches. If there are many, they are
    compared in growing batches, so most have merged into the main class before the largest batch.
    """
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    members = prefix_index.withColumns(
        {"class_id": F.col("doc_id"), "draw": sample_key, "inside": F.lit(False)}
    )
    processed_fraction = 0.0
    while processed_fraction <= 1:
        members = _flag_largest_class(_resolve_roots(members, roots))
        row_count, pair_count = members.selectExpr(
            "count(*)", "sum(if(inside, 0, file_size))"
        ).first()
        if not pair_count:
            return
        batch_fraction = max(
            _INITIAL_BATCH_SIZE * row_count / pair_count, 3 * processed_fraction
        )
        batch = members.filter(
            F.col("draw").between(
                processed_fraction, processed_fraction + batch_fraction
            )
        )
        edges = _verify_pairs(_cross_class_pairs(batch, members, config), texts, config)
        roots = connected_components(
            edges.drop("doc_id", "partner").toDF("node", "other")
        )
        yield roots
        processed_fraction += batch_fraction


def _flag_largest_class(members: DataFrame) -> DataFrame:
    """Flag each posting list's main class as ``inside`` and add the list's size as ``file_size``.

    A previously flagged class takes precedence; otherwise the largest class is chosen.
    """
    class_stats = members.groupBy("shingle", "class_id").agg(
        F.max("inside").alias("inside"), F.count("*").alias("texts")
    )
    main_class = F.max_by("class_id", F.struct("inside", "texts", "class_id")).alias(
        "main"
    )
    shingle_stats = stored(
        class_stats.groupBy("shingle").agg(
            main_class, F.sum("texts").alias("file_size")
        )
    )
    joined = salted_join(
        members.drop("file_size"), shingle_stats, ["shingle"], ["doc_id"]
    )
    return stored(
        joined.withColumn("inside", F.col("class_id") == F.col("main")).drop("main")
    )


def _cross_class_pairs(
    batch: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair each text in the batch with texts in its posting list that are outside the main class.

    If both texts are outside the main class, they are paired in the earlier one's batch. Pairs with
    the same ``rarer`` shingle are skipped because that shingle's posting list covers them.
    """
    non_main_members = members.filter("NOT inside").select(
        "shingle", F.struct("*").alias("other")
    )
    return (
        salted_join(batch, non_main_members, ["shingle"], ["doc_id"])
        .filter("class_id != other.class_id AND (inside OR draw <= other.draw)")
        .filter("rarer IS NULL OR NOT rarer <=> other.rarer")
        .filter(_meets_threshold("room", "other.size", config))
        .filter(_meets_threshold("other.room", "size", config))
        .select("doc_id", "other.doc_id", "class_id", "other.class_id")
        .toDF("doc_id", "partner", "class_id", "partner_class")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the distinct pairs whose texts match, salting the ``partner`` join to handle skew."""
    pairs = stored(pairs.distinct())
    columns = pairs.columns
    salted = pairs.withColumn(
        "salt", F.pmod(F.xxhash64("doc_id"), F.lit(get_shuffle_partitions(pairs)))
    )
    texts = texts.select("doc_id", "text")
    partners = salted.select("partner", "salt").distinct()
    partners = partners.join(texts.toDF("partner", "partner_text"), "partner")

    def align_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES, ("text", "partner_text")):
            pair_texts = pa.concat_arrays([chunk["text"], chunk["partner_text"]])
            sequences = Shingles.of(pair_texts, config.shingle_words).per_text()
            is_match = list(
                map(config.links, sequences[: len(chunk)], sequences[len(chunk) :])
            )
            yield chunk.select(columns).filter(is_match)

    with_texts = salted.join(texts, "doc_id").join(partners, ["partner", "salt"])
    return stored(with_texts.mapInArrow(align_chunks, pairs.schema))


def _resolve_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each ``class_id`` with the root of its connected component."""
    joined = salted_join(
        rows, roots.toDF("class_id", "root"), ["class_id"], ["doc_id"], "left"
    )
    return stored(
        joined.withColumn("class_id", F.coalesce("root", "class_id")).drop("root")
    )
