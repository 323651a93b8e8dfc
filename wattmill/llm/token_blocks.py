"""Encode a corpus as blocks of word ids, keeping the vocabulary in a distributed table.

Tokens are ASCII-lowercased words. Each block is a single token stream with ``BOUNDARY`` before the
first text and after every text, serving as both the end token of one text and the start of the next.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.llm import shards as sharded
from wattmill.llm.balance import with_row_numbers
from wattmill.llm.shards import iter_rows, pack, unpack
from wattmill.llm.tables import stored, temporary, select_texts
from wattmill.llm.word_arrays import Words, iter_chunks
from wattmill.operators.skew import get_shuffle_partitions

BOUNDARY = 0
UNKNOWN = 2**32 - 1

_BLOCK_BYTES = 4 * 2**20
_SHARD_TOKENS = 2_000_000
_MAX_PASSES = 3
_HASH_COLUMNS = ("hash_high", "hash_low")
_BLOCK_SCHEMA = (
    "block long, size long, doc_ids array<long>, training array<boolean>, tokens binary"
)


@dataclass(frozen=True)
class Corpus:
    """An encoded corpus: materialized ``blocks``, their ``vocabulary`` and a size-based shard count.

    The vocabulary holds each training token's ``word_id``, its ``count``, and the two halves of its
    ``xxhash64``. More frequent tokens have lower ids. Scoring is split into ``passes``, so that only
    a fraction of the lookup results is shuffled at a time.
    """

    blocks: DataFrame
    vocabulary: DataFrame
    shards: int
    passes: int = 1


def encode_corpus(
    docs: DataFrame, training: Column | None = None, vocabulary: DataFrame | None = None
) -> Corpus:
    """Encode all rows of ``docs``, flagging those that match ``training`` (all rows by default).

    If no ``vocabulary`` is given, it is learned from the training rows. Out-of-vocabulary words are
    encoded as ``UNKNOWN``.
    """
    is_training = (
        F.lit(True) if training is None else F.coalesce(training, F.lit(False))
    )
    texts = select_texts(docs, is_training.alias("training"))
    encoded = texts.mapInArrow(_encode_local_blocks, f"{_BLOCK_SCHEMA}, words binary")
    with temporary(
        encoded.withColumn("block", F.monotonically_increasing_id())
    ) as local_blocks:
        num_tokens = local_blocks.agg(F.sum("size")).first()[0] or 0
        shards = max(get_shuffle_partitions(docs), ceil(num_tokens / _SHARD_TOKENS))
        if vocabulary is None:
            vocabulary = _learn_vocabulary(local_blocks, shards)
        passes = min(_MAX_PASSES, num_tokens // _SHARD_TOKENS + 1)
        return Corpus(
            _with_word_ids(local_blocks, vocabulary, shards), vocabulary, shards, passes
        )


def get_tokens(block: dict) -> np.ndarray:
    """Return a block's token stream, caching it on the block after unpacking."""
    if "stream" not in block:
        block["stream"] = unpack(block["tokens"], 1)[0]
    return block["stream"]


def get_training_tokens(block: dict) -> np.ndarray:
    """Return a block's token stream, filtered to its training texts."""
    tokens = get_tokens(block)
    doc_lengths = np.diff(np.flatnonzero(tokens == BOUNDARY))
    return tokens[np.r_[True, np.repeat(block["training"], doc_lengths)]]


def _encode_local_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode texts into blocks whose tokens index a block-local list of word hashes."""
    for chunk in iter_chunks(batches, _BLOCK_BYTES):
        words = Words.of(pc.ascii_lower(chunk["text"]))
        tokens = np.insert(words.codes + 1, words.bounds, BOUNDARY).astype(np.uint32)
        hashes = np.insert(words.distinct_hashes(), BOUNDARY, 0)
        yield pa.record_batch(
            {
                "block": [0],
                "size": [len(tokens)],
                "doc_ids": pa.ListArray.from_arrays([0, len(chunk)], chunk["doc_id"]),
                "training": pa.ListArray.from_arrays(
                    [0, len(chunk)], chunk["training"]
                ),
                "tokens": [pack(tokens[None])],
                "words": [pack(np.array([hashes >> 32, hashes]).astype(np.uint32))],
            }
        )


def _unpack_word_hashes(block: dict) -> np.ndarray:
    return unpack(block["words"], len(_HASH_COLUMNS))


def _learn_vocabulary(local_blocks: DataFrame, shards: int) -> DataFrame:
    def count_training_words(block: dict) -> np.ndarray:
        word_hashes = _unpack_word_hashes(block)
        counts = np.bincount(
            get_training_tokens(block)[1:], minlength=word_hashes.shape[1]
        )
        return np.vstack([word_hashes, counts.astype(np.uint32)]).compress(
            counts > 0, axis=1
        )

    with temporary(
        sharded.count_keys(local_blocks, count_training_words, _HASH_COLUMNS, shards)
    ) as counts:
        is_word = F.greatest(*_HASH_COLUMNS) > 0
        ranked, vocab_size = with_row_numbers(
            counts.drop("kinds"), is_word, F.desc("count"), *_HASH_COLUMNS
        )
    if vocab_size >= UNKNOWN:
        raise ValueError("the vocabulary does not fit 32-bit ids")
    return ranked.withColumnRenamed("row_no", "word_id")


def _with_word_ids(
    local_blocks: DataFrame, vocabulary: DataFrame, shards: int
) -> DataFrame:
    def map_to_global_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            streams = []
            for block in iter_rows([batch]):
                vocab_ids = sharded.decode_lookup_results(
                    _unpack_word_hashes(block), block["ids"], 1, shards
                )
                ids = np.where(vocab_ids, vocab_ids, UNKNOWN).astype(np.uint32)
                ids[:, BOUNDARY] = BOUNDARY
                streams.append(pack(ids.take(get_tokens(block), axis=1)))
            metadata = batch.drop_columns(["tokens", "words", "ids"])
            yield metadata.append_column("tokens", pa.array(streams, pa.binary()))

    lookup_table = vocabulary.select(*_HASH_COLUMNS, "word_id")
    results = sharded.lookup_keys(
        local_blocks.select("block", "words"),
        _unpack_word_hashes,
        lookup_table,
        _HASH_COLUMNS,
        shards,
    )
    with temporary(results) as ids:
        return stored(
            sharded.with_lookup_results(local_blocks, ids, "ids").mapInArrow(
                map_to_global_ids, _BLOCK_SCHEMA
            )
        )
