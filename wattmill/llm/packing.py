"""Best-fit packing of documents into training sequences, planned from a histogram of lengths.

Pieces of equal length are interchangeable, so best-fit-decreasing needs only their counts. The plan
is a list of slot ranges whose size depends on the capacity rather than the corpus size. Each piece
is then assigned a slot by its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattmill.llm.tables import stored, select_texts
from wattmill.llm.tokenizing import (
    ID_TYPE,
    broadcast_tokenizer,
    encode_by_word,
    encode_texts,
    load_tokenizer,
)
from wattmill.llm.word_arrays import iter_chunks, concat_ranges
from wattmill.operators.skew import get_shuffle_partitions

_CHUNK_BYTES = 2 * 2**20
_SALTS_PER_TASK = 4
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class Slots(NamedTuple):
    """A range of slots for equal-length pieces, ``per_sequence`` in each consecutive sequence."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRange(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    Only a document's last piece can be shorter than ``capacity``. Returns
    ``doc_id, piece, start, length, ids``, with ``ids`` encoded as little-endian uint32 values.
    Set ``by_word`` if the tokenizer is compatible with :func:`encode_by_word`.

    A null or empty text produces only the EOS token. Every row is treated as a document, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    # Each Python worker gets its own copy of this cache and reuses it across tasks.
    word_cache = docs.sparkSession.sparkContext.broadcast({})

    def tokenize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            tokenizer = tokenizer or load_tokenizer(tokenizer_broadcast.value)
            if by_word:
                token_ids = encode_by_word(tokenizer, chunk["text"], word_cache.value)
            else:
                token_ids = encode_texts(tokenizer, chunk["text"])
            yield _build_piece_batch(chunk["doc_id"], token_ids, capacity, eos_id)

    return select_texts(docs).mapInArrow(tokenize_chunks, _PIECE_SCHEMA)


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    offsets = token_ids.offsets.to_numpy().astype(np.int64)
    tokens = np.insert(token_ids.values.to_numpy(), offsets[1:], eos_id).astype(ID_TYPE)
    doc_lengths = np.diff(offsets) + 1
    counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), counts)
    piece_idx = concat_ranges(np.zeros_like(counts), counts)
    piece_lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": piece_lengths,
            "ids": [
                piece.tobytes()
                for piece in np.split(tokens, np.cumsum(piece_lengths)[:-1])
            ],
        }
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Run best-fit-decreasing on ``{length: count}``, filling whole ranges of sequences at a time.

    Each length splits at most one range into three, giving at most ``2 * capacity + 1`` ranges.
    """
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    plan = []
    sorted_ranges = [_SequenceRange(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < count:
            free_space, start, n_available = sorted_ranges.pop(
                bisect_left(sorted_ranges, (length,))
            )
            per_sequence = min(free_space // length, count - n_placed)
            n_used = min(n_available, (count - n_placed) // per_sequence)
            plan.append(
                Slots(
                    length,
                    n_placed,
                    n_used * per_sequence,
                    start,
                    per_sequence,
                    capacity - free_space,
                )
            )
            n_placed += n_used * per_sequence
            insort(
                sorted_ranges,
                _SequenceRange(free_space - per_sequence * length, start, n_used),
            )
            if n_used < n_available:
                insort(
                    sorted_ranges,
                    _SequenceRange(free_space, start + n_used, n_available - n_used),
                )
    return plan


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled without gaps. Equal-length pieces are ranked by row
    content, so the result does not depend on input order. Empty input produces an empty result.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"))
    plan = plan_slots(dict(pieces.groupBy("length").count().collect()), capacity)
    columns = np.array(plan, np.int64).reshape(-1, len(Slots._fields)).T
    slots = pieces.sparkSession.createDataFrame(
        pa.table(list(columns), names=Slots._fields)
    )

    slot_idx = F.col("rank") - F.col("first_rank")
    per_sequence = F.col("per_sequence")
    return (
        _rank_within_length(pieces)
        .join(F.broadcast(slots), "length")
        .filter((slot_idx >= 0) & (slot_idx < F.col("pieces")))
        .select(
            "row.*",
            (
                F.col("first_sequence") + F.call_function("div", slot_idx, per_sequence)
            ).alias("sequence_id"),
            (F.col("first_offset") + slot_idx % per_sequence * F.col("length")).alias(
                "offset"
            ),
        )
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Rank pieces from 0 within each length, salting the window because lengths can be skewed."""
    salt = F.pmod(
        F.xxhash64("doc_id", "piece"),
        F.lit(_SALTS_PER_TASK * get_shuffle_partitions(pieces)),
    )
    salted = pieces.select("length", salt.alias("salt"), F.struct("*").alias("row"))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    rank_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", (running_count - F.col("count")).alias("earlier"))
    )
    salt_window = Window.partitionBy("length", "salt").orderBy(F.xxhash64("row"))
    rank = F.col("earlier") + F.row_number().over(salt_window) - 1
    return salted.join(rank_offsets, ["length", "salt"]).select(
        "length", "row", rank.alias("rank")
    )


def build_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training rows of ``sequence_id, length, ids, pieces``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            "length",
            token_ids.alias("ids"),
            F.transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )
