"""Flat array representation of the words in a batch of texts, for NumPy code on executors."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SPARK_HASH_SEED = 42
_ODD_BASE = np.uint64(0x9E3779B97F4A7C15)


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int,
    columns: Sequence[str] = ("text",),
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks of about ``chunk_bytes`` of text, to bound task memory."""
    for batch in batches:
        lengths = [
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in columns
        ]
        sizes = np.sum(lengths, axis=0, dtype=np.int64) + 1
        total = int(sizes.sum())
        chunk_ids = (
            (np.cumsum(sizes) - sizes) * -(-total // chunk_bytes) // max(total, 1)
        )
        for start, num_rows in zip(
            *np.unique(chunk_ids, return_index=True, return_counts=True)[1:]
        ):
            yield batch.slice(start, num_rows)


@dataclass(frozen=True)
class Words:
    """The words of several texts, flattened and dictionary-encoded as indices into ``distinct``.

    Text ``i`` maps to ``codes[bounds[i]:bounds[i + 1]]``. Per-word work runs once per distinct word.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words, treating null texts as empty."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        bounds = word_lists.offsets.to_numpy().astype(np.int64)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds).respelled(
            encoded.dictionary
        )

    def respelled(self, distinct: pa.Array) -> "Words":
        """Replace the dictionary values with ``distinct`` and drop words that become empty."""
        is_empty = (pc.binary_length(distinct).to_numpy() == 0)[self.codes]
        dropped_before = np.searchsorted(np.flatnonzero(is_empty), self.bounds)
        return Words(distinct, self.codes[~is_empty], self.bounds - dropped_before)

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, bit-identical to Spark's ``xxhash64``."""
        hash_fn = xxhash.xxh64_intdigest
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.array(
            [hash_fn(word, _SPARK_HASH_SEED) for word in word_bytes], np.uint64
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.distinct_hashes()[self.codes]

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the given positions in ``codes``."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes, indexed by start position."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        window_hashes *= _ODD_BASE
        window_hashes += hashes[offset : offset + num_windows]
    return splitmix64(window_hashes)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
