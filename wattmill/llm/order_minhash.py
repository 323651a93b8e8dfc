"""Order MinHash sketches of word shingles (Marçais et al., 2019), vectorized over batches of texts."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from wattmill.llm.word_arrays import Words, concat_ranges, rolling_hashes, splitmix64

_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class Shingles:
    """Concatenated shingle hashes for a batch of texts, with per-text offsets in ``bounds``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "Shingles":
        """Hash each text's lowercased word n-grams, padding short texts to one shingle."""
        words = Words.of(texts)
        word_hashes = words.respelled(pc.utf8_lower(words.distinct)).hashes()
        pad_lengths = np.maximum(shingle_words - np.diff(words.bounds), 0)
        padded = np.insert(word_hashes, np.repeat(words.bounds[1:], pad_lengths), 0)
        sizes = np.diff(words.bounds) + pad_lengths
        counts = sizes - shingle_words + 1
        shingle_hashes = rolling_hashes(padded, shingle_words)[
            concat_ranges(np.cumsum(sizes) - sizes, counts)
        ]
        return cls(shingle_hashes, np.r_[0, np.cumsum(counts)])

    def per_text(self) -> list[np.ndarray]:
        """Split the hashes into one array per text."""
        return np.split(self.hashes, self.bounds[1:-1])

    def labelled(self) -> "Shingles":
        """Rehash each shingle with its occurrence index to distinguish repeats within a text."""
        text_indices = np.repeat(
            np.arange(len(self.bounds) - 1, dtype=np.uint64), np.diff(self.bounds)
        )
        keys = pd.Series(self.hashes + text_indices)
        duplicates = keys[keys.duplicated()]
        occurrence = np.zeros(len(keys), np.uint64)
        occurrence[duplicates.index] = (
            duplicates.groupby(duplicates, sort=False).cumcount() + 1
        )
        return Shingles(splitmix64(self.hashes + occurrence), self.bounds)


def sketch(shingles: Shingles, tables: int, samples: int) -> np.ndarray:
    """Compute one LSH key per text and hash table.

    A key hashes the text's ``samples`` lowest-ranked labelled shingles in text order. Each table
    ranks shingles with a different hash function. Two texts share a key only if they have the same
    lowest-ranked shingles in the same order.
    """
    labelled_hashes = shingles.labelled().hashes
    positions = np.arange(len(labelled_hashes), dtype=np.uint64)
    keys = []
    for multiplier in splitmix64(np.arange(1, tables + 1, dtype=np.uint64)) | 1:
        ranks = labelled_hashes * multiplier
        ranks &= ~_POSITION_MASK
        ranks |= positions
        min_positions = []
        for _ in range(samples):
            min_positions.append(
                np.minimum.reduceat(ranks, shingles.bounds[:-1]) & _POSITION_MASK
            )
            ranks[min_positions[-1]] |= ~_POSITION_MASK
        key = multiplier
        for sampled_hashes in labelled_hashes[np.sort(min_positions, axis=0)]:
            key = splitmix64(key + sampled_hashes)
        keys.append(key)
    return np.stack(keys, axis=1)
