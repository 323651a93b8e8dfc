"""An LSH index that finds near-duplicates of items in long texts using the CGK embedding.

The embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a text. Each step
emits the current word, and a random bit derived from the step and the word decides whether to
advance. Walks over similar texts resynchronize after an edit, so a small edit distance maps to a
small Hamming distance. Hash keys that sample a few output steps then collide with reasonable
probability, and adding walks raises that probability to any target recall.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from math import ceil, log, sqrt
from typing import NamedTuple

import numpy as np

from wattmill.llm.word_arrays import concat_ranges

_END_SENTINEL = 0
_NUM_HASH_TABLES = 12
_TRIALS = 2_000
_PIECE_WORDS = 64
_SIZE_RATIO = 1.5
_WINDOWS_PER_ITEM = 4
_FILTER_SLOTS_PER_KEY = 32
_MAX_FILTER_BITS = 20
_STARTS_PER_BATCH = 2**15
# Windows still unindexed after this many walks may use keys that sample repeated words.
_STRICT_WALKS = 4


def max_allowed_edits(num_words: int, edit_rate: float) -> int:
    """Return the number of insertions, deletions and substitutions allowed in ``num_words``."""
    return int(num_words * edit_rate + 1e-9)


def symbols_of(word_hashes: np.ndarray) -> np.ndarray:
    """Convert word hashes to the nonzero 32-bit symbols used by the embedding."""
    return (word_hashes >> 32).astype(np.uint32) | 1


class _Piece(NamedTuple):
    """An item, or a chunk of a long one. By the pigeonhole principle, at least one chunk of a
    near-duplicate has no more than its proportional share of the edits."""

    item: int
    start: int
    symbols: np.ndarray


@dataclass(frozen=True)
class Walk:
    """A random CGK embedding and the steps sampled by each of its hash tables."""

    coins: np.ndarray
    sampled: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(cls, rng: np.random.Generator, num_steps: int, num_samples: int) -> "Walk":
        """Generate a walk whose tables sample one step from each of ``num_samples`` equal strata."""
        sample_points = np.arange(num_samples) + rng.random(
            (_NUM_HASH_TABLES, num_samples)
        )
        step_seeds = rng.integers(2**32, size=num_steps, dtype=np.uint32) | 1
        weights = rng.integers(2**32, size=sample_points.shape, dtype=np.uint32) | 1
        return cls(
            step_seeds, (sample_points * num_steps / num_samples).astype(int), weights
        )

    def embed(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the embeddings, with one row per step and one column per start position."""
        embedding = np.empty((len(self.coins), len(starts)), np.uint32)
        positions = starts.copy()
        for step_seed, row in zip(self.coins, embedding):
            symbols.take(positions, out=row, mode="clip")
            positions += (row * step_seed) >> 31
        return embedding

    def keys(self, embedding: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the hash keys of all start positions, one array per hash table."""
        for steps, weights in zip(self.sampled, self.weights):
            key = embedding[steps[0]] * weights[0]
            for step, weight in zip(steps[1:], weights[1:]):
                key += embedding[step] * weight
            yield key


class _Buckets:
    """LSH buckets of indexed windows for one walk, with a prefilter that rejects most probes."""

    def __init__(self, walk: Walk, keys: np.ndarray, windows: np.ndarray):
        order = np.argsort(keys)
        self.walk = walk
        self.keys = keys[order]
        self.windows = windows[order].astype(np.int32)
        filter_bits = min(
            (len(keys) * _FILTER_SLOTS_PER_KEY + 1).bit_length(), _MAX_FILTER_BITS
        )
        self.shift = 32 - filter_bits
        self.occupied = np.zeros(2**filter_bits, bool)
        self.occupied[keys >> self.shift] = True

    def probe(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and indexed windows that collide in any hash table."""
        table_keys = list(self.walk.keys(self.walk.embed(symbols, starts)))
        hits = [
            np.flatnonzero(self.occupied.take(keys >> self.shift))
            for keys in table_keys
        ]
        keys = np.concatenate(
            [keys[indices] for keys, indices in zip(table_keys, hits)]
        )
        first = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, side="right") - first
        match_starts = np.repeat(starts[np.concatenate(hits)], counts)
        return np.divmod(
            np.unique(match_starts << 31 | self.windows[concat_ranges(first, counts)]),
            2**31,
        )


class _SizeClass:
    """An index over pieces of similar length.

    Query windows start only at every ``stride``-th word of a text. To compensate, each piece is
    indexed at every offset that leaves most of a window, so at least one window of a near-duplicate
    starts at an indexed offset.
    """

    def __init__(self, pieces: Sequence[_Piece]):
        lengths = np.array([len(piece.symbols) for piece in pieces])
        self.stride = max(1, int(lengths.min()) // _WINDOWS_PER_ITEM)
        self.window_words = int(lengths.min()) - self.stride + 1
        window_counts = lengths - self.window_words + 1
        self.piece = np.repeat(np.arange(len(pieces)), window_counts)
        self.shift = concat_ranges(np.zeros_like(window_counts), window_counts)
        self.item = np.array([piece.item for piece in pieces])[self.piece]
        self.offset = (
            np.array([piece.start for piece in pieces])[self.piece] + self.shift
        )
        self.buckets: list[_Buckets] = []

    def add_walks(
        self, pieces: Sequence[_Piece], edit_rate: float, recall: float
    ) -> None:
        """Add walks until all exact duplicates are found and the target ``recall`` is met.

        Recall is measured on maximally edited copies, with a margin for sampling error.
        """
        rng = np.random.default_rng(self.window_words)
        symbols, piece_offsets = _concat_texts([piece.symbols for piece in pieces])
        trial_pieces = np.arange(max(_TRIALS, len(pieces))) % len(pieces)
        edited_copies = [
            _apply_random_edits(pieces[i].symbols, edit_rate, rng) for i in trial_pieces
        ]
        trial_symbols, trial_offsets = _concat_texts(edited_copies)
        trial_starts = np.arange(0, len(trial_symbols), self.stride)
        target_recall = min(
            1.0, recall + 2 * sqrt(recall * (1 - recall) / len(trial_pieces))
        )
        # As in any LSH scheme, a larger index needs longer keys to keep false positives rare.
        num_samples = min(
            max(3, ceil(1.25 + log(len(self.piece), 100))), self.window_words
        )

        indexed = np.zeros(len(self.piece), bool)
        found = np.zeros(len(trial_pieces), bool)
        strict_mask = np.ones_like(indexed)
        window_starts = piece_offsets[self.piece] + self.shift
        while found.mean() < target_recall or not indexed.all():
            if len(self.buckets) == _STRICT_WALKS:
                strict_mask = indexed.copy()
            walk = Walk.draw(rng, 2 * self.window_words, num_samples)
            buckets = _Buckets(
                walk, *_index_entries(walk, symbols, window_starts, strict_mask)
            )
            match_starts, windows = buckets.probe(trial_symbols, trial_starts)
            trial_ids = np.searchsorted(trial_offsets, match_starts, side="right") - 1
            found[trial_ids[trial_pieces[trial_ids] == self.piece[windows]]] = True
            indexed[buckets.windows] = True
            self.buckets.append(buckets)


class CgkIndex:
    """An index of items for approximate search in text, with recall calibrated on edited copies."""

    def __init__(self, items: Sequence[np.ndarray], edit_rate: float, recall: float):
        pieces = [
            _Piece(item_index, int(positions[0]), symbols[positions])
            for item_index, symbols in enumerate(items)
            for positions in np.array_split(
                np.arange(len(symbols)), ceil(len(symbols) / _PIECE_WORDS)
            )
        ]
        self.classes: list[_SizeClass] = []
        while pieces:
            max_len = _SIZE_RATIO * min(len(piece.symbols) for piece in pieces)
            class_pieces = [piece for piece in pieces if len(piece.symbols) <= max_len]
            pieces = [piece for piece in pieces if len(piece.symbols) > max_len]
            self.classes.append(_SizeClass(class_pieces))
            self.classes[-1].add_walks(class_pieces, edit_rate, recall)

    def candidates(self, symbols: np.ndarray) -> np.ndarray:
        """Return candidate rows of (item index, window start in text, window offset in item)."""
        matches = [np.empty((0, 3), np.int64)]
        for size_class in self.classes:
            starts = np.arange(0, len(symbols), size_class.stride)
            for i, buckets in product(
                range(0, len(starts), _STARTS_PER_BATCH), size_class.buckets
            ):
                match_starts, windows = buckets.probe(
                    symbols, starts[i : i + _STARTS_PER_BATCH]
                )
                matches.append(
                    np.column_stack(
                        [
                            size_class.item[windows],
                            match_starts,
                            size_class.offset[windows],
                        ]
                    )
                )
        return np.concatenate(matches)


def _index_entries(
    walk: Walk, symbols: np.ndarray, starts: np.ndarray, strict_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash keys to index and their window indices.

    Keys that sample past the end of their piece are dropped. Keys that sample the same word twice
    in a row cause too many false positives, so they are dropped where ``strict_mask`` is set.
    """
    embedding = walk.embed(symbols, starts)
    sampled = embedding[walk.sampled]
    in_bounds = ~np.logical_or.accumulate(embedding == _END_SENTINEL)[
        walk.sampled[:, -1]
    ]
    is_valid = in_bounds & (
        (sampled[:, 1:] != sampled[:, :-1]).all(axis=1) | ~strict_mask
    )
    return np.array(list(walk.keys(embedding)))[is_valid], np.nonzero(is_valid)[1]


def _concat_texts(texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts with a sentinel after each and return the array and start offsets."""
    sizes = np.array([len(text) + 1 for text in texts])
    terminated = [np.append(text, np.uint32(_END_SENTINEL)) for text in texts]
    return np.concatenate(terminated), np.cumsum(sizes) - sizes


def _apply_random_edits(
    symbols: np.ndarray, edit_rate: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy with the maximum allowed number of edits, each of random type and position."""
    edited = symbols.tolist()
    for _ in range(max_allowed_edits(len(symbols), edit_rate)):
        position, edit_type, symbol = rng.integers([len(edited), 3, 2**32]).tolist()
        num_deleted, num_inserted = ((1, 1), (1, 0), (0, 1))[edit_type]
        edited[position : position + num_deleted] = [symbol | 1] * num_inserted
    return np.array(edited, np.uint32)
