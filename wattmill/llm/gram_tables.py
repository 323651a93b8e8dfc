"""Compact n-gram tables: one sorted, compressed row per shard, using a few bytes per n-gram.

Most n-grams in a corpus occur once, so a table has nearly one entry per token. Each step's
temporary files are deleted before the next step starts. Lookup results for a corpus need more
storage than any step of building the tables, so they are fetched for a subset of blocks at a time.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from wattmill.llm import shards as sharded
from wattmill.llm.shards import (
    KeyExtractor,
    iter_rows,
    fingerprints,
    pack,
    concat_payloads,
)
from wattmill.llm.tables import Materializer, temporaries

_SHARD_SCHEMA = (
    "shard int, content binary, kinds array<struct<count: long, kinds: long>>"
)


@dataclass(frozen=True)
class GramTableSpec:
    """The number of ``shards`` in an n-gram table and the layout of its entry arrays.

    An array has ``length`` rows of ids, a row of counts, and a row of float64 values reinterpreted
    as int64 for each of ``sums``.
    """

    length: int
    shards: int
    sums: tuple[str, ...] = ()

    @property
    def key(self) -> list[str]:
        """The names of the id columns."""
        return [f"w{position}" for position in range(1, self.length + 1)]

    @property
    def values(self) -> int:
        """The number of value rows after the id rows."""
        return 1 + len(self.sums)

    def entries(self, *payloads: bytes) -> np.ndarray:
        """Decode packed shard payloads into a single entry array."""
        return concat_payloads(payloads, self.length + self.values, "<i8")

    def send(
        self,
        blocks: DataFrame,
        entry_fn: KeyExtractor,
        n_values: int,
        materialize: Materializer,
    ) -> GroupedData:
        """Pack the blocks' entries into payloads and group them by shard."""
        payloads = sharded.partition_by_shard(
            blocks, entry_fn, self.length, n_values, self.shards, materialize
        )
        return payloads.groupBy("shard")


@dataclass(frozen=True)
class GramTable:
    """One row per ``shard``, with its packed ``content`` and counts of counts in ``kinds``."""

    rows: DataFrame
    shape: GramTableSpec

    @classmethod
    def of(
        cls, df: DataFrame, spec: GramTableSpec, materialize: Materializer
    ) -> "GramTable":
        """Build a packed table from a DataFrame with one row per n-gram."""

        def pack_shard(rows: pa.Table) -> pa.Table:
            columns = [
                rows[name].to_numpy() for name in [*spec.key, "count", *spec.sums]
            ]
            entries = np.array([column.view(np.int64) for column in columns])
            return _build_shard_row(
                rows["shard"][0].as_py(), _sort_entries(entries), entries[spec.length]
            )

        shard = sharded.shard_column(spec.key, spec.shards)
        by_shard = df.withColumn("shard", shard).groupBy("shard")
        return cls(materialize(by_shard.applyInArrow(pack_shard, _SHARD_SCHEMA)), spec)

    def unpacked(self) -> DataFrame:
        """Return one row per n-gram with its ids, ``count`` and sums."""
        spec = self.shape
        int_columns = [*self.shape.key, "count"]

        def unpack_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in iter_rows(batches):
                int_values, sums = np.vsplit(
                    spec.entries(row["content"]), [len(int_columns)]
                )
                yield pa.record_batch(
                    [*int_values, *sums.view(np.float64)], [*int_columns, *spec.sums]
                )

        fields = [f"{name} long" for name in int_columns] + [
            f"{name} double" for name in spec.sums
        ]
        return self.blocks().mapInArrow(unpack_shards, ", ".join(fields))

    def blocks(self) -> DataFrame:
        """Return the shards as blocks, for use in lookups against another table."""
        return self.rows.select(F.col("shard").cast("long").alias("block"), "content")


def count_ngrams(
    blocks: DataFrame,
    ngram_fn: KeyExtractor,
    spec: GramTableSpec,
    min_count: int,
    materialize: Materializer,
) -> GramTable:
    """Count n-grams across all blocks. Those below ``min_count`` contribute only to ``kinds``."""

    def merge_shard_counts(payloads: pa.Table) -> pa.Table:
        ngrams, counts = sharded.merge_counts(payloads, spec.length)
        entries = np.vstack([ngrams, counts]).compress(counts >= min_count, axis=1)
        return _build_shard_row(payloads["shard"][0].as_py(), entries, counts)

    def count_block(block: dict) -> np.ndarray:
        return sharded.counted(ngram_fn(block))

    with temporaries() as materialize_temp:
        by_shard = spec.send(blocks, count_block, 1, materialize_temp)
        return GramTable(
            materialize(by_shard.applyInArrow(merge_shard_counts, _SHARD_SCHEMA)), spec
        )


def map_with_values(
    blocks: DataFrame,
    lookups: Sequence[tuple[GramTable, KeyExtractor]],
    map_fn: Callable[[dict, list[np.ndarray]], pa.RecordBatch],
    schema: str,
    n_passes: int,
    materialize: Materializer,
) -> DataFrame:
    """Apply ``map_fn`` to each block and its values from each lookup. Missing keys map to 0."""
    lookup_specs = [(table.shape, key_fn) for table, key_fn in lookups]

    def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            values = []
            for i, (spec, key_fn) in enumerate(lookup_specs):
                decode_args = (
                    key_fn(block),
                    block[f"answers_{i}"],
                    spec.values,
                    spec.shards,
                )
                values.append(sharded.decode_lookup_results(*decode_args))
            yield map_fn(block, values)

    # Each pass processes only a fraction of each partition, so a task can handle several partitions.
    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(parallelism, blocks.rdd.getNumPartitions() // n_passes)
    results = []
    for pass_idx in range(n_passes):
        pass_blocks = enriched = blocks.filter(
            F.col("block") % n_passes == pass_idx
        ).coalesce(n_tasks)
        with temporaries() as materialize_temp:
            # Shuffle the last table, usually the largest, before other lookup results use storage.
            for i, (table, key_fn) in reversed(list(enumerate(lookups))):
                lookup_results = _lookup_values(
                    pass_blocks, key_fn, table, materialize_temp
                )
                enriched = sharded.with_lookup_results(
                    enriched, lookup_results, f"answers_{i}"
                )
            results.append(materialize(enriched.mapInArrow(map_blocks, schema)))
    return reduce(DataFrame.union, results)


def with_continuation_sums(
    contexts: GramTable,
    ngrams: GramTable,
    sum_names: tuple[str, ...],
    terms_fn: Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]],
    materialize: Materializer,
) -> GramTable:
    """Add to each context the sums over all ``ngrams`` that extend it by one word.

    ``terms_fn`` computes the terms to sum from the counts of those n-grams and of their suffixes
    (the same n-grams without the first word).
    """
    context_spec = contexts.shape
    ngram_spec = ngrams.shape
    length = contexts.shape.length

    def get_suffixes(entries: np.ndarray) -> np.ndarray:
        return entries[1 : ngram_spec.length].astype(np.uint32)

    def get_lookup_keys(block: dict) -> np.ndarray:
        return get_suffixes(ngram_spec.entries(block["content"]))

    def compute_partial_sums(block: dict) -> np.ndarray:
        entries = ngram_spec.entries(block["content"])
        suffix_values = sharded.decode_lookup_results(
            get_suffixes(entries),
            block["found"],
            context_spec.values,
            context_spec.shards,
        )
        prefixes, prefix_indices = sharded.find_key_runs(entries[:length])
        return _with_sums(
            prefixes,
            prefix_indices,
            terms_fn(entries[ngram_spec.length], suffix_values[0]),
        )

    def merge_partial_sums(key: tuple, payloads: pa.Table, rows: pa.Table) -> pa.Table:
        entries = context_spec.entries(*rows["content"].to_pylist())
        partial_sums = concat_payloads(
            payloads["content"].to_pylist(), length + len(sum_names), "<i8"
        )
        indices = sharded.find_indices(
            fingerprints(entries[:length]), fingerprints(partial_sums[:length])
        )
        entries = _with_sums(entries, indices, partial_sums[length:].view(np.float64))
        return _build_shard_row(key[0].as_py(), entries, entries[length])

    with temporaries() as materialize_temp:
        lookup_results = _lookup_values(
            ngrams.blocks(), get_lookup_keys, contexts, materialize_temp
        )
        enriched = sharded.with_lookup_results(ngrams.blocks(), lookup_results, "found")
        sums_by_shard = context_spec.send(
            enriched, compute_partial_sums, len(sum_names), materialize_temp
        )
        contexts_by_shard = contexts.rows.select("shard", "content").groupBy("shard")
        rows = materialize(
            sums_by_shard.cogroup(contexts_by_shard).applyInArrow(
                merge_partial_sums, _SHARD_SCHEMA
            )
        )
    return GramTable(rows, replace(context_spec, sums=sum_names))


def _lookup_values(
    blocks: DataFrame, key_fn: KeyExtractor, table: GramTable, materialize: Materializer
) -> DataFrame:
    spec = table.shape
    shard_rows = table.rows.select("shard", "content")

    def decode_entries(rows: pa.Table) -> np.ndarray:
        return spec.entries(*rows["content"].to_pylist())

    layout = spec.length, spec.values, spec.shards
    with temporaries() as materialize_temp:
        return materialize(
            sharded.lookup_in_shards(
                blocks, key_fn, shard_rows, decode_entries, *layout, materialize_temp
            )
        )


def _with_sums(
    entries: np.ndarray, indices: np.ndarray, terms: Sequence[np.ndarray]
) -> np.ndarray:
    """Append a row of per-entry sums, bit-cast to int64, per ``terms`` array. Index -1 is ignored."""
    sums = [
        np.bincount(indices + 1, weights, entries.shape[1] + 1)[1:] for weights in terms
    ]
    return np.vstack([entries, np.array(sums, np.float64).view(np.int64)])


def _sort_entries(entries: np.ndarray) -> np.ndarray:
    """Sort entries by their first two rows, which gives the best compression."""
    return entries.take(np.argsort(fingerprints(entries[:2])), axis=1)


def _build_shard_row(shard: int, entries: np.ndarray, counts: np.ndarray) -> pa.Table:
    histogram = pa.StructArray.from_arrays(
        np.unique(counts, return_counts=True), ["count", "kinds"]
    )
    histogram_column = pa.ListArray.from_arrays([0, len(histogram)], histogram)
    return pa.table(
        {
            "shard": np.int32([shard]),
            "content": [pack(entries)],
            "kinds": histogram_column,
        }
    )
