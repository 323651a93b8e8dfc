"""Distributed counting and lookup of small integer keys, batched into few shuffle rows.

With one row per n-gram, Spark's per-row overhead would exceed the actual work. Instead, each corpus
block deduplicates its keys and sends one compressed payload to each shard. Keys are hash-partitioned
on all their columns, so even a hot key adds only one entry per block to its shard.

With very many shards the payloads would become tiny, so the shuffle runs in multiple hops. Blocks
partition by shard range, and the payloads of many blocks are merged into relay blocks, which are
partitioned again like any other block. Total work is O(corpus size * log(shards)).

Keys are stored as uint32 matrices with one row per key column.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.llm.tables import Materializer, stored
from wattmill.llm.word_arrays import iter_chunks, splitmix64

KeyExtractor = Callable[[dict], np.ndarray]

# Maximum number of payloads emitted per block or relay block.
FAN_OUT = 256

_MULTIPLIER = 1_640_531_527
_ODD_FACTOR = np.uint64(0xD6E8FEB86659FD93)
# Approximate size of the lookup request payloads that a shard unpacks at a time.
_ASKED_BYTES = 8 * 2**20
_PARCELS = "block long, shard int, content binary"
_PARCEL_COLUMNS = ["block", "shard", "content"]


def pack(matrix: np.ndarray) -> bytes:
    """Compress a matrix of unsigned integers by byte plane, so small values take little space.

    The header stores each row's byte width. Rows that need all eight bytes, such as floating-point
    bit patterns, are not split, so the compressor can still match repeated values.
    """
    matrix = np.ascontiguousarray(matrix, matrix.dtype.newbyteorder("<"))
    widths = [
        max(1, (row_max.bit_length() + 7) // 8)
        for row_max in matrix.max(1, initial=0).tolist()
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        sum(widths) * matrix.shape[1]
    )
    parts = [bytes(widths)]
    for plane in _byte_planes(matrix, widths):
        parts.append(compressor.compress(plane.copy()))
        parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, compressor.flush()])


def unpack(payload: bytes, rows: int, dtype: str = "<u4") -> np.ndarray:
    """Decompress a matrix serialized by :func:`pack`."""
    widths = payload[:rows]
    buffer = np.frombuffer(zstandard.decompress(payload[rows:]), np.uint8)
    matrix = np.zeros((rows, len(buffer) // sum(widths)), dtype)
    for plane in _byte_planes(matrix, widths):
        plane[:], buffer = buffer[: len(plane)], buffer[len(plane) :]
    return matrix


def _byte_planes(matrix: np.ndarray, widths: Iterable[int]) -> Iterator[np.ndarray]:
    for row, width in zip(matrix.view(np.uint8), widths):
        yield from (
            [row] if width == 8 else (row[i :: matrix.itemsize] for i in range(width))
        )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting one at a time because each may be large."""
    for batch in batches:
        for i in range(len(batch)):
            yield from batch.slice(i, 1).to_pylist()


def partition_by_shard(
    blocks: DataFrame,
    extract_entries: KeyExtractor,
    length: int,
    values: int,
    shards: int,
    materialize: Materializer = stored,
    hop: int = 1,
) -> DataFrame:
    """Hash-partition the entries of all blocks into per-shard payloads.

    Each entry matrix has ``length`` key rows followed by ``values`` value rows.
    """
    num_ranges = _num_shard_ranges(shards, hop)

    def partition_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            entries = extract_entries(block)
            shard_ids = partition_ids(entries[:length], num_ranges)
            if (shard_ids[1:] < shard_ids[:-1]).any():
                order = np.argsort(shard_ids, kind="stable")
                entries = entries.take(order, axis=1)
                shard_ids = shard_ids.take(order)
            yield _pack_by_shard(block["block"], entries, shard_ids)

    def extract_relay_entries(relay: dict) -> np.ndarray:
        return concat_payloads(relay["contents"], length + values, "<i8")

    payloads = blocks.mapInArrow(partition_blocks, _PARCELS)
    if num_ranges == shards:
        return payloads
    relays = materialize(_merge_into_relay_blocks(payloads, shards / num_ranges))
    return partition_by_shard(
        relays, extract_relay_entries, length, values, shards, materialize, hop + 1
    )


def counted(keys: np.ndarray) -> np.ndarray:
    """Run-length encode keys in :func:`_argsort_by_hash` order, appending the counts as a row."""
    keys = keys.take(_argsort_by_hash(keys), axis=1)
    starts = np.flatnonzero(_run_start_mask(keys))
    run_lengths = np.diff(starts, append=keys.shape[1]).astype(np.uint32)
    return np.vstack([keys.take(starts, axis=1), run_lengths])


def merge_counts(payloads: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge a shard's partial counts into its distinct keys, sorted ascending, and their totals."""
    entries = concat_payloads(payloads["content"].to_pylist(), length + 1)
    for row in reversed(range(length)):
        entries = entries.take(_stable_argsort(entries[row]), axis=1)
    starts = np.flatnonzero(_run_start_mask(entries[:-1]))
    return entries[:-1].take(starts, axis=1), np.add.reduceat(
        entries[-1].astype(np.int64), starts
    )


def count_keys(
    blocks: DataFrame,
    extract_keys: KeyExtractor,
    key: Sequence[str],
    shards: int,
    min_count: int = 1,
) -> DataFrame:
    """Count keys across all blocks, returning the ``key`` columns, ``count`` and ``kinds``.

    Each key with at least ``min_count`` occurrences gets a row with ``kinds`` set to 1. Rarer keys
    are aggregated into null-key rows, where ``kinds`` is the number of distinct keys with that
    count. For pre-aggregated blocks, ``extract_keys`` returns the counts as an extra row.
    """

    def extract_partial_counts(block: dict) -> np.ndarray:
        keys = extract_keys(block)
        return counted(keys) if len(keys) == len(key) else keys

    def aggregate_shard(payloads: pa.Table) -> pa.Table:
        distinct_keys, counts = merge_counts(payloads, len(key))
        is_frequent = counts >= min_count
        columns = dict(zip(key, distinct_keys[:, is_frequent].astype(np.int64)))
        frequent = pa.table(
            columns
            | {"count": counts[is_frequent], "kinds": np.ones_like(counts[is_frequent])}
        )
        rare = pa.table(
            list(np.unique(counts[~is_frequent], return_counts=True)),
            ["count", "kinds"],
        )
        return pa.concat_tables([frequent, rare], promote_options="default")

    partial_counts = partition_by_shard(
        blocks, extract_partial_counts, len(key), 1, shards
    )
    schema = ", ".join(f"{name} long" for name in [*key, "count", "kinds"])
    return partial_counts.groupBy("shard").applyInArrow(aggregate_shard, schema)


def lookup_keys(
    blocks: DataFrame,
    extract_keys: KeyExtractor,
    table: DataFrame,
    key: Sequence[str],
    shards: int,
) -> DataFrame:
    """Look up each block's keys in ``table`` and return the non-key columns as result payloads.

    Values must be non-negative integers. Join the results to the blocks with
    :func:`with_lookup_results`, and decode them with :func:`decode_lookup_results`.
    """
    value_columns = [name for name in table.columns if name not in key]

    def extract_entries(rows: pa.Table) -> np.ndarray:
        return np.array([rows[name] for name in [*key, *value_columns]], np.int64)

    sharded_table = table.withColumn("shard", shard_column(key, shards))
    return lookup_in_shards(
        blocks,
        extract_keys,
        sharded_table,
        extract_entries,
        len(key),
        len(value_columns),
        shards,
    )


def lookup_in_shards(
    blocks: DataFrame,
    extract_keys: KeyExtractor,
    table: DataFrame,
    extract_entries: Callable[[pa.Table], np.ndarray],
    length: int,
    values: int,
    shards: int,
    materialize: Materializer = stored,
    hop: int = 1,
) -> DataFrame:
    """Like :func:`lookup_keys`, for a table that already has a ``shard`` column.

    ``extract_entries`` converts the rows of one shard into an entry matrix.
    """
    num_ranges = _num_shard_ranges(shards, hop)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            keys = extract_keys(block)
            keys = keys.take(_argsort_by_hash(keys), axis=1)
            query_keys = keys.compress(_run_start_mask(keys), axis=1)
            yield _pack_by_shard(
                block["block"], query_keys, partition_ids(query_keys, num_ranges)
            )

    def probe_shard(payloads: pa.Table, rows: pa.Table) -> pa.Table:
        entries = extract_entries(rows)
        build_keys = fingerprints(entries[:length])
        build_values = np.pad(entries[length:], [(0, 0), (0, 1)])
        del entries
        packed = []
        for chunk in iter_chunks(
            payloads.combine_chunks().to_batches(), _ASKED_BYTES, ["content"]
        ):
            probe_keys = [
                fingerprints(unpack(payload.as_py(), length))
                for payload in chunk["content"]
            ]
            indices = find_indices(build_keys, np.concatenate(probe_keys))
            ends = np.cumsum([len(keys) for keys in probe_keys])
            packed += [
                pack(build_values.take(part, axis=1))
                for part in np.split(indices, ends[:-1])
            ]
        results = pa.array(packed, pa.binary())
        return payloads.select(["block", "shard"]).append_column("content", results)

    def extract_relay_keys(relay: dict) -> np.ndarray:
        return concat_payloads(relay["contents"], length)

    def split_relay_results(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for relay in iter_rows(batches):
            query_keys = [unpack(payload, length) for payload in relay["contents"]]
            results = decode_lookup_results(
                np.hstack(query_keys), relay["answers"], values, shards
            )
            parts = np.hsplit(
                results, np.cumsum([keys.shape[1] for keys in query_keys])[:-1]
            )
            shard_ids = np.full(len(parts), relay["shard"], np.int32)
            packed = list(map(pack, parts))
            yield pa.record_batch(
                [relay["senders"], shard_ids, packed], _PARCEL_COLUMNS
            )

    requests = blocks.mapInArrow(build_requests, _PARCELS)
    if num_ranges == shards:
        return (
            requests.groupBy("shard")
            .cogroup(table.groupBy("shard"))
            .applyInArrow(probe_shard, _PARCELS)
        )
    relays = materialize(_merge_into_relay_blocks(requests, shards / num_ranges))
    relay_results = lookup_in_shards(
        relays,
        extract_relay_keys,
        table,
        extract_entries,
        length,
        values,
        shards,
        materialize,
        hop + 1,
    )
    return with_lookup_results(
        relays, materialize(relay_results), "answers"
    ).mapInArrow(split_relay_results, _PARCELS)


def with_lookup_results(blocks: DataFrame, results: DataFrame, name: str) -> DataFrame:
    """Add a column ``name`` with each block's result payloads, at most one per shard."""
    payloads = F.sort_array(F.collect_list(F.struct("shard", "content")))["content"]
    return blocks.join(
        results.groupBy("block").agg(payloads.alias(name)), "block", "left"
    )


def decode_lookup_results(
    keys: np.ndarray, payloads: list | None, values: int, shards: int
) -> np.ndarray:
    """Return a matrix with one row per value column and one entry per key; missing keys get 0."""
    if len(payloads or []) > shards:
        raise ValueError("a block gets at most one parcel of answers from each shard")
    order = _argsort_by_hash(keys)
    request_indices = np.empty(len(order), np.int32)
    request_indices[order] = (
        np.cumsum(_run_start_mask(keys.take(order, axis=1)), dtype=np.int32) - 1
    )
    return concat_payloads(payloads or [], values, "<i8").take(request_indices, axis=1)


def _num_shard_ranges(shards: int, hop: int) -> int:
    """Return the number of shard ranges that keys are partitioned into at the given hop."""
    return min(shards, FAN_OUT**hop)


def _merge_into_relay_blocks(payloads: DataFrame, shards_per_range: float) -> DataFrame:
    """Merge each shard range's payloads into roughly shard-sized relays with new ``block`` ids."""
    salt = F.pmod(F.xxhash64("block"), F.lit(ceil(shards_per_range)))
    grouped = payloads.groupBy("shard", salt).agg(
        F.collect_list(F.struct("*")).alias("parcels")
    )
    columns = ["shard", "parcels.block AS senders", "parcels.content AS contents"]
    return grouped.selectExpr("monotonically_increasing_id() AS block", *columns)


def concat_payloads(
    payloads: Iterable[bytes], rows: int, dtype: str = "<u4"
) -> np.ndarray:
    """Unpack payloads and concatenate their matrices column-wise."""
    matrices = [unpack(payload, rows, dtype) for payload in payloads]
    return (
        matrices[0]
        if len(matrices) == 1
        else np.hstack([np.empty((rows, 0), dtype), *matrices])
    )


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """Return a 64-bit fingerprint per key: the key itself for up to two columns, else a hash."""
    result = keys[0].astype(np.uint64)
    for i, column in enumerate(keys[1:]):
        result = (splitmix64(result) if i else result << 32) ^ column.astype(np.uint32)
    return result


def find_indices(build_keys: np.ndarray, probe_keys: np.ndarray) -> np.ndarray:
    """Return the index in ``build_keys`` of each fingerprint in ``probe_keys``, or -1 if missing.

    Uses a vectorized hash table, which takes half the time of a pandas index. Collisions are
    resolved by recursively rehashing the colliding fingerprints.
    """
    if not len(build_keys) or not len(probe_keys):
        return np.full(len(probe_keys), -1, np.int32)
    build_keys, probe_keys, bits = (
        build_keys * _ODD_FACTOR,
        probe_keys * _ODD_FACTOR,
        len(build_keys).bit_length(),
    )
    slots = (build_keys >> (64 - bits)).view(np.int64)
    build_indices = np.arange(len(build_keys), dtype=np.int32)
    hash_table = np.full(2**bits, -1, np.int32)
    hash_table[slots] = build_indices
    evicted = np.flatnonzero(hash_table.take(slots) != build_indices)
    indices = hash_table.take((probe_keys >> (64 - bits)).view(np.int64))
    collisions = np.flatnonzero(
        (build_keys.take(indices) != probe_keys) & (indices >= 0)
    )
    indices[collisions] = np.append(evicted, -1).take(
        find_indices(build_keys.take(evicted), probe_keys.take(collisions))
    )
    return indices


def find_key_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one key per run of consecutive equal keys, and the run index of each input key."""
    is_run_start = _run_start_mask(keys)
    return keys.compress(is_run_start, axis=1), np.cumsum(is_run_start) - 1


def shard_column(key: Sequence[str], shards: int) -> Column:
    """Return an expression for a row's shard id, using the same hash as :func:`partition_ids`."""
    key_hash = (
        sum(F.col(name) * _hash_coefficient(i) % 2**32 for i, name in enumerate(key))
        % 2**32
    )
    return F.shiftright(key_hash * shards, 32).cast("int")


def partition_ids(keys: np.ndarray, num_partitions: int) -> np.ndarray:
    """Assign each key to one of ``num_partitions`` equal hash ranges.

    A coarser partition corresponds to a contiguous range of finer partitions.
    """
    scaled_hashes = np.multiply(_hash_keys(keys), num_partitions, dtype=np.int64)
    scaled_hashes >>= 32
    return scaled_hashes.astype(np.min_scalar_type(num_partitions))


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    columns = keys.astype(np.uint32, copy=False)
    return sum(
        column * np.uint32(_hash_coefficient(i)) for i, column in enumerate(columns)
    )


def _hash_coefficient(place: int) -> int:
    return pow(_MULTIPLIER, place + 1, 2**31)


def _argsort_by_hash(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort by hash, which groups equal keys into runs and orders them by shard.

    Keys with colliding hashes are rare, but may interleave. Such a key forms several runs, each of
    which is counted or looked up like any other.
    """
    return _stable_argsort(_hash_keys(keys))


def _stable_argsort(numbers: np.ndarray) -> np.ndarray:
    """Return a stable argsort of 32-bit integers.

    Sorting packed (value, index) pairs is much faster than calling ``argsort``.
    """
    packed = np.left_shift(numbers, 32, dtype=np.uint64)
    packed |= np.arange(len(packed), dtype=np.uint32)
    packed.sort()
    packed &= 2**32 - 1
    return packed.view(np.int64)


def _run_start_mask(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that differ from the previous key."""
    is_run_start = np.ones(keys.shape[1], bool)
    np.any(keys[:, 1:] != keys[:, :-1], axis=0, out=is_run_start[1:])
    return is_run_start


def _pack_by_shard(block: int, matrix: np.ndarray, shard: np.ndarray) -> pa.RecordBatch:
    """Pack entries into one payload per shard. Entries must already be sorted by ``shard``."""
    starts = np.flatnonzero(_run_start_mask(shard[None]))
    payloads = [pack(entries) for entries in np.hsplit(matrix, starts)[1:]]
    block_ids = np.full(len(starts), block, np.int64)
    columns = [
        block_ids,
        shard[starts].astype(np.int32),
        pa.array(payloads, pa.binary()),
    ]
    return pa.record_batch(columns, _PARCEL_COLUMNS)
