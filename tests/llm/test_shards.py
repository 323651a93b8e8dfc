"""Tests that packed key counts and lookups are exact, with or without an intermediate shuffle."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wattmill.llm import shards

KEY = ["first", "second", "third"]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2**63 - 1), st.integers(0, 300))))
def test_pack_unpack_round_trip(columns):
    matrix = np.array(columns, np.int64).reshape(-1, 2).T
    assert shards.unpack(shards.pack(matrix), 2, "<i8").tolist() == matrix.tolist()


@pytest.mark.parametrize("fan_out", [3, 256])
def test_lookup_returns_count_for_every_key(spark, monkeypatch, fan_out):
    monkeypatch.setattr(shards, "FAN_OUT", fan_out)
    keys = [
        np.random.default_rng(n).zipf(2, (3, 50 * n)).astype(np.uint32)
        for n in range(12)
    ]
    blocks_df = spark.range(len(keys), numPartitions=2).toDF("block")
    key_counts = Counter(key for matrix in keys for key in zip(*matrix.tolist()))

    def get_block_keys(block):
        return keys[block["block"]]

    counts_df = shards.count_keys(blocks_df, get_block_keys, KEY, 11, min_count=2)
    assert (
        sum(row["count"] * row.kinds for row in counts_df.collect())
        == key_counts.total()
    )
    results_df = shards.lookup_keys(
        blocks_df, get_block_keys, counts_df.dropna().drop("kinds"), KEY, 11
    )
    for block_id, payloads in shards.with_lookup_results(
        blocks_df, results_df, "answers"
    ).collect():
        expected = [
            key_counts[key] * (key_counts[key] > 1)
            for key in zip(*keys[block_id].tolist())
        ]
        assert shards.decode_lookup_results(
            keys[block_id], payloads, 1, 11
        ).tolist() == [expected]


def test_keys_with_hash_collision_are_counted_separately(spark):
    first_hash, second_hash = shards.partition_ids(
        np.eye(2, dtype=np.uint32), 2**32
    ).tolist()
    key_a, key_b = [second_hash, 0], [0, first_hash]
    keys = np.array([key_a, key_b, key_a, key_a, key_b], np.uint32).T
    assert len(set(shards.partition_ids(keys, 2**32))) == 1

    blocks_df = spark.range(1).toDF("block")
    counts_df = shards.count_keys(blocks_df, lambda _: keys, KEY[:2], 3).drop("kinds")
    results_df = shards.lookup_keys(blocks_df, lambda _: keys, counts_df, KEY[:2], 3)
    payloads = (
        shards.with_lookup_results(blocks_df, results_df, "answers").first().answers
    )
    assert shards.decode_lookup_results(keys, payloads, 1, 3).tolist() == [
        [3, 2, 3, 3, 2]
    ]


@pytest.mark.parametrize("size", [0, 1, 50_000])
def test_find_indices_locates_fingerprints(size):
    rng = np.random.default_rng(size)
    fingerprints = rng.permutation(2 * size + 5).astype(np.uint64) << 32
    known = fingerprints[:size]
    queries = rng.choice(fingerprints, 3 * len(fingerprints))
    index_by_value = {value: index for index, value in enumerate(known.tolist())}
    assert shards.find_indices(known, queries).tolist() == [
        index_by_value.get(v, -1) for v in queries.tolist()
    ]


def test_shard_processes_lookup_requests_in_batches(spark, monkeypatch):
    monkeypatch.setattr(shards, "_ASKED_BYTES", 50)
    blocks_df = spark.range(9, numPartitions=1).toDF("block")
    lookup_df = spark.range(40).selectExpr("id AS first", "id + 1 AS value")

    def get_block_keys(block):
        return np.arange(block["block"] * 7, dtype=np.uint32)[None]

    results_df = shards.lookup_keys(blocks_df, get_block_keys, lookup_df, KEY[:1], 2)
    for block in shards.with_lookup_results(blocks_df, results_df, "answers").collect():
        keys = get_block_keys(block)
        values = shards.decode_lookup_results(keys, block.answers, 1, 2)
        assert values.tolist() == np.where(keys < 40, keys + 1, 0).tolist()
