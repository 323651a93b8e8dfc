"""Tests that histogram-based packing matches per-piece best-fit-decreasing and preserves all tokens."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_words,
    table,
    with_conflicting_columns,
)
from wattmill.llm.packing import (
    build_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_slots,
)
from wattmill.llm.queries import PACKING_TOKENIZER
from wattmill.llm.tokenizing import (
    ID_TYPE,
    encode_by_word,
    encode_texts,
    tokenizer_file,
)

FRAGMENTS = [
    *"aJİΣé.,!'1 \n\u00a0\u030c\x1c😀",
    "'S",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "The",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))


def loads_by_brute_force(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            bin_loads.remove(best_fit_load)
        bin_loads.append(best_fit_load + length)
    return sorted(bin_loads)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_plan_matches_best_fit_decreasing(lengths):
    bin_loads = Counter()
    for slots in plan_slots(Counter(lengths), 20):
        for piece_index in range(slots.pieces):
            sequence_id, slot_index = divmod(piece_index, slots.per_sequence)
            sequence_id += slots.first_sequence
            assert (
                bin_loads[sequence_id] == slots.first_offset + slot_index * slots.length
            )
            bin_loads[sequence_id] += slots.length
    assert sorted(bin_loads) == list(range(len(bin_loads)))
    assert sorted(bin_loads.values()) == loads_by_brute_force(lengths, 20)


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(plan_slots({length: 10**12 // length for length in range(1, 2049)}, 2048))
        < 20_000
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    cache = {}
    expected = encode_texts(tokenizer, pa.array(texts)).to_pylist()
    for _ in ("learning", "remembering"):
        assert encode_by_word(tokenizer, pa.array(texts), cache).to_pylist() == expected


@pytest.mark.parametrize(
    "name, by_word", [(PACKING_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_documents_round_trip_through_packed_sequences(spark, crowded, name, by_word):
    texts = [" ".join(random_words(seed, seed)) for seed in [*range(40), 8_000]]
    texts += EDGE_CASE_TEXTS + ["a " * 63, "a " * 64] + ["a tie"] * 200
    pieces_df = tokenize_and_split(
        make_docs_df(spark, texts), tokenizer_file(name), 64, 0, by_word
    )
    sequences = build_sequences(pack_pieces(pieces_df, 64)).collect()

    ids_by_piece = {}
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, ID_TYPE).tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            offset += piece.length
            ids_by_piece[piece.doc_id, piece.piece] = ids[piece.offset : offset]
    encode = Tokenizer.from_file(tokenizer_file(name)).encode
    encoded_docs = [
        encode(text or "", add_special_tokens=False).ids + [0] for text in texts
    ]
    assert ids_by_piece == {
        (doc_id, start // 64): ids[start : start + 64]
        for doc_id, ids in enumerate(encoded_docs)
        for start in range(0, len(ids), 64)
    }
    assert sorted(s.length for s in sequences) == loads_by_brute_force(
        map(len, ids_by_piece.values()), 64
    )


def test_null_and_duplicate_ids_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(table(spark, [(None, "a"), (1, "a"), (1, "a")]))
    pieces_df = tokenize_and_split(
        docs_df, tokenizer_file(PACKING_TOKENIZER), 4, 0, by_word=True
    )
    packed_rows = pack_pieces(
        pieces_df.selectExpr("*", "7 AS rank", "7 AS salt"), 4
    ).collect()
    assert sorted((row.sequence_id, row.offset) for row in packed_rows) == [
        (0, 0),
        (0, 2),
        (1, 0),
    ]
    assert {(row.rank, row.salt) for row in packed_rows} == {(7, 7)}


def test_empty_input(spark):
    pieces_df = tokenize_and_split(
        make_docs_df(spark, []), tokenizer_file(PACKING_TOKENIZER), 8, 0
    )
    assert pack_pieces(pieces_df, 8).collect() == []
