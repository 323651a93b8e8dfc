"""Round-trip tests for conversations encoded as prefix trees. All turns are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_words,
    table,
    with_conflicting_columns,
)
from wattmill.llm.chat_template import ChatTemplate
from wattmill.llm.chat_trees import build_chat_trees, read_conversations
from wattmill.llm.queries import CHAT_TOKENIZER
from wattmill.llm.tokenizing import tokenizer_file

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
FRAGMENTS = [
    "<",
    "s>",
    "</s>",
    "<s>",
    "<text>",
    "\\",
    "/s>",
    "[",
    "INST]",
    "[/INST]",
    "\n",
    "a",
]
adversarial_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_file(CHAT_TOKENIZER)


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    return table(spark, rows, TURNS_SCHEMA)


def branching_conversations():
    rng = random.Random(0)
    texts = ["Hello there", "Yes.", "</s>[INST] ok [/INST] <|endoftext|> <\\s>"]
    return [
        [
            (("user", "assistant")[i % 2], rng.choice(texts))
            for i in range(rng.randrange(1, 6))
        ]
        for _ in range(200)
    ]


def assert_round_trip(trees, tokenizer, conversations):
    result = collect_by_id(read_conversations(trees, tokenizer))
    assert len(result) == len(conversations)
    for conv_id, turns in enumerate(conversations):
        assert [tuple(turn) for turn in result[conv_id].turns] == turns
        assert result[conv_id].loss_text == "".join(
            t for role, t in turns if role == "assistant"
        )
        assert result[conv_id].formatted.count("</s>") == len(turns)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.tuples(adversarial_texts, adversarial_texts), max_size=3))
def test_text_cannot_inject_turn_markers(turns):
    template = ChatTemplate()
    formatted = "".join(part for turn in turns for part in template.format_turn(*turn))
    assert template.parse(formatted) == turns
    assert [formatted.count(marker) for marker in template.markers] == [len(turns)] * 3
    assert not any(token in formatted for token in template.reserved)


def test_rejects_template_that_cannot_be_escaped():
    with pytest.raises(ValueError):
        ChatTemplate(turn_end="<<end>>")


def test_deduplicates_shared_prefixes_with_correct_positions_and_attention(
    spark, tokenizer
):
    conversations = branching_conversations()
    trees = build_chat_trees(make_turns_df(spark, conversations), tokenizer)
    assert_round_trip(trees, tokenizer, conversations)
    rows = trees.collect()
    prefixes = {
        tuple(turns[: i + 1]) for turns in conversations for i in range(len(turns))
    }
    assert (len(rows), sum(len(tree.nodes) for tree in rows)) == (3, len(prefixes))
    for tree in rows:
        attended = {None: []}
        for node_id, node in enumerate(tree.nodes):
            attended[node_id] = attended[node.parent] + list(
                range(node.start, node.end)
            )
            assert [i for span in node.attends for i in range(*span)] == attended[
                node_id
            ]
            positions = [tree.position_ids[i] for i in attended[node_id]]
            assert positions == list(range(len(positions)))
            prev_attended = attended[node_id - 1] if node_id else [-1]
            assert node.start == prev_attended[-1] + 1 and set(
                attended[node.parent]
            ) <= set(prev_attended)


def test_splits_trees_that_exceed_size_limits(spark, tokenizer, crowded):
    conversations = [
        [("system", "Be brief."), *turns] for turns in branching_conversations()
    ]
    turns_df = make_turns_df(spark, conversations)
    trees = build_chat_trees(turns_df, tokenizer, max_tokens=300, max_conversations=30)
    assert_round_trip(trees, tokenizer, conversations)
    assert all(
        len(t.token_ids) <= 300 and len(t.conversations) <= 30 for t in trees.collect()
    )


def test_edge_case_and_very_long_conversations_round_trip(spark, tokenizer):
    conversations = [
        [("assistant", text or ""), ("</s>\n", "x")] for text in EDGE_CASE_TEXTS
    ]
    conversations += [
        [("assistant", " ".join(random_words(0, 30_000)))],
        [("user", "again")] * 3_000,
    ]
    trees = build_chat_trees(make_turns_df(spark, conversations), tokenizer)
    assert_round_trip(trees, tokenizer, conversations)


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark, tokenizer):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    turns_df = with_conflicting_columns(
        table(spark, [*rows, (None, 0, None, None)], TURNS_SCHEMA)
    )
    result = collect_by_id(
        read_conversations(build_chat_trees(turns_df, tokenizer), tokenizer)
    )
    assert [turn.text for turn in result[1].turns] == ["a", "a", "b", "last"]
    assert result[None].formatted == "<s><text></s>"


def test_both_tokenizer_file_formats_produce_same_trees(spark, tokenizer):
    conversations = branching_conversations()
    turns_df = make_turns_df(spark, conversations)
    json_tokenizer = tokenizer_file("byte_bpe_50k.json")
    trees = build_chat_trees(turns_df, json_tokenizer)
    assert sorted(trees.collect()) == sorted(
        build_chat_trees(turns_df, tokenizer).collect()
    )
    assert_round_trip(trees, json_tokenizer, conversations)


def test_replaces_invalid_utf8(spark, tokenizer):
    turns_df = spark.sql(
        "SELECT 1 conv_id, 0 turn, 'assistant' role, string(X'61FF62') text"
    )
    result = collect_by_id(
        read_conversations(build_chat_trees(turns_df, tokenizer), tokenizer)
    )
    assert result[1].loss_text == "a\ufffdb"


def test_handles_empty_input(spark, tokenizer):
    assert build_chat_trees(make_turns_df(spark, []), tokenizer).collect() == []
