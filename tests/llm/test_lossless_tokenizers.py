"""Tests that a tiktoken rank file and its JSON equivalent give the same token IDs on synthetic text."""

from pathlib import Path

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, random_words
from wattmill.llm.chat_template import ChatTemplate
from wattmill.llm.lossless_tokenizers import get_tokenizer_class
from wattmill.llm.tokenizing import tokenizer_file


def load(name):
    definition = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    return get_tokenizer_class(name)(definition, ChatTemplate().markers)


@pytest.fixture(scope="module")
def ranks():
    return load("byte_bpe_50k.tiktoken")


def test_chunked_encoding_preserves_token_ids(ranks):
    json_tokenizer = load("byte_bpe_50k.json")
    words = random_words(0, 5_000)
    texts = [
        sep.join(words)
        for sep in (" ", "  ", ". \n ", "'s ", "</s> <s>", "<|endoftext|>")
    ]
    for text in texts + [text for text in EDGE_CASE_TEXTS if text is not None]:
        assert ranks.encode(text) == json_tokenizer.encode(text)


@pytest.mark.parametrize("character", [" ", "\n", "a", "語"])
def test_long_single_character_run_round_trips(ranks, character):
    text = character * 1_100_000 + "x"
    assert ranks.decode(ranks.encode(text)) == text
