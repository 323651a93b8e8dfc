"""Tokenizers that round-trip text exactly and encode each template marker as one special token."""

import base64
import re
from collections.abc import Sequence
from typing import Protocol

import tiktoken

from wattmill.llm.tokenizing import load_tokenizer

# The byte-level BPE pre-tokenization pattern, and the special token whose id follows the last rank.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_END_OF_TEXT = "<|endoftext|>"

_PIECE_CHARS = 4096
_PIECE_PATTERN = re.compile(
    rf".{{1,{_PIECE_CHARS}}}+\Z|.{{1,{_PIECE_CHARS}}}(?<=\S)(?= )|.{{{_PIECE_CHARS}}}",
    re.DOTALL,
)


class LosslessTokenizer(Protocol):
    """A tokenizer built from the contents of a definition file and a list of template markers.

    ``reserved`` lists the tokenizer's built-in special tokens.
    """

    reserved: Sequence[str]

    def encode(self, text: str) -> list[int]:
        """Encode text as token ids."""

    def decode(self, ids: list[int]) -> str:
        """Decode token ids to text, preserving markers."""


class JsonTokenizer:
    """A tokenizer loaded from a JSON definition for the ``tokenizers`` library."""

    def __init__(self, definition: str, markers: Sequence[str]):
        self._tokenizer = load_tokenizer(definition)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.reserved = [token.content for token in added_tokens if token.special]
        self._tokenizer.add_special_tokens(list(markers))

    def encode(self, text: str) -> list[int]:
        """Encode text as token ids."""
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def decode(self, ids: list[int]) -> str:
        """Decode token ids to text, preserving markers."""
        return self._tokenizer.decode(ids, skip_special_tokens=False)


class RankTokenizer:
    """A tokenizer loaded from a ``tiktoken`` rank file.

    Encodes about four times as fast as :class:`JsonTokenizer`.
    """

    reserved = (_END_OF_TEXT,)

    def __init__(self, definition: str, markers: Sequence[str]):
        entries = map(str.split, definition.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        special_tokens = dict.fromkeys([*self.reserved, *markers])
        self._special = {
            text: token_id
            for token_id, text in enumerate(special_tokens, max(ranks.values()) + 1)
        }
        self._at_special = re.compile(f"({'|'.join(map(re.escape, special_tokens))})")
        self._encoding = tiktoken.Encoding(
            "ranks",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self._special,
        )

    def encode(self, text: str) -> list[int]:
        """Encode text as token ids.

        A very long word or whitespace run would overflow tiktoken's stack, so the text is encoded
        in bounded chunks. Chunks end at a word boundary where possible, which preserves the ids.
        """
        ids = []
        for part in self._at_special.split(text):
            if part in self._special:
                ids.append(self._special[part])
            else:
                for chunk in _PIECE_PATTERN.findall(part):
                    ids += self._encoding.encode_ordinary(chunk)
        return ids

    def decode(self, ids: list[int]) -> str:
        """Decode token ids to text, preserving markers."""
        return self._encoding.decode(ids)


def get_tokenizer_class(path: str) -> type[LosslessTokenizer]:
    """Return the tokenizer class for a file, based on its extension."""
    return RankTokenizer if str(path).endswith(".tiktoken") else JsonTokenizer
