"""Tokenize text on executors using a ``tokenizers`` library definition file."""

import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wattmill.llm.word_arrays import Words

ID_TYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 680_000
_MAX_CACHED_WORD_BYTES = 64


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer definition so executors don't need a local copy of the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, regardless of its definition."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    """Return the token IDs of each text, without adding special tokens."""
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in texts.to_pylist()
    )
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))


def encode_by_word(
    tokenizer: Tokenizer, texts: pa.Array, cache: dict[str, bytes]
) -> pa.ListArray:
    """Encode texts several times faster than :func:`encode_texts` by encoding each word only once.

    The IDs are identical if the tokenizer splits on whitespace, discards it, and also splits between
    a letter and a punctuation mark. ``cache`` stores each word's token IDs across calls.
    """
    words = Words.of(texts)
    stems, punctuation = _split_trailing_punctuation(words.distinct.cast(pa.string()))
    if (
        tokenizer.normalizer is not None
        and tokenizer.normalizer.normalize_str("A") == "a"
    ):
        stems = pc.if_else(pc.utf8_is_alpha(stems), pc.ascii_lower(stems), stems)
    encoded_parts = [
        _encode_words(tokenizer, part, cache) for part in (stems, punctuation)
    ]
    encoded_words = pc.binary_join_element_wise(*encoded_parts, b"").take(words.codes)
    offsets = (
        np.r_[0, np.cumsum(pc.binary_length(encoded_words).to_numpy())]
        // ID_TYPE.itemsize
    )
    ids = np.frombuffer(encoded_words.buffers()[2] or b"", ID_TYPE, offsets[-1])
    return pa.ListArray.from_arrays(offsets[words.bounds], ids)


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split off a trailing punctuation mark that follows a letter, to improve the cache hit rate."""
    last_char = pc.utf8_slice_codeunits(words, -1)
    follows_letter = pc.ascii_is_alpha(pc.utf8_slice_codeunits(words, -2, -1))
    should_split = pc.and_(
        follows_letter, pc.is_in(last_char, pa.array(list(".,;:!?")))
    )
    stems = pc.if_else(should_split, pc.utf8_slice_codeunits(words, 0, -1), words)
    return stems, pc.if_else(should_split, last_char, "")


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array, cache: dict[str, bytes]
) -> pa.Array:
    """Return the token IDs of each word, packed as bytes."""
    dict_array = words.dictionary_encode()
    distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
    ids = list(map(cache.get, distinct))
    misses = [index for index, cached in enumerate(ids) if cached is None]
    encoding = tokenizer.encode(
        distinct[misses].tolist(), is_pretokenized=True, add_special_tokens=False
    )
    offsets = (
        np.searchsorted(encoding.word_ids, np.arange(len(misses) + 1))
        * ID_TYPE.itemsize
    )
    id_bytes = np.array(encoding.ids, ID_TYPE).tobytes()
    for index, (start, end) in zip(misses, pairwise(offsets.tolist())):
        ids[index] = id_bytes[start:end]
        if len(cache) < _MAX_CACHED_WORDS and end - start <= _MAX_CACHED_WORD_BYTES:
            cache[distinct[index]] = ids[index]
    return pa.array(ids, pa.binary()).take(dict_array.indices)
