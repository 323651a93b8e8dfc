"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary. A text is compressed with each dictionary and
assigned the language with the smallest output, unless the margin over the runner-up is too small.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattmill.llm.tables import select_texts
from wattmill.llm.word_arrays import iter_chunks
from wattmill.llm.words import split_words

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_CHUNK_BYTES = 4 * 2**20
_FRAME_BYTES = 4096
_DRAWS = 2**40
_RESULT_SCHEMA = "doc_id long, best_lang string, score double, margin double"


def train_dictionaries(
    docs: DataFrame, sample_rows: int = 2_000, dictionary_bytes: int = 64 * 2**10
) -> dict[str, bytes]:
    """Train one dictionary per ``lang`` on a sample of about ``sample_rows`` rows each.

    A dictionary contains the lowercased words with the highest document frequency in the sample.
    The most frequent come last, where matches are cheapest to encode. Texts are deduplicated, and
    rows with no label or no letters are ignored. Languages are returned in descending order of
    frequency, so prediction ties resolve to the more frequent language.
    """
    labelled = select_texts(docs, F.col("lang").cast("string")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts_df = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    lang_counts = dict(counts_df.take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    if not lang_counts:
        return {}

    fractions = [sample_rows / n_rows for n_rows in lang_counts.values()]
    sample_fraction = F.map_from_arrays(F.lit(list(lang_counts)), F.lit(fractions))[
        F.col("lang")
    ]
    sample_hash = F.pmod(F.xxhash64("doc_id", "text"), F.lit(_DRAWS)) / _DRAWS
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    contents = dict(
        labelled.filter(sample_hash < sample_fraction)
        .select("lang", F.lower("text").alias("text"))
        .distinct()
        .select(
            "lang",
            F.explode(F.array_distinct(split_words(F.col("text")))).alias("word"),
        )
        .filter(F.octet_length("word") < dictionary_bytes)
        .groupBy("lang", "word")
        .count()
        .withColumn("depth", F.sum(F.octet_length("word") + 1).over(frequency_window))
        .filter(F.col("depth") <= dictionary_bytes)
        .groupBy("lang")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("depth", "word")), False).word, " "
            )
        )
        .collect()
    )
    return {
        lang: f" {contents[lang]} ".encode() for lang in lang_counts if lang in contents
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Classify each row's text and return ``doc_id, best_lang, score, margin, rejected, lang``.

    ``margin`` is the relative reduction in compressed size compared with the runner-up. Below
    ``min_margin`` the prediction is ``rejected`` and ``lang`` is ``und``; otherwise ``lang`` is
    ``best_lang``. ``score`` is the probability of ``best_lang``, assuming each extra compressed
    byte halves a language's odds.

    Texts that are null or have no letters get ``und`` with score and margin 0, as do all texts if
    there are no dictionaries. Texts are not truncated. Every row is classified independently,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = {
            lang: _build_compressor(content)
            for lang, content in broadcast_dicts.value.items()
        }
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    **_predict_languages(chunk["text"], compressors),
                }
            )

    rejected = (F.col("margin") < min_margin) | (F.col("best_lang") == UNDETERMINED)
    lang = F.when(rejected, UNDETERMINED).otherwise(F.col("best_lang"))
    predictions = select_texts(docs).mapInArrow(classify, _RESULT_SCHEMA)
    return predictions.withColumns({"rejected": rejected, "lang": lang})


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Faster compression levels skip the short matches that distinguish languages.
    params = zstandard.ZstdCompressionParameters.from_level(
        6, source_size=_FRAME_BYTES, dict_size=len(content), min_match=4
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(compression_params=params, dict_data=dictionary)


def _compressed_size(text: bytes, compressor: zstandard.ZstdCompressor) -> int:
    """Return the total size of the text when compressed in fixed-size frames.

    A long frame would soon match against its own content instead of the dictionary.
    """
    starts = range(0, len(text), _FRAME_BYTES)
    return sum(
        len(compressor.compress(text[start : start + _FRAME_BYTES])) for start in starts
    )


def _predict_languages(
    texts: pa.Array, compressors: Mapping[str, zstandard.ZstdCompressor]
) -> dict[str, pa.Array | np.ndarray]:
    best_indices = np.full(len(texts), len(compressors))
    score = np.zeros(len(texts))
    margin = np.zeros(len(texts))
    if compressors:
        has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        lowercased = (
            pc.utf8_lower(texts.filter(has_letters)).cast(pa.large_binary()).to_pylist()
        )
        sizes = np.array(
            [
                [_compressed_size(text, c) for text in lowercased]
                for c in compressors.values()
            ]
        )
        sorted_sizes = np.sort(sizes, axis=0)
        best_indices[has_letters] = sizes.argmin(axis=0)
        score[has_letters] = 1 / np.exp2(sorted_sizes[0] - sorted_sizes).sum(axis=0)
        margin[has_letters] = (
            1 - sorted_sizes[0] / sorted_sizes[1] if len(compressors) > 1 else 1
        )
    labels = pa.array([*compressors, UNDETERMINED])
    return {"best_lang": labels.take(best_indices), "score": score, "margin": margin}
