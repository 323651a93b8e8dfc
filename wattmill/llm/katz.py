"""An n-gram language model with Katz backoff, trained and applied as partitioned tables.

The probability of a stored n-gram is its Good-Turing discounted count divided by its context's
total. The remaining probability mass is distributed over the other words in proportion to their
lower-order probabilities, using a backoff weight that normalizes the sum to exactly 1.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.llm.balance import salted_join
from wattmill.llm.gram_tables import (
    GramTable,
    GramTableSpec,
    count_ngrams,
    map_with_values,
    with_continuation_sums,
)
from wattmill.llm.tables import stored, temporaries
from wattmill.llm.token_blocks import BOUNDARY, Corpus, get_tokens, get_training_tokens

_Values = TypeVar("_Values", Column, np.ndarray)

# Summed discounted counts of a context's continuations, under that context ("taken") and under
# the same context without its first word ("covered").
_SUM_NAMES = ("taken", "covered")
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_CONSTANTS_SCHEMA = (
    "discounts array<array<double>>, tokens long, distinct long, total long, spare double,"
    " shards int"
)


@dataclass(frozen=True)
class KatzModel:
    """A vocabulary and, in ``grams``, a packed table of n-gram counts for each order.

    ``discounts`` lists each order's discounted counts, starting from a raw count of 1. An n-gram's
    probability is its discounted count divided by its context's total. Unigrams use
    ``unigram_total``, of which ``spare`` is reserved for all out-of-vocabulary words combined.
    """

    vocabulary: DataFrame
    grams: Sequence[GramTable]
    discounts: Sequence[Sequence[float]]
    train_tokens: int
    distinct_tokens: int
    unigram_total: int
    spare: float

    @property
    def tables(self) -> list[DataFrame]:
        """One DataFrame per order, with the ids ``w1, w2, ...`` and ``count`` of each n-gram.

        All but the highest order also include the n-gram's ``total`` and ``backoff`` as a context,
        and the ``taken`` and ``covered`` sums they are derived from.
        """
        tables = []
        count = F.col("count")
        discounted_sum = F.col("taken")
        for ngrams in self.grams[:-1]:
            first_col, *suffix_cols = ngrams.shape.key
            if tables:
                totals = (
                    tables[-1]
                    .select(*ngrams.shape.key[:-1], "total")
                    .toDF(*suffix_cols, "shorter")
                )
                df = salted_join(ngrams.unpacked(), totals, suffix_cols, [first_col])
            else:
                df = ngrams.unpacked().withColumn("shorter", F.lit(self.unigram_total))
            total = (count + (discounted_sum >= count).cast("long")).alias("total")
            backoff = _backoff_weight(
                discounted_sum, total, F.col("covered"), F.col("shorter")
            ).alias("backoff")
            tables.append(
                df.select(first_col, *suffix_cols, count, total, backoff, *_SUM_NAMES)
            )
        return [*tables, self.grams[-1].unpacked()]

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        vocabulary, ngrams, *constants = vars(self).values()
        vocabulary.write.parquet(f"{path}/vocabulary")
        for order, table in enumerate(self.tables, 1):
            table.write.parquet(f"{path}/{order}-grams")
        constants.append(ngrams[0].shape.shards)
        constants_df = vocabulary.sparkSession.createDataFrame(
            [constants], _CONSTANTS_SCHEMA
        )
        constants_df.write.parquet(f"{path}/constants")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load a model written by :meth:`save`."""
        row = spark.read.schema(_CONSTANTS_SCHEMA).parquet(f"{path}/constants").first()
        discounts, *constants, n_shards = row
        ngrams = []
        for length in range(1, len(discounts) + 1):
            spec = GramTableSpec(
                length, n_shards, _SUM_NAMES if length < len(discounts) else ()
            )
            ngrams.append(
                GramTable.of(spark.read.parquet(f"{path}/{length}-grams"), spec, stored)
            )
        return cls(
            spark.read.parquet(f"{path}/vocabulary"), ngrams, discounts, *constants
        )


def good_turing_counts(
    counts_of_counts: Mapping[int, int], discount_cutoff: int
) -> list[float]:
    """Compute Katz's discounted counts for raw counts from 1 to ``discount_cutoff``.

    If sparse or irregular data gives no estimate between 0 and the raw count, subtract 0.5 instead.
    """
    discounted = []
    for count in range(1, discount_cutoff + 1):
        try:
            correction = (
                (discount_cutoff + 1)
                * counts_of_counts.get(discount_cutoff + 1, 0)
                / counts_of_counts.get(1, 0)
            )
            turing_estimate = (
                (count + 1)
                * counts_of_counts.get(count + 1, 0)
                / counts_of_counts.get(count, 0)
            )
            value = (turing_estimate - count * correction) / (1 - correction)
        except ZeroDivisionError:
            value = 0.0
        discounted.append(value if 0 < value < count else count - 0.5)
    return discounted


def train_katz(
    corpus: Corpus, order: int = 3, discount_cutoff: int = 5, min_count: int = 1
) -> KatzModel:
    """Count n-grams up to ``order`` in the corpus's training texts and fit the model.

    Counts above ``discount_cutoff`` are not discounted. If a context would leave no mass for
    backoff, its total is increased by 1. With no training text, every token is unknown and has
    probability 1.

    Nothing is pruned by default. N-grams of two or more words below ``min_count`` still contribute
    to the discounts and their context's total, but get their probability from backoff.
    """
    if min(order, discount_cutoff, min_count) < 1:
        raise ValueError("order, reliable and min_count must be positive")
    unigrams = corpus.vocabulary.select(
        F.col("word_id").alias("w1"), "count", F.lit(1).alias("kinds")
    )
    discounts = [_estimate_discounts(unigrams, discount_cutoff)]
    count = F.col("count")
    freed_mass = F.when(
        count <= discount_cutoff, count - F.lit(discounts[0])[count.cast("int") - 1]
    )
    stats = unigrams.agg(F.count("*"), F.sum(count), F.sum(freed_mass)).first()
    vocab_size, n_tokens, oov_mass = (value or 0 for value in stats)
    total, oov_mass = (n_tokens, oov_mass) if oov_mass else (n_tokens + 1, 1.0)

    tables, n_shards = [], corpus.shards
    blocks = corpus.blocks.select("block", "training", "tokens")
    with temporaries() as materialize_temp:
        ngrams = GramTable.of(
            unigrams,
            GramTableSpec(1, n_shards),
            materialize_temp if order > 1 else stored,
        )
        for length in range(2, order + 1):
            contexts, materialize = ngrams, (
                materialize_temp if length < order else stored
            )
            ngram_fn = partial(_training_grams, length)
            ngrams = count_ngrams(
                blocks,
                ngram_fn,
                GramTableSpec(length, n_shards),
                min_count,
                materialize,
            )
            discounts.append(
                _estimate_discounts(
                    ngrams.rows.select(F.inline("kinds")), discount_cutoff
                )
            )
            terms_fn = partial(_backoff_terms, *discounts[-2:])
            tables.append(
                with_continuation_sums(contexts, ngrams, _SUM_NAMES, terms_fn, stored)
            )
    return KatzModel(
        corpus.vocabulary,
        [*tables, ngrams],
        discounts,
        n_tokens,
        vocab_size,
        total,
        oov_mass,
    )


def score_corpus(model: KatzModel, corpus: Corpus) -> DataFrame:
    """Score every text in a corpus encoded with the model's vocabulary.

    Returns ``doc_id``, ``n_tokens`` (words plus the end token), ``n_known`` (tokens seen in
    training), ``score`` (log10 probability) and ``base_score`` (log10 probability under a unigram
    baseline with add-one smoothing).

    A null or empty text is scored as just the end token, and long texts are not truncated. Every
    row is scored, including duplicates and rows with a null id. Other columns are ignored.
    """
    base_total = model.train_tokens + model.distinct_tokens + 1
    discounts = model.discounts
    unigram_total = model.unigram_total
    oov_mass = model.spare

    def compute_probabilities(values_by_order: Sequence[np.ndarray]) -> np.ndarray:
        """Compute each token's probability with the Katz recursion, from lowest to highest order.

        ``values_by_order`` holds each order's values, indexed by n-gram start position. N-grams
        that cross a boundary are never stored, so the start of a text backs off without penalty.
        """
        counts = values_by_order[0][0]
        probs = (
            np.where(counts, _discounted_counts(discounts[0], counts), oov_mass)
            / unigram_total
        )
        totals = np.full(len(counts) + 1, unigram_total)
        for length, (contexts, ngrams) in enumerate(
            zip(values_by_order, values_by_order[1:]), 1
        ):
            discounted_sums, lower_order_sums = contexts[1:].view(np.float64)
            lower_order_totals = totals[1:]
            totals = contexts[0] + (discounted_sums >= contexts[0])
            probs[length:] *= _backoff_weight(
                discounted_sums, totals, lower_order_sums, lower_order_totals
            )[:-1]
            discounted = _discounted_counts(discounts[length], ngrams[0])
            np.divide(discounted, totals[:-1], out=probs[length:], where=ngrams[0] > 0)
        return probs

    def score_block(
        block: dict, values_by_order: Sequence[np.ndarray]
    ) -> pa.RecordBatch:
        tokens = get_tokens(block)
        counts = values_by_order[0][0]
        per_token = {
            "n_tokens": np.ones(len(tokens), np.int64),
            "n_known": np.sign(counts),
            "base_score": np.log10((counts + 1) / base_total),
            "score": np.log10(compute_probabilities(values_by_order)),
        }
        starts = np.flatnonzero(tokens == BOUNDARY)[:-1] + 1
        sums = {
            name: np.add.reduceat(values, starts) for name, values in per_token.items()
        }
        return pa.record_batch(
            {"doc_id": pa.array(block["doc_ids"], pa.int64())} | sums
        )

    lookups = [
        (ngrams, partial(_all_grams, ngrams.shape.length)) for ngrams in model.grams
    ]
    blocks = corpus.blocks.select("block", "doc_ids", "tokens")
    return map_with_values(
        blocks, lookups, score_block, _SCORE_SCHEMA, corpus.passes, stored
    )


def _backoff_weight(
    discounted_sum: _Values,
    total: _Values,
    lower_order_sum: _Values,
    lower_order_total: _Values,
) -> _Values:
    """Divide a context's leftover probability mass by the lower-order mass of its unseen words."""
    return (1 - discounted_sum / total) / (1 - lower_order_sum / lower_order_total)


def _grams(tokens: np.ndarray, length: int) -> np.ndarray:
    count = max(len(tokens) - length + 1, 0)
    return np.array([tokens[offset : offset + count] for offset in range(length)])


def _all_grams(length: int, block: dict) -> np.ndarray:
    return _grams(get_tokens(block), length)


def _training_grams(length: int, block: dict) -> np.ndarray:
    ngrams = _grams(get_training_tokens(block), length)
    return ngrams.compress((ngrams[1:-1] != BOUNDARY).all(axis=0), axis=1)


def _estimate_discounts(counts: DataFrame, discount_cutoff: int) -> list[float]:
    counts_of_counts = (
        counts.filter(F.col("count") <= discount_cutoff + 1)
        .groupBy("count")
        .sum("kinds")
    )
    return good_turing_counts(dict(counts_of_counts.collect()), discount_cutoff)


def _discounted_counts(discounts: Sequence[float], counts: np.ndarray) -> np.ndarray:
    """Map raw counts to discounted counts, leaving those above the cutoff unchanged."""
    lookup = np.array([0, *discounts])
    return np.where(counts < len(lookup), lookup.take(counts, mode="clip"), counts)


def _backoff_terms(
    shorter: Sequence[float],
    own: Sequence[float],
    counts: np.ndarray,
    suffix_counts: np.ndarray,
) -> list[np.ndarray]:
    return [_discounted_counts(own, counts), _discounted_counts(shorter, suffix_counts)]
