"""Quality filtering with a short-circuiting rule cascade, in pure Spark SQL.

Each rule's cost and rejection rate are profiled on a sample. The rules then run as one expression
in descending order of rejection rate per unit cost, so cheap rules reject most low-quality texts
before expensive rules are evaluated. Rule order affects performance, but not which rows are kept.
"""

import inspect
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.llm.arrays import let
from wattmill.llm.tables import stored, select_texts
from wattmill.llm.text_measures import MEASURES

SAMPLE_ROWS = 1_000

_MIN_SECONDS = 0.005


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate. Each parameter of ``rejects`` must name a measure or ``text``."""

    name: str
    rejects: Callable[..., Column]


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate (``selectivity``) and runtime in seconds (``cost``) on the sample."""

    rule: Rule
    selectivity: float
    cost: float


RULES = (
    Rule("too_short", lambda n_words: n_words < 20),
    Rule(
        "repeated_phrases",
        lambda n_repeat_words, n_words: 100 * n_repeat_words > 30 * n_words,
    ),
    Rule(
        "repeated_lines", lambda n_dup_lines, n_lines: 100 * n_dup_lines > 50 * n_lines
    ),
    Rule("many_symbols", lambda n_symbols, n_words: 100 * n_symbols > 25 * n_words),
    Rule("shouting", lambda n_capitals, word_chars: 100 * n_capitals > 40 * word_chars),
    Rule(
        "odd_word_length",
        lambda word_chars, n_words: ~word_chars.between(2 * n_words, 20 * n_words),
    ),
)


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[RuleProfile]:
    """Profile each rule separately on about ``sample_rows`` random texts, excluding scan time."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = stored(select_texts(docs).sample(fraction, seed=0).repartition(1))

    def profile_predicate(predicate: Column) -> tuple[float, float]:
        selectivity_df = sample.agg(F.avg(F.when(predicate, 1).otherwise(0)))
        start_time = time.perf_counter()
        return selectivity_df.collect()[0][0] or 0.0, time.perf_counter() - start_time

    scan_seconds = min(
        profile_predicate(F.octet_length("text") == 0)[1] for _ in range(2)
    )
    results = [
        (rule, *profile_predicate(rejection_reason([rule]).isNotNull()))
        for rule in rules
    ]
    return [
        RuleProfile(rule, selectivity, max(seconds - scan_seconds, _MIN_SECONDS))
        for rule, selectivity, seconds in results
    ]


def cascade_order(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Sort rules by descending rejection rate per unit cost, breaking ties by lowest cost."""
    ranked = sorted(profiles, key=lambda p: (-p.selectivity / p.cost, p.cost))
    return [profile.rule for profile in ranked]


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    reported: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, the ``reported`` measures, ``rejected_by`` and ``kept`` for each row.

    Reported measures are computed for every text and reused by the rules; the others are computed
    lazily. ``rejected_by`` is the first rule in the cascade to reject the text, so it depends on
    the profiled costs when a text fails several rules.

    Every row is evaluated independently, including duplicates and rows with a null id. A null text
    is treated as empty and is therefore too short. A rule that evaluates to null does not reject
    the row. Other columns are ignored.
    """
    ordered_rules = cascade_order(profile_rules(docs, rules, sample_rows))
    with_measures = select_texts(docs).withColumns(
        {name: _measure(name) for name in reported}
    )
    result = with_measures.select(
        "doc_id",
        *reported,
        rejection_reason(ordered_rules, reported).alias("rejected_by"),
    )
    return result.withColumn("kept", F.col("rejected_by").isNull())


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns and without a shuffle."""
    ordered_rules = cascade_order(profile_rules(docs, rules, sample_rows))
    return docs.filter(rejection_reason(ordered_rules).isNull())


def rejection_reason(rules: Sequence[Rule], precomputed: Sequence[str] = ()) -> Column:
    """Return the name of the first rule that rejects ``text``, reusing the ``precomputed`` columns.

    Other measures are computed on first use and reused by subsequent rules.
    """

    def build_cascade(
        remaining: Sequence[Rule], measures: Mapping[str, Column]
    ) -> Column:
        if not remaining:
            return F.lit(None).cast("string")
        required = inspect.signature(remaining[0].rejects).parameters
        missing = next((name for name in required if name not in measures), None)
        if missing:
            return let(
                _measure(missing),
                lambda value: build_cascade(remaining, {**measures, missing: value}),
            )
        is_rejected = remaining[0].rejects(*[measures[name] for name in required])
        return F.when(is_rejected, remaining[0].name).otherwise(
            build_cascade(remaining[1:], measures)
        )

    return build_cascade(rules, {name: F.col(name) for name in precomputed})


def _measure(name: str) -> Column:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return text if name == "text" else MEASURES[name](text).cast("long")
