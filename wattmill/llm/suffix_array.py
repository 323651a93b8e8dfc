"""Distributed suffix array construction and longest previous factor (LPF) search.

The input has columns ``doc_id, place, symbol``, where ``place`` is the position in the document and
symbols are non-negative. Consecutive positions in a document form a segment, and a suffix extends
to the end of its segment. "Earlier" refers to ordering by ``(doc_id, place)``.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattmill.llm.arrays import common_prefix_length
from wattmill.llm.balance import salted_join, with_row_numbers
from wattmill.llm.tables import stored

BLOCK_ROWS = 2**15

_UNLIMITED = 2**31 - 1
_MATCH_COLUMNS = ("doc_id", "place", "length", "source_id", "source_place")


def longest_earlier_matches(
    symbols: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the ``length`` of the longest substring at each position that also starts earlier.

    If the length is non-zero, ``source_id`` and ``source_place`` identify one earlier occurrence.
    """
    symbols = stored(_with_segment_bounds(symbols))
    suffixes = rank_suffixes(symbols)
    is_first = F.col("first") == F.struct("doc_id", "place")
    duplicates = suffixes.where(~is_first).select(
        "doc_id", "place", F.col("end") - F.col("place"), "first.doc_id", "first.place"
    )
    suffix_array, num_suffixes = with_row_numbers(
        suffixes.where(is_first).drop("first"), "names"
    )
    return _find_best_earlier_matches(
        _with_lcp(suffix_array, symbols), num_suffixes, block_rows
    ).union(duplicates)


def _with_segment_bounds(symbols: DataFrame) -> DataFrame:
    """Add each position's segment ``end`` and the previous symbol in the segment (``before``)."""
    segment_id = F.col("place") - F.row_number().over(
        Window.partitionBy("doc_id").orderBy("place")
    )
    segment_window = Window.partitionBy("doc_id", "gaps")
    return symbols.withColumn("gaps", segment_id).select(
        "doc_id",
        "place",
        "symbol",
        (F.max("place").over(segment_window) + 1).alias("end"),
        F.lag("symbol").over(segment_window.orderBy("place")).alias("before"),
    )


def rank_suffixes(symbols: DataFrame) -> DataFrame:
    """Rank suffixes by prefix doubling, adding the rank array ``names`` as their sort key.

    ``names[i]`` is the rank of the first ``2**i`` symbols, computed by sorting the rank pairs of
    their two halves. A suffix is resolved once it is unique or ranked over its full length;
    ``first`` is then the earliest identical suffix. A segment drops out of the iteration once all
    its suffixes are resolved.
    """
    segment_window = Window.partitionBy("doc_id", "end")
    suffix_length = F.col("end") - F.col("place")
    is_resolved = F.col("settled_at").isNotNull()

    def with_rank_pairs(df: DataFrame, width: int) -> DataFrame:
        next_rank = F.lead("name", width, -1).over(segment_window.orderBy("place"))
        return stored(
            df.withColumns(
                {"next": next_rank, "done": F.min(is_resolved).over(segment_window)}
            )
        )

    # The initial rank also encodes whether the segment continues, saving a pass for segment ends.
    initial_columns = {
        "name": 2 * F.col("symbol") + (suffix_length > 1).cast("long"),
        "names": F.array(F.col("symbol").cast("long")),
        "settled_at": F.lit(None).cast("int"),
    }
    active, width, resolved_dfs = (
        with_rank_pairs(symbols.withColumns(initial_columns).drop("symbol"), 1),
        1,
        [],
    )
    while not resolved_dfs or not active.isEmpty():
        width *= 2
        groups = stored(
            active.groupBy("name", "next")
            .agg(
                F.count("*").alias("size"),
                F.min(F.struct("doc_id", "place")).alias("first"),
            )
            .orderBy("name", "next")
            .withColumn("new_name", F.monotonically_increasing_id())
        )
        extended_ranks = F.array_append("names", F.col("new_name"))
        can_resolve = (F.col("size") == 1) | (suffix_length <= width)
        reranked = salted_join(
            active, groups, ["name", "next"], ["doc_id", "place"]
        ).withColumns(
            {
                "name": F.col("new_name"),
                "names": F.when(is_resolved, F.col("names")).otherwise(extended_ranks),
                "settled_at": F.coalesce("settled_at", F.when(can_resolve, width)),
            }
        )
        rank_pairs = with_rank_pairs(reranked.drop("new_name", "size"), width)
        resolved_dfs.append(rank_pairs.where(F.col("settled_at") == width))
        active = rank_pairs.where(~F.col("done")).drop("first")
    suffixes = reduce(DataFrame.unionByName, resolved_dfs)
    return suffixes.select("doc_id", "place", "end", "before", "names", "first")


def _with_lcp(suffix_array: DataFrame, symbols: DataFrame) -> DataFrame:
    """Add ``lcp``, the longest common prefix length of each suffix and its predecessor in the array.

    If both are preceded by the same symbol, the LCP is one less than at the previous text position.
    Only the remaining (irreducible) pairs are compared, up to a bound given by their ranks, for a
    total of O(n log n) symbols (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    ordered_symbols = F.sort_array(F.collect_list(F.struct("place", "symbol")))[
        "symbol"
    ]
    segments = symbols.groupBy("doc_id", "end").agg(ordered_symbols.alias("symbols"))
    predecessors = suffix_array.select(
        (F.col("row_no") + 1).alias("row_no"), F.struct("*").alias("above")
    )
    shared_levels = F.coalesce(
        common_prefix_length(F.col("names"), F.col("above.names")), F.lit(0)
    )
    max_lcp = F.expr(
        "least(shiftleft(1L, levels), end - place, above.end - above.place)"
    )
    needs_comparison = (F.col("levels") > 0) & ~F.coalesce(
        F.expr("before = above.before"), F.lit(False)
    )
    adjacent_pairs = stored(
        suffix_array.join(predecessors, "row_no", "left")
        .withColumn("levels", shared_levels)
        .withColumn("reach", F.when(needs_comparison, max_lcp.cast("int")))
        .withColumn("above", F.col("above").dropFields("names"))
        .drop("names")
    )

    sides = [
        F.struct(f"{side}doc_id", f"{side}place", f"{side}end")
        for side in ("", "above.")
    ]
    prefix = F.slice("symbols", F.col("place") - F.col("end"), F.col("reach"))
    irreducible_lcps = (
        adjacent_pairs.where(F.col("reach").isNotNull())
        .select("row_no", "reach", F.inline(F.array(*sides)))
        .join(segments, ["doc_id", "end"])
        .groupBy("row_no")
        .agg(F.collect_list(prefix).alias("pair"))
        .select(
            "row_no",
            common_prefix_length(F.col("pair")[0], F.col("pair")[1]).alias("lcp"),
        )
    )
    known_end = F.col("place") + F.when(F.col("levels") == 0, 0).otherwise(F.col("lcp"))
    match_end = F.last(known_end, True).over(
        Window.partitionBy("doc_id").orderBy("place")
    )
    return adjacent_pairs.join(irreducible_lcps, "row_no", "left").select(
        "row_no", "doc_id", "place", (match_end - F.col("place")).alias("lcp")
    )


def _find_best_earlier_matches(
    suffix_array: DataFrame, num_suffixes: int, block_rows: int
) -> DataFrame:
    """Find each suffix's deepest enclosing LCP interval that contains an earlier suffix.

    Blocks of the array are searched independently. The few suffixes whose intervals cross a block
    boundary are searched again in progressively larger blocks.
    """
    no_match_columns = {
        "length": F.lit(0),
        "source_id": F.col("doc_id"),
        "source_place": F.col("place"),
    }
    pending = suffix_array.withColumns(no_match_columns | {"open": F.lit(True)})
    width, resolved_dfs = block_rows, []
    while True:
        blocks = pending.groupBy(F.expr(f"row_no div {width}"))
        matches = stored(
            blocks.applyInPandas(_search_block, pending.schema.toNullable())
        )
        if width >= num_suffixes:
            return reduce(DataFrame.union, resolved_dfs, matches).select(
                *_MATCH_COLUMNS
            )
        resolved_dfs.append(matches.where(~F.col("open")))
        pending = matches.where("open")
        width = width * max(2, block_rows // 32)


def _search_block(block: pd.DataFrame) -> pd.DataFrame:
    """Update each suffix's best match using the nearest earlier suffix on each side in the block."""
    block = block.sort_values("row_no", ignore_index=True)
    block["open"] = False
    next_lcp = block["lcp"].shift(-1, fill_value=_UNLIMITED)
    for rows, lcps in (
        (block.index, block["lcp"]),
        (block.index[::-1], next_lcp[::-1]),
    ):
        doc_ids, positions = (
            block[name].to_numpy()[rows] for name in ("doc_id", "place")
        )
        nearest, match_lengths = _nearest_earlier(
            list(zip(doc_ids.tolist(), positions.tolist())), list(lcps)
        )
        is_longer = (nearest >= 0) & (match_lengths > block["length"].to_numpy()[rows])
        block.loc[rows[is_longer], "length"] = match_lengths[is_longer]
        block.loc[rows[is_longer], "source_id"] = doc_ids[nearest[is_longer]]
        block.loc[rows[is_longer], "source_place"] = positions[nearest[is_longer]]
        block.loc[rows[(nearest < 0) & (match_lengths > 0)], "open"] = True
    # The LCP of two consecutive unresolved (open) suffixes is the minimum LCP between them.
    block["lcp"] = (
        block["lcp"].groupby(block["open"].shift(fill_value=False).cumsum()).cummin()
    )
    return block


def _nearest_earlier(
    starts: list[tuple], lcps: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each suffix's nearest predecessor with an earlier start, and their LCP.

    If the list has none, the index is -1 and the length is the LCP across the list boundary.
    """
    nearest, match_lengths = [], []
    for index, (start, length) in enumerate(zip(starts, lcps)):
        candidate = index - 1
        while candidate >= 0 and starts[candidate] > start:
            length = min(length, match_lengths[candidate])
            candidate = nearest[candidate]
        nearest.append(candidate)
        match_lengths.append(length)
    return np.array(nearest), np.array(match_lengths, np.int32)
