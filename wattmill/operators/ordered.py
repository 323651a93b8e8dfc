"""Running totals, version history and pagination over ordered groups of any size.

Regular groups each use a single window partition. Hot groups are range-partitioned into blocks, the
same window is applied to each block, and one summary row per block propagates results across blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattmill.operators.skew import assign_range_blocks, split_hot_groups
from wattmill.scratch import checkpoint_dataframe

# Pages ending within _SHALLOW_PAGE_ROWS are merged from the top rows of at most _PAGE_TASKS tasks.
_SHALLOW_PAGE_ROWS = 20_000
_PAGE_TASKS = 1_000


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _sum_before(amount: Column | str, window: WindowSpec) -> Column:
    return F.coalesce(F.sum(amount).over(_preceding_frame(window)), F.lit(0))


def _block_window(group_cols: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*[f"block.{name}" for name in group_cols]).orderBy(
        "block.number"
    )


def running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    *amount_cols: str,
) -> DataFrame:
    """Add ``<amount>_before``, the sum over the group's preceding rows, and ``<amount>_total``.

    ``order`` must be unique within each group.
    """

    def build_totals(window: WindowSpec) -> dict[str, Column]:
        return {f"{name}_before": _sum_before(name, window) for name in amount_cols} | {
            f"{name}_total": F.sum(name).over(_unbounded_frame(window))
            for name in amount_cols
        }

    regular_rows, hot_rows = split_hot_groups(checkpoint_dataframe(rows), group_cols)
    result = regular_rows.withColumns(
        build_totals(Window.partitionBy(*group_cols).orderBy(*order))
    )
    if hot_rows is None:
        return result

    blocks = assign_range_blocks(hot_rows, group_cols, order)
    offsets = (
        blocks.groupBy("block")
        .agg(*[F.sum(name).alias(name) for name in amount_cols])
        .withColumns(build_totals(_block_window(group_cols)))
        .drop(*amount_cols)
    )
    within_block = Window.partitionBy("block").orderBy(*order)
    prefix_sums = {
        f"{name}_before": F.col(f"{name}_before") + _sum_before(name, within_block)
        for name in amount_cols
    }
    return result.unionByName(
        blocks.join(offsets, "block").withColumns(prefix_sums).drop("block")
    )


def with_row_number(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``row_no``, a zero-based global row number. ``order`` must be unique."""
    single_group = rows.withColumns({"everything": F.lit(0), "rows": F.lit(1)})
    numbered = running_totals(single_group, ["everything"], order, "rows")
    return numbered.select(*rows.columns, F.col("rows_before").alias("row_no"))


def versions(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value_col: str,
    time_col: str,
) -> DataFrame:
    """Build SCD Type 2 history: one row per run of null-safe equal ``value_col`` for each key.

    Returns the key, ``version`` (starting at 1), the value, ``valid_from`` (the ``time_col`` of the
    run's first row) and ``valid_to`` (the next version's ``valid_from``). Rows that tie on
    ``order`` must be duplicates, and ``time_col`` must not be null.
    """

    def collapse_runs(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        is_run_start = (
            ~F.lag(F.struct(value_col)).over(window).eqNullSafe(F.struct(value_col))
        )
        return (
            df.withColumn("starts", is_run_start)
            .filter("starts")
            .withColumn("version", F.row_number().over(window))
            .withColumn("valid_from", F.col(time_col))
            .withColumn("valid_to", F.lead(time_col).over(window))
        )

    columns = [*key, "version", value_col, "valid_from", "valid_to"]
    regular_rows, hot_rows = split_hot_groups(
        rows.select(*key, *order, value_col, time_col), key
    )
    result = collapse_runs(regular_rows, key).select(columns)
    if hot_rows is None:
        return result
    per_block = checkpoint_dataframe(
        collapse_runs(assign_range_blocks(hot_rows.distinct(), key, order), ["block"])
    )
    return result.unionByName(
        _merge_versions_across_blocks(per_block, key, value_col).select(columns)
    )


def _merge_versions_across_blocks(
    block_versions: DataFrame, key: Sequence[str], value_col: str
) -> DataFrame:
    """Renumber versions across blocks, dropping a block's first version if its value is unchanged."""
    window = _block_window(key)
    later_blocks = _preceding_frame(window.orderBy(F.desc("block.number")))
    version = F.col("version")
    continues = F.col("continues")
    first_change = F.when(continues == 1, F.col("second_from")).otherwise(
        F.col("first_from")
    )
    block_summaries = (
        block_versions.groupBy("block")
        .agg(
            F.max(version).alias("stretches"),
            F.min_by(F.struct(value_col), version).alias("opening"),
            F.max_by(F.struct(value_col), version).alias("closing"),
            F.min(F.when(version == 1, F.col("valid_from"))).alias("first_from"),
            F.min(F.when(version == 2, F.col("valid_from"))).alias("second_from"),
        )
        .withColumn(
            "continues",
            F.lag("closing").over(window).eqNullSafe(F.col("opening")).cast("int"),
        )
        .select(
            "block",
            "continues",
            _sum_before(F.col("stretches") - continues, window).alias(
                "versions_before"
            ),
            F.last(first_change, ignorenulls=True)
            .over(later_blocks)
            .alias("next_from"),
        )
    )
    return (
        block_versions.join(block_summaries, "block")
        .filter(version > continues)
        .withColumn(
            "version", (F.col("versions_before") + version - continues).cast("int")
        )
        .withColumn("valid_to", F.coalesce("valid_to", "next_from"))
    )


def median_per_group(
    rows: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact ``median`` and ``maximum`` of each group's non-null values.

    Avoids Spark's built-in median, which buffers all of a group's distinct values in one task.
    """
    counts = (
        rows.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .count()
    )
    count_before = F.col("count_before")
    total = F.col("count_total")
    is_middle = (2 * count_before <= total) & (
        2 * (count_before + F.col("count")) >= total
    )
    middle = F.when(is_middle, F.col(value_col))
    return (
        running_totals(counts, group_cols, [value_col], "count")
        .groupBy(*group_cols)
        .agg(
            ((F.min(middle) + F.max(middle)) / 2).alias("median"),
            F.max(value_col).alias("maximum"),
        )
    )


def page(
    rows: DataFrame, order: Sequence[Column | str], offset: int, length: int
) -> DataFrame:
    """Return ``length`` rows starting at ``offset``, with ``row_no``. ``order`` must be unique."""
    if offset + length <= _SHALLOW_PAGE_ROWS:
        top_rows = rows.coalesce(_PAGE_TASKS).orderBy(*order).limit(offset + length)
        # With a single partition, monotonically_increasing_id is consecutive from 0.
        sorted_rows = top_rows.coalesce(1).sortWithinPartitions(*order)
        numbered = sorted_rows.withColumn("row_no", F.monotonically_increasing_id())
    else:
        numbered = with_row_number(rows, order)
    is_on_page = F.col("row_no").between(offset, offset + length - 1)
    return numbered.filter(is_on_page).select("row_no", *rows.columns)
