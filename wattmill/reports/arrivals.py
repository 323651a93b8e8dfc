"""Reports on the loader's input rows: volumes, late arrivals, revisions and subtotals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattmill.feeds import GENERATION, SALES
from wattmill.functions.dates import lag_days, month_of
from wattmill.functions.numbers import sum_or_zero
from wattmill.operators.keys import anti_join_table, has_non_null_key, latest_per_key
from wattmill.operators.ordered import running_totals
from wattmill.schemas import ARRIVAL_ORDER, GENERATION_KEY, SALES_KEY, TOTAL

# Codes that identify the sales feed's pre-aggregated totals.
ALL_STATES = "ZZ"
ALL_SECTORS = "ALL"
# Each run loads the previous day's data, so a row with a greater lag is late.
EXPECTED_LAG_DAYS = 1
# 2**15 registers give a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15


def batch_counts(
    generation_arrivals: DataFrame,
    generation: DataFrame,
    sales_arrivals: DataFrame,
    sales: DataFrame,
) -> DataFrame:
    """Compute each batch's effect on its table's row count, assuming batches load in order.

    All sales rows are appended. A generation key is inserted only by the first batch containing it.
    """
    key_cols = list(GENERATION_KEY)
    valid_arrivals = generation_arrivals.filter(has_non_null_key(key_cols))
    first_batches = valid_arrivals.groupBy(key_cols).agg(
        F.min("batch_id").alias("batch_id")
    )
    new_keys = anti_join_table(generation, first_batches, key_cols)

    def count_by_batch(
        df: DataFrame, table: str, attempted: int, inserted: int
    ) -> DataFrame:
        # Existing rows get a null batch ID, which sorts before all other batches.
        batch_id = (
            F.col("batch_id")
            if "batch_id" in df.columns
            else F.lit(None).cast("bigint")
        )
        return df.groupBy(
            F.lit(table).alias("table_name"), batch_id.alias("batch_id")
        ).agg(
            (F.count("*") * attempted).alias("attempted"),
            (F.count("*") * inserted).alias("inserted"),
        )

    batches = (
        count_by_batch(generation, GENERATION.table, attempted=0, inserted=1)
        .union(
            count_by_batch(
                generation_arrivals, GENERATION.table, attempted=1, inserted=0
            )
        )
        .union(count_by_batch(new_keys, GENERATION.table, attempted=0, inserted=1))
        .union(count_by_batch(sales, SALES.table, attempted=0, inserted=1))
        .union(count_by_batch(sales_arrivals, SALES.table, attempted=1, inserted=1))
        .groupBy("table_name", "batch_id")
        .agg(F.sum("attempted").alias("attempted"), F.sum("inserted").alias("inserted"))
    )
    return (
        running_totals(batches, ["table_name"], ["batch_id"], "inserted")
        .filter(F.col("batch_id").isNotNull())
        .select(
            "table_name",
            "batch_id",
            F.col("inserted_before").alias("previous_rows"),
            "attempted",
            "inserted",
            (F.col("inserted_before") + F.col("inserted")).alias("current_rows"),
        )
    )


def reconcile(arrivals: DataFrame, generation: DataFrame) -> DataFrame:
    """Reconcile each key's latest arrival against the stored table and summarize by day."""
    key_cols = list(GENERATION_KEY)
    valid_arrivals = arrivals.filter(has_non_null_key(key_cols)).select(
        *key_cols, *ARRIVAL_ORDER, "value"
    )
    # A struct distinguishes a null value from a missing row and makes the comparison null-safe.
    value_struct = F.struct("value")
    arrived = F.col("arrived")
    stored = F.col("stored")
    return (
        latest_per_key(valid_arrivals, key_cols, ARRIVAL_ORDER)
        .select(*key_cols, value_struct.alias("arrived"))
        .join(
            generation.select(*key_cols, value_struct.alias("stored")), key_cols, "full"
        )
        .groupBy("period")
        .agg(
            F.count_if(arrived == stored).alias("same_value"),
            F.count_if(arrived != stored).alias("other_value"),
            F.count_if(stored.isNull()).alias("only_arrived"),
            F.count_if(arrived.isNull()).alias("only_stored"),
            sum_or_zero(arrived["value"] - stored["value"]).alias("net_revision"),
        )
    )


def arrival_lag_stats(arrivals: DataFrame) -> DataFrame:
    """Summarize arrival lag in days per respondent, deduplicating redelivered rows.

    The exact percentile comes from a histogram of lags, whose size is bounded by the date range.
    """
    lag, count = F.col("lag"), F.col("count")
    window = Window.partitionBy("respondent")
    reaches_p95 = (
        F.sum(count).over(window.orderBy(lag)) * 100 >= F.sum(count).over(window) * 95
    )
    return (
        arrivals.filter(has_non_null_key(["respondent", "period"]))
        .select(*ARRIVAL_ORDER, "respondent", lag_days().alias("lag"))
        .distinct()
        .groupBy("respondent", "lag")
        .count()
        .withColumn("reached", reaches_p95)
        .groupBy("respondent")
        .agg(
            F.sum(count).alias("arrivals"),
            F.sum(F.when(lag > EXPECTED_LAG_DAYS, count).otherwise(0)).alias(
                "late_arrivals"
            ),
            F.min(F.when(F.col("reached"), lag)).alias("p95_lag_days"),
            F.max(lag).alias("max_lag_days"),
        )
    )


def estimate_distinct_counts(arrivals: DataFrame) -> DataFrame:
    """Estimate distinct respondents and keys per month, plus a grand total with a null month.

    Each row is added to one month's HyperLogLog sketches, which are merged for the grand total.
    """
    columns_by_metric = {"respondents": ["respondent"], "distinct_keys": GENERATION_KEY}
    sketches = [
        F.hll_sketch_agg(F.xxhash64(*columns), _HLL_LG_CONFIG_K).alias(name)
        for name, columns in columns_by_metric.items()
    ]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in columns_by_metric
    ]
    return (
        arrivals.filter(has_non_null_key(GENERATION_KEY))
        .groupBy(month_of())
        .agg(F.count("*").alias("row_count"), *sketches)
        .rollup("month")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def heavy_respondents(arrivals: DataFrame, threshold_divisor: int = 1_000) -> DataFrame:
    """Find heavy hitters: respondents that sent at least ``1 / threshold_divisor`` of all rows.

    Each task shuffles one count per respondent, which is exact and costs no more than a sketch.
    """
    counts = (
        arrivals.filter(F.col("respondent").isNotNull()).groupBy("respondent").count()
    )
    total = counts.agg(F.sum("count")).scalar()
    return counts.select(
        "respondent", F.col("count").alias("estimated_rows"), total.alias("total_rows")
    ).filter(F.col("estimated_rows") * threshold_divisor >= F.col("total_rows"))


def subtotal_check(sales_arrivals: DataFrame) -> DataFrame:
    """Check that the all-sector subtotal equals the sum of sectors per batch, month and state."""
    is_subtotal = F.col("sector_id") == ALL_SECTORS
    difference = F.col("difference")
    status = (
        F.when(difference == 0, "matches")
        .when(difference != 0, "differs")
        .otherwise("unknown")
    )
    return (
        sales_arrivals.filter(has_non_null_key(SALES_KEY))
        .select(*ARRIVAL_ORDER, *SALES_KEY, "sales")
        .distinct()
        .groupBy("batch_id", "period", "state_id")
        .agg(
            F.sum(F.when(is_subtotal, F.col("sales"))).alias("reported_sales"),
            F.sum(F.when(~is_subtotal, F.col("sales"))).alias("sector_sales"),
            F.bool_or(is_subtotal).alias("reported"),
        )
        .filter("reported")
        .drop("reported")
        .withColumn(
            "difference", (F.col("reported_sales") - F.col("sector_sales")).cast(TOTAL)
        )
        .withColumn("status", status)
    )


def totals_by_level(sales_arrivals: DataFrame) -> DataFrame:
    """Aggregate the latest sales and revenue per month by state, by sector and overall.

    The feed's pre-aggregated totals are excluded to avoid double counting.
    """
    is_detail = (F.col("state_id") != ALL_STATES) & (F.col("sector_id") != ALL_SECTORS)
    detail_rows = sales_arrivals.filter(has_non_null_key(SALES_KEY) & is_detail)
    measures = detail_rows.select(*SALES_KEY, *ARRIVAL_ORDER, "sales", "revenue")
    level = (
        F.when(F.col("state_id").isNotNull(), "state")
        .when(F.col("sector_id").isNotNull(), "sector")
        .otherwise("total")
    )
    return (
        latest_per_key(measures, SALES_KEY, ARRIVAL_ORDER)
        .groupingSets(
            [["period", "state_id"], ["period", "sector_id"], ["period"]], *SALES_KEY
        )
        .agg(
            *[sum_or_zero(name).alias(f"total_{name}") for name in ("sales", "revenue")]
        )
        .withColumn("level", level)
        .select(
            "period", "level", "state_id", "sector_id", "total_sales", "total_revenue"
        )
    )
