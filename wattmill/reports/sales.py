"""Monthly views of retail sales: summaries, price rankings and year-over-year change."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattmill.functions.dates import month_index, month_of
from wattmill.functions.numbers import average_price, mean, safe_divide
from wattmill.operators.keys import has_non_null_key
from wattmill.operators.ordered import running_totals
from wattmill.operators.skew import salted_join
from wattmill.schemas import SALES_KEY
from wattmill.scratch import checkpoint_dataframe


def with_average_price(totals: DataFrame) -> DataFrame:
    """Add ``avg_price_per_mwh``: total revenue over total sales, not a mean of listed prices."""
    price = average_price(F.col("total_revenue"), F.col("total_sales_mwh"))
    return totals.withColumn("avg_price_per_mwh", price)


def monthly_summary(sales: DataFrame) -> DataFrame:
    """Aggregate customers, revenue, sales and average price per month, state and sector.

    Groups with null keys are included.
    """
    return with_average_price(
        sales.groupBy("period", "state_desc", "sector_name").agg(
            F.sum("customers").alias("total_customers"),
            F.sum("revenue").alias("total_revenue"),
            F.sum("sales").alias("total_sales_mwh"),
        )
    )


def rank_states_by_price(sales: DataFrame) -> DataFrame:
    """Rank states by descending average price within each month and sector; ties share a rank."""
    group_cols = ["period", "sector_name"]
    price_col = "avg_price_per_mwh"
    prices = checkpoint_dataframe(
        monthly_summary(sales).select(*group_cols, "state_desc", price_col).dropna()
    )
    ranks = running_totals(
        prices.groupBy(*group_cols, price_col).count(),
        group_cols,
        [F.desc(price_col)],
        "count",
    )
    return salted_join(prices, ranks, [*group_cols, price_col]).select(
        *prices.columns,
        (F.col("count_before") + 1).alias("price_rank"),
        F.col("count_total").alias("states_ranked"),
    )


def compute_monthly_avg_sales(sales: DataFrame) -> DataFrame:
    """Average ``sales`` per month, state and sector, so re-appended rows don't inflate it."""
    return (
        sales.filter(has_non_null_key([*SALES_KEY, "sales"]))
        .groupBy(month_of(), "state_id", "sector_id")
        .agg(mean("sales").alias("sales"))
    )


def compute_year_over_year(sales: DataFrame) -> DataFrame:
    """Return average monthly sales, the value twelve calendar months earlier, and their ratio."""
    window = Window.partitionBy("state_id", "sector_id").orderBy(month_index("month"))
    return (
        compute_monthly_avg_sales(sales)
        .withColumn(
            "sales_year_before", F.first("sales").over(window.rangeBetween(-12, -12))
        )
        .withColumn("ratio", safe_divide(F.col("sales"), F.col("sales_year_before")))
    )
