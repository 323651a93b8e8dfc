"""Build the dashboard panels for all saved views at once.

Each table is aggregated once, regardless of the number of views. The views are then exploded by the
years and dimension values they cover and equi-joined to those aggregates.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmill.functions.dates import in_range, month_of
from wattmill.functions.numbers import mean, sum_or_zero
from wattmill.reports.dashboard import DEFAULT_END, DEFAULT_START, DEFAULT_STATE_COUNT


def get_view_months(views: DataFrame) -> set[date]:
    """Return the months that overlap any view's date range. The calendar bounds the result size."""
    months = F.sequence(
        month_of(_start_date_or_default()),
        month_of(_end_date_or_default()),
        F.expr("INTERVAL 1 MONTH"),
    )
    distinct_months = (
        views.filter(_start_date_or_default() <= _end_date_or_default())
        .select(F.explode(months))
        .distinct()
    )
    return {month for (month,) in distinct_months.collect()}


def build_fuel_panels(views: DataFrame, generation: DataFrame) -> DataFrame:
    """Return daily generation per selected fuel for each view."""
    daily_totals = (
        _filter_to_overall_date_range(views, generation)
        .groupBy("period", "fuel_type")
        .agg(sum_or_zero("value").alias("value"))
    )
    return (
        _join_views_to_facts(views, daily_totals)
        .filter(_matches_selection("fuels", "fuel_type"))
        .select("view_id", "period", "fuel_type", "value")
    )


def build_state_panels(views: DataFrame, sales: DataFrame) -> DataFrame:
    """Return mean monthly sales per view and selected state (default: first five in its range)."""
    monthly_means = (
        _filter_to_overall_date_range(views, sales)
        .filter(F.col("state_desc").isNotNull())
        .groupBy("period", "state_desc")
        .agg(mean("sales").alias("sales"))
    )
    selected_states = views.withColumn(
        "state_desc", F.explode(F.array_distinct("states"))
    )
    # Pre-filtering is safe: a range's first N states are also in the first N of each month they appear in.
    candidates = _join_views_to_facts(
        views.filter(F.col("states").isNull()),
        _limit_states_per_group(monthly_means, "period"),
    )
    return (
        _join_views_to_facts(selected_states, monthly_means, "state_desc")
        .unionByName(_limit_states_per_group(candidates, "view_id"))
        .select("view_id", "period", "state_desc", "sales")
    )


def build_sector_panels(views: DataFrame, sales: DataFrame) -> DataFrame:
    """Return monthly sales per view and selected sector, over ``sector_states`` (default: all)."""

    def build_scope_key(state: Column | None, filter_by_state: bool) -> Column:
        # Wrapping the state in a struct makes the join null-safe.
        state_col = F.lit(state).cast("string").alias("state")
        return F.struct(F.lit(filter_by_state).alias("narrowed"), state_col)

    all_states_scope = build_scope_key(None, False)
    totals = (
        _filter_to_overall_date_range(views, sales)
        .filter(F.col("sector_name").isNotNull())
        .withColumn(
            "scope",
            F.explode(
                F.array(all_states_scope, build_scope_key(F.col("state_desc"), True))
            ),
        )
        .groupBy("period", "sector_name", "scope")
        .agg(F.sum("sales").alias("sales"))
    )
    selected_scopes = F.transform(
        F.array_distinct("sector_states"), lambda state: build_scope_key(state, True)
    )
    scopes = F.when(F.array_size("sector_states") > 0, selected_scopes).otherwise(
        F.array(all_states_scope)
    )
    return (
        _join_views_to_facts(
            views.withColumn("scope", F.explode(scopes)), totals, "scope"
        )
        .filter(_matches_selection("sectors", "sector_name"))
        .groupBy("view_id", "period", "sector_name")
        .agg(sum_or_zero("sales").alias("sales"))
    )


def compute_view_coverage(
    views: DataFrame, generation: DataFrame, sales: DataFrame
) -> DataFrame:
    """Count each table's rows within each view's date range and derive a coverage status."""

    def count_by_day(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("period").agg(F.count("*").alias(name))

    daily_counts = count_by_day(generation, "generation_rows").unionByName(
        count_by_day(sales, "sales_rows"), allowMissingColumns=True
    )
    view_counts = (
        _join_views_to_facts(views, _filter_to_overall_date_range(views, daily_counts))
        .groupBy("view_id")
        .agg(*[F.sum(name).alias(name) for name in ("generation_rows", "sales_rows")])
    )
    no_generation = F.col("generation_rows") == 0
    no_sales = F.col("sales_rows") == 0
    status = (
        F.when(_start_date_or_default() > _end_date_or_default(), "invalid_range")
        .when(no_generation & no_sales, "no_data")
        .when(no_sales, "generation_only")
        .when(no_generation, "sales_only")
        .otherwise("full")
    )
    return (
        views.join(view_counts, "view_id", "left")
        .fillna({"generation_rows": 0, "sales_rows": 0})
        .select("view_id", "generation_rows", "sales_rows", status.alias("status"))
    )


def _start_date_or_default() -> Column:
    return F.coalesce("start_date", F.lit(DEFAULT_START))


def _end_date_or_default() -> Column:
    return F.coalesce("end_date", F.lit(DEFAULT_END))


def _matches_selection(selection_col: str, value_col: str) -> Column:
    return F.col(selection_col).isNull() | F.array_contains(
        selection_col, F.col(value_col)
    )


def _filter_to_overall_date_range(views: DataFrame, df: DataFrame) -> DataFrame:
    """Filter ``df`` to the date range spanning all views, to limit the scan."""
    min_date, max_date = views.agg(
        F.min(_start_date_or_default()), F.max(_end_date_or_default())
    ).first()
    return df.filter(in_range("period", min_date, max_date))


def _join_views_to_facts(
    views: DataFrame, facts: DataFrame, *join_keys: str
) -> DataFrame:
    """Join each view to the facts within its date range that match on ``join_keys``."""
    years = F.explode(
        F.sequence(F.year(_start_date_or_default()), F.year(_end_date_or_default()))
    )
    return (
        views.filter(_start_date_or_default() <= _end_date_or_default())
        .withColumn("year", years)
        .join(facts.withColumn("year", F.year("period")), ["year", *join_keys])
        .filter(
            F.col("period").between(_start_date_or_default(), _end_date_or_default())
        )
    )


def _limit_states_per_group(df: DataFrame, group_col: str) -> DataFrame:
    """Keep each group's first N states by name. Spark applies the limit per task before shuffling."""
    state_rank = F.dense_rank().over(
        Window.partitionBy(group_col).orderBy("state_desc")
    )
    ranked = df.withColumn("place", state_rank)
    return ranked.filter(F.col("place") <= DEFAULT_STATE_COUNT).drop("place")
