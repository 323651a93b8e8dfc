"""Queries for the dashboard panels: fuels, states, sectors and the national trend.

Chart series need a name, so rows with a null label are excluded from them. An all-null sum is 0.
Labels are matched exactly and unit labels are ignored.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmill.functions.dates import in_range, is_one_of, month_of
from wattmill.functions.numbers import mean, sum_or_zero
from wattmill.operators.ordered import page
from wattmill.schemas import SERIES_KEY

# Dashboard defaults, used until the user overrides them.
DEFAULT_START = date(2025, 1, 1)
DEFAULT_END = date(2025, 2, 1)
DEFAULT_STATE_COUNT = 5
PAGE_LENGTH = 5_000

Choice = Sequence[str | None] | None


def is_selected(column: str, values: Choice) -> Column:
    """Build an IN predicate. ``None`` matches all rows, and a ``None`` entry matches nulls."""
    if values is None:
        return F.lit(True)
    is_listed = F.col(column).isin([value for value in values if value is not None])
    return is_listed | F.col(column).isNull() if None in values else is_listed


@dataclass(frozen=True)
class Selection:
    """The dashboard's filters. ``None`` uses a filter's default; an empty list selects nothing.

    The defaults are all fuels, the first five states and all sectors. ``sector_states`` is an
    optional filter on the sector panel, so an empty list there also selects all states.
    """

    start: date = DEFAULT_START
    end: date = DEFAULT_END
    fuels: Choice = None
    states: Choice = None
    sectors: Choice = None
    sector_states: Choice = None

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the start date {self.start} is after the end date {self.end}"
            )

    @property
    def months(self) -> list[date]:
        """The first day of each month that overlaps the date range."""
        first, last = (12 * day.year + day.month - 1 for day in (self.start, self.end))
        return [
            date(index // 12, index % 12 + 1, 1) for index in range(first, last + 1)
        ]

    def in_range(self, df: DataFrame) -> DataFrame:
        """Filter to the inclusive date range. Sales are dated the first of the month."""
        return df.filter(in_range("period", self.start, self.end))

    def shows_sector_row(self) -> Column:
        """Return the predicate for sales rows included in the sector panel."""
        matches_sector = F.col("sector_name").isNotNull() & is_selected(
            "sector_name", self.sectors
        )
        return matches_sector & is_selected("state_desc", self.sector_states or None)

    def shown_fuels(self, generation: DataFrame) -> list[str]:
        """Return the selected fuels, defaulting to all in the date range in code point order."""
        if self.fuels is not None:
            return [fuel for fuel in dict.fromkeys(self.fuels) if fuel is not None]
        codes = self.in_range(generation).select("fuel_type").dropna().distinct()
        return sorted(row.fuel_type for row in codes.collect())

    def shown_states(self, sales: DataFrame) -> list[str]:
        """Return the selected states, defaulting to the first five in range in code point order."""
        if self.states is not None:
            return [state for state in dict.fromkeys(self.states) if state is not None]
        names = self.in_range(sales).select("state_desc").dropna().distinct()
        return [
            row.state_desc
            for row in names.orderBy("state_desc").take(DEFAULT_STATE_COUNT)
        ]


DEFAULTS = Selection()


def generation_by_fuel(
    generation: DataFrame, selection: Selection = DEFAULTS
) -> DataFrame:
    """Sum daily generation per selected fuel across all respondents and timezones."""
    filtered = selection.in_range(generation).filter(
        is_selected("fuel_type", selection.fuels)
    )
    return filtered.groupBy("period", "fuel_type").agg(
        sum_or_zero("value").alias("value")
    )


def fuel_chart(generation: DataFrame, selection: Selection = DEFAULTS) -> DataFrame:
    """Pivot daily generation by selected fuel; a fuel with no rows for a day is null."""
    fuels = selection.shown_fuels(generation)
    filtered = selection.in_range(generation).filter(is_selected("fuel_type", fuels))
    return _pivot_by_period(filtered, "fuel_type", fuels, sum_or_zero("value"))


def mean_sales(sales: DataFrame, selection: Selection = DEFAULTS) -> DataFrame:
    """Compute unweighted mean sales per month and selected state, defaulting to all states."""
    matches_state = F.col("state_desc").isNotNull() & is_selected(
        "state_desc", selection.states
    )
    filtered = selection.in_range(sales).filter(matches_state)
    return filtered.groupBy("period", "state_desc").agg(mean("sales").alias("sales"))


def state_chart(sales: DataFrame, selection: Selection = DEFAULTS) -> DataFrame:
    """Pivot mean monthly sales into one column per selected state."""
    states = selection.shown_states(sales)
    filtered = selection.in_range(sales).filter(is_selected("state_desc", states))
    return _pivot_by_period(filtered, "state_desc", states, mean("sales"))


def sector_sales(sales: DataFrame, selection: Selection = DEFAULTS) -> DataFrame:
    """Sum monthly sales per selected sector. The feed's subtotal is treated as a regular sector."""
    filtered = selection.in_range(sales).filter(selection.shows_sector_row())
    return filtered.groupBy("period", "sector_name").agg(
        sum_or_zero("sales").alias("sales")
    )


def total_generation(generation: DataFrame) -> DataFrame:
    """Sum generation per day across all rows."""
    return generation.groupBy("period").agg(
        sum_or_zero("value").alias("total_generation")
    )


def total_sales(sales: DataFrame) -> DataFrame:
    """Sum sales per month across all rows, including duplicates and subtotals."""
    return sales.groupBy("period").agg(sum_or_zero("sales").alias("total_sales"))


def national_trend(
    generation: DataFrame, sales: DataFrame, selection: Selection = DEFAULTS
) -> DataFrame:
    """Join both totals on date, pairing a month's sales with only its first day's generation."""
    daily_generation = total_generation(selection.in_range(generation))
    return daily_generation.join(total_sales(selection.in_range(sales)), "period")


def monthly_trend(generation: DataFrame, sales: DataFrame) -> DataFrame:
    """Join monthly generation totals and the number of days reported to monthly sales."""
    monthly_generation = (
        total_generation(generation)
        .groupBy(month_of())
        .agg(
            sum_or_zero("total_generation").alias("total_generation"),
            F.count("*").alias("days_reported"),
        )
    )
    monthly_sales = sales.groupBy(month_of()).agg(
        sum_or_zero("sales").alias("total_sales")
    )
    return monthly_generation.join(monthly_sales, "month")


def all_panels(
    generation: DataFrame, sales: DataFrame, selection: Selection = DEFAULTS
) -> DataFrame:
    """Return all four panels in long format: ``panel``, ``period``, ``series`` and ``amount``.

    Each input row is exploded into one row per panel, so each table is aggregated in one pass.
    """

    def build_series(
        panel: str, name: Column, condition: Column | bool = True
    ) -> Column:
        return F.when(
            F.lit(condition),
            F.struct(F.lit(panel).alias("panel"), name.alias("series")),
        )

    def explode_series(
        df: DataFrame, measure_col: str, *series_structs: Column
    ) -> DataFrame:
        measure = F.col(measure_col).alias("figure")
        return selection.in_range(df).select(
            "period", measure, F.inline(F.array(*series_structs))
        )

    generation_series = explode_series(
        generation,
        "value",
        build_series(
            "fuel", F.col("fuel_type"), is_selected("fuel_type", selection.fuels)
        ),
        build_series("national", F.lit("total_generation")),
    )
    selected_states = selection.shown_states(sales)
    sales_series = explode_series(
        sales,
        "sales",
        build_series(
            "state", F.col("state_desc"), is_selected("state_desc", selected_states)
        ),
        build_series("sector", F.col("sector_name"), selection.shows_sector_row()),
        build_series("national", F.lit("total_sales")),
    )
    panel = F.col("panel")
    total = sum_or_zero("figure").cast("double")
    amount = F.when(panel == "state", mean("figure")).otherwise(total)
    in_both_tables = F.count("*").over(Window.partitionBy("panel", "period")) == 2
    return (
        generation_series.union(sales_series)
        .filter(F.col("series").isNotNull())
        .groupBy("panel", "period", "series")
        .agg(amount.alias("amount"))
        .withColumn("shown", (panel != "national") | in_both_tables)
        .filter("shown")
        .drop("shown")
    )


def choices(
    generation: DataFrame, sales: DataFrame, selection: Selection = DEFAULTS
) -> DataFrame:
    """List each filter's options within the date range, flagging those selected by default."""

    def build_option(filter_name: str, column: str) -> Column:
        return F.struct(
            F.lit(filter_name).alias("filter_name"), F.col(column).alias("choice")
        )

    generation_options = F.array(build_option("fuel", "fuel_type"))
    sales_options = F.array(
        build_option("state", "state_desc"), build_option("sector", "sector_name")
    )
    filter_name = F.col("filter_name")
    choice = F.col("choice")
    default_states = Selection(selection.start, selection.end).shown_states(sales)
    return (
        selection.in_range(generation)
        .select(F.inline(generation_options))
        .union(selection.in_range(sales).select(F.inline(sales_options)))
        .distinct()
        .filter((filter_name != "sector") | choice.isNotNull())
        .withColumn(
            "is_default",
            (filter_name != "state") | choice.isin(default_states).eqNullSafe(True),
        )
    )


def get_latest_page(
    generation: DataFrame, offset: int = 0, limit: int = PAGE_LENGTH
) -> DataFrame:
    """Return a page of the generation table, latest day first, with a global ``row_no``.

    Daily row counts (bounded in number by the date range) identify the days that the page spans.
    Only those days are read in full and sorted.
    """
    if offset < 0 or limit < 0:
        raise ValueError("a page's offset and length cannot be negative")
    page_days, rows_skipped, rows_seen = [], 0, 0
    for day, row_count in sorted(
        generation.groupBy("period").count().collect(), reverse=True
    ):
        if rows_seen + row_count <= offset:
            rows_skipped += row_count
        elif rows_seen < offset + limit:
            page_days.append(day)
        rows_seen += row_count
    filtered = generation.filter(is_one_of("period", page_days))
    page_rows = page(
        filtered, [F.desc("period"), *SERIES_KEY], offset - rows_skipped, limit
    )
    return page_rows.withColumn("row_no", F.col("row_no") + rows_skipped).orderBy(
        "row_no"
    )


def column_names(labels: Sequence[str]) -> list[str]:
    """Return unique chart column names, numbering any that collide (Spark is case-insensitive)."""
    names = {"period": "period"}
    for label in labels:
        suffixed = (f"{label}_{suffix}" for suffix in count(2))
        name = next(
            name for name in chain([label], suffixed) if name.casefold() not in names
        )
        names[name.casefold()] = name
    return list(names.values())


def _pivot_by_period(
    df: DataFrame, pivot_col: str, labels: Sequence[str], agg_expr: Column
) -> DataFrame:
    """Pivot ``agg_expr`` into one column per label and one row per period, sorted by period."""
    if not labels:
        return df.select("period").limit(0)
    amounts = F.map_from_entries(F.collect_list(F.struct(pivot_col, "amount"))).alias(
        "amounts"
    )
    return (
        df.groupBy("period", pivot_col)
        .agg(agg_expr.alias("amount"))
        .groupBy("period")
        .agg(amounts)
        .orderBy("period")
        .select("period", *[F.col("amounts")[label] for label in labels])
        .toDF(*column_names(labels))
    )
