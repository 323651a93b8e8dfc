"""Streaming deduplication and upserts for out-of-order and arbitrarily late rows.

The number of keys grows with the history, so state is kept in a month-partitioned table instead of
the state store. A micro-batch reads only the affected months and writes only inserts and updates.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wattmill.feeds import GENERATION, SALES, Feed
from wattmill.functions.dates import is_one_of, month_of
from wattmill.functions.numbers import sum_or_zero
from wattmill.jobs.loads import (
    append_without_shuffle,
    deduplicate_new_rows,
    upsert_rows,
)
from wattmill.operators.keys import first_per_key, has_non_null_key, latest_per_key
from wattmill.reports.sales import with_average_price
from wattmill.schemas import (
    AMOUNT,
    DATE,
    ARRIVAL_ORDER,
    INT,
    LONG,
    PRICE,
    STRING,
    TOTAL,
    schema,
)
from wattmill.scratch import materialize_as_parquet
from wattmill.sources.warehouse import (
    TableSpec,
    Table,
    Warehouse,
    to_month_starts,
    count_rows_by_period,
)
from wattmill.streaming.deliveries import run_foreach_batch

_BATCH_POSITION_SCHEMA = schema(batch_id=LONG, pos=INT)

FIRST_DELIVERIES = TableSpec(
    "first_deliveries",
    schema(GENERATION.schema, _BATCH_POSITION_SCHEMA),
    monthly="period",
)


def keep_first_deliveries(
    warehouse: Warehouse, arrivals: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Write the first arrival of each key not in the generation table to ``first_deliveries``.

    New keys are appended. A month is rewritten only if an earlier batch arrives out of order and
    supersedes a row from a later batch. Replaying a micro-batch changes no rows.
    """
    table = warehouse.table(FIRST_DELIVERIES)
    key_cols = list(GENERATION.key)

    def write_batch(batch_df: DataFrame, _label: str) -> None:
        date_counts = count_rows_by_period(batch_df)
        deduped_df = deduplicate_new_rows(
            warehouse, GENERATION, batch_df, ARRIVAL_ORDER, date_counts
        )
        if not table.version():
            table.append(deduped_df, placed=True)
            return
        upserts_df = _get_rows_to_upsert(
            table, deduped_df, key_cols, ARRIVAL_ORDER, latest_wins=False
        )
        updated_months = to_month_starts(
            count_rows_by_period(upserts_df.filter(F.col("replaced").isNotNull()))
        )
        upsert_rows(
            table, upserts_df.drop("replaced"), key_cols, updated_months, keyed=True
        )
        append_without_shuffle(
            table, upserts_df.filter(~is_one_of(month_of(), updated_months)), key_cols
        )

    valid_df = arrivals.filter(has_non_null_key(key_cols)).select(
        FIRST_DELIVERIES.schema.names
    )
    return run_foreach_batch(
        valid_df, warehouse, FIRST_DELIVERIES.name, write_batch, every
    )


@dataclass(frozen=True)
class IncrementalSummary:
    """An incrementally maintained table of sums over the latest arrival of each key.

    Each upsert is written to a changelog with the values it replaces. The summary adds the new
    values and subtracts the old ones, so it never needs a full recompute. ``totals`` maps each sum
    column to its measure, and ``derive`` adds the ``derived`` columns.
    """

    name: str
    feed: Feed
    group: StructType
    key_count: str
    totals: Mapping[str, str]
    derived: StructType = schema()
    derive: Callable[[DataFrame], DataFrame] = lambda df: df

    @property
    def source(self) -> str:
        """The name of the input table."""
        return self.feed.arrivals

    def follow(
        self, warehouse: Warehouse, arrivals: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Update the summary after each micro-batch."""
        key_cols = self.feed.key
        value_schema = self._figures
        key_schema = StructType([self.feed.schema[name] for name in key_cols])
        changelog = warehouse.table(
            TableSpec(
                f"{self.name}_log",
                schema(key_schema, value_schema, replaced=value_schema),
                monthly="period",
            )
        )
        summary_table = self._table(warehouse)

        def write_batch(batch_df: DataFrame, label: str) -> None:
            deduped_df = latest_per_key(batch_df, key_cols, ARRIVAL_ORDER)
            changelog.append(
                _get_rows_to_upsert(
                    changelog,
                    deduped_df,
                    key_cols,
                    value_schema.names,
                    latest_wins=True,
                ),
                label,
            )
            summary_table.replace(
                self._apply(summary_table.read(), changelog.written(label)), label
            )

        valid_df = arrivals.filter(has_non_null_key(key_cols)).select(
            *key_cols, *value_schema.names
        )
        return run_foreach_batch(valid_df, warehouse, self.name, write_batch, every)

    def current(self, warehouse: Warehouse) -> DataFrame:
        """Return the latest committed summary."""
        return self._table(warehouse).read().drop(*self._counts)

    @property
    def _figures(self) -> StructType:
        return schema(
            _BATCH_POSITION_SCHEMA, **dict.fromkeys(self.totals.values(), AMOUNT)
        )

    @property
    def _counts(self) -> list[str]:
        """Each sum's non-null count column, used to detect when updates make the sum null again."""
        return [f"{total_col}_values" for total_col in self.totals]

    def _table(self, warehouse: Warehouse) -> Table:
        sum_fields = {self.key_count: LONG} | dict.fromkeys(self.totals, TOTAL)
        count_fields = dict.fromkeys(self._counts, LONG)
        table_schema = schema(
            self.group, schema(**sum_fields), self.derived, **count_fields
        )
        return warehouse.table(TableSpec(self.name, table_schema))

    def _apply(self, summary_df: DataFrame, upserts_df: DataFrame) -> DataFrame:
        delta_exprs: dict[str, Column] = {
            self.key_count: F.count_if(F.col("replaced").isNull())
        }
        sum_exprs: dict[str, Column] = {self.key_count: F.sum(self.key_count)}
        for (total_col, measure_col), count_col in zip(
            self.totals.items(), self._counts, strict=True
        ):
            old_value = F.col("replaced")[measure_col]
            delta_exprs[total_col] = sum_or_zero(measure_col) - sum_or_zero(old_value)
            delta_exprs[count_col] = F.count(measure_col) - F.count(old_value)
            sum_exprs[total_col] = F.when(F.sum(count_col) > 0, F.sum(total_col)).cast(
                TOTAL
            )
            sum_exprs[count_col] = F.sum(count_col)

        def aggregate_by_group(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
            aliased_exprs = [expr.alias(name) for name, expr in exprs.items()]
            return df.groupBy(self.group.names).agg(*aliased_exprs)

        delta_df = aggregate_by_group(upserts_df.select("*", month_of()), delta_exprs)
        return self.derive(
            aggregate_by_group(
                delta_df.union(summary_df.select(delta_df.columns)), sum_exprs
            )
        )


MONTHLY_GENERATION = IncrementalSummary(
    name="latest_monthly_generation",
    feed=GENERATION,
    group=schema(fuel_type=STRING, month=DATE),
    key_count="key_count",
    totals={"total_generation_mwh": "value"},
)
SECTOR_SALES = IncrementalSummary(
    name="latest_sector_sales",
    feed=SALES,
    group=schema(period=DATE, sector_id=STRING),
    key_count="states",
    totals={"total_revenue": "revenue", "total_sales_mwh": "sales"},
    derived=schema(avg_price_per_mwh=PRICE),
    derive=with_average_price,
)


def _get_rows_to_upsert(
    table: Table,
    source_df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    latest_wins: bool,
) -> DataFrame:
    """Return the rows of ``source_df`` (one per key) that are new or supersede an existing row.

    ``replaced`` is a struct of the superseded row's ``value_cols``, or null for a new key.
    """
    if not table.version():
        return source_df.withColumn(
            "replaced", F.lit(None).cast(source_df.select(*value_cols).schema)
        )
    source_df = materialize_as_parquet(source_df)
    candidates_df = table.read_matching(
        source_df, key_cols, count_rows_by_period(source_df)
    )
    matched_df = candidates_df.join(source_df, list(key_cols), "left_semi")
    deduplicate = latest_per_key if latest_wins else first_per_key
    target_df = deduplicate(
        matched_df.select(*key_cols, *value_cols), key_cols, ARRIVAL_ORDER
    )
    source_order = F.struct(*ARRIVAL_ORDER)
    target_order = F.struct(*[f"replaced.{name}" for name in ARRIVAL_ORDER])
    should_update = (
        source_order > target_order if latest_wins else source_order < target_order
    )
    target_values_df = target_df.select(
        *key_cols, F.struct(*value_cols).alias("replaced")
    )
    joined_df = source_df.join(target_values_df, list(key_cols), "left")
    return materialize_as_parquet(
        joined_df.filter(F.col("replaced").isNull() | should_update)
    )
