"""Not-null, uniqueness and referential integrity tests on the key of a table or view."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmill.operators.keys import has_non_null_key
from wattmill.operators.placement import Placement
from wattmill.operators.skew import lookup_join
from wattmill.quality.audit import status
from wattmill.schemas import STRING, schema
from wattmill.scratch import materialize_as_parquet
from wattmill.sources.inputs import create_empty_dataframe

FAILING_ROWS_SCHEMA = schema(model=STRING, test_name=STRING, key=STRING, row=STRING)

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


@dataclass(frozen=True)
class Model:
    """A dataset to test. Every key in ``rows`` should exist in the same columns of ``parent``."""

    name: str
    rows: DataFrame
    key: tuple[str, ...]
    parent: DataFrame | None = None

    @property
    def tests(self) -> list[str]:
        """The names of the tests that apply to this model."""
        return ["not_null", "unique"] + (
            [] if self.parent is None else ["relationships"]
        )


def failing_rows(model: Model) -> DataFrame:
    """Return one record per failing row and test, with the key and full row serialized as JSON.

    A single aggregation by key evaluates all tests, treating nulls as equal. Full rows are read
    only if a test fails.
    """

    def select_keys(df: DataFrame, is_child: bool) -> DataFrame:
        return df.select(
            *model.key,
            F.lit(int(is_child)).alias("holders"),
            F.lit(is_child).alias("orphan")
        )

    def aggregate_keys(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        agg_exprs = F.sum("holders").alias("holders"), F.bool_and("orphan").alias(
            "orphan"
        )
        return df.groupBy(*group_cols).agg(*agg_exprs)

    keys = select_keys(model.rows, is_child=True)
    if model.parent is not None:
        keys = keys.unionByName(select_keys(model.parent, is_child=False))
    key_stats = Placement.of(model.key, keys).combined(keys, aggregate_keys)
    row_count = F.col("holders")
    key = F.struct(*model.key).alias("key")
    failure_conditions = {
        "not_null": ~has_non_null_key(model.key),
        "unique": row_count > 1,
        "relationships": F.col("orphan"),
    }
    failed_tests = F.array(
        *[
            F.when((row_count > 0) & failure_conditions[test], test)
            for test in model.tests
        ]
    )
    failing_keys = materialize_as_parquet(
        key_stats.select(key, F.explode(failed_tests).alias("test_name")).dropna()
    )
    if failing_keys.isEmpty():
        return create_empty_dataframe(failing_keys.sparkSession, FAILING_ROWS_SCHEMA)
    keyed_rows = model.rows.select(key, F.struct("*").alias("row"))
    return lookup_join(keyed_rows, failing_keys, ["key"]).select(
        F.lit(model.name).alias("model"),
        "test_name",
        F.to_json("key", _KEEP_NULLS_OPTIONS).alias("key"),
        F.to_json("row", _KEEP_NULLS_OPTIONS).alias("row"),
    )


def summarize(models: Sequence[Model], failures: DataFrame) -> DataFrame:
    """Count failures per model and test. ``unique`` counts keys; the other tests count rows."""
    row_counts = (
        model.rows.agg(F.count("*").alias("model_rows")).select(
            F.lit(model.name).alias("model"),
            F.explode(F.lit(model.tests)).alias("test_name"),
            "model_rows",
        )
        for model in models
    )
    failures_per_key = F.when(F.col("test_name") == "unique", 1).otherwise(
        F.col("count")
    )
    failure_counts = (
        failures.groupBy("model", "test_name", "key")
        .count()
        .groupBy("model", "test_name")
        .agg(F.sum(failures_per_key).alias("failures"))
    )
    return (
        reduce(DataFrame.unionByName, row_counts)
        .join(failure_counts, ["model", "test_name"], "left")
        .fillna({"failures": 0})
        .select("*", status(F.col("failures") == 0))
    )
