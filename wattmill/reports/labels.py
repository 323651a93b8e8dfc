"""Reports on respondent names and unit labels, which the aggregations do not validate."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmill.functions.text import comparable_name
from wattmill.operators.components import connected_components
from wattmill.operators.skew import with_group_aggregate
from wattmill.scratch import checkpoint_dataframe


def summarize_unit_labels(generation: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each unit label's row count and date range, flagging the most frequent per column."""

    def unpivot_units(df: DataFrame) -> DataFrame:
        unit_cols = [name for name in df.columns if name.endswith("_units")]
        return df.unpivot("period", unit_cols, "column_name", "label")

    label_stats = checkpoint_dataframe(
        unpivot_units(generation)
        .union(unpivot_units(sales))
        .groupBy("column_name", "label")
        .agg(
            F.count("*").alias("row_count"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
        )
    )
    label = F.col("label")
    sort_key = F.struct(-F.col("row_count"), label.isNull(), label)
    # Small enough to broadcast: one row for each of the five unit columns.
    most_frequent = label_stats.groupBy("column_name").agg(
        F.min_by(label, sort_key).alias("usual")
    )
    return (
        label_stats.join(F.broadcast(most_frequent), "column_name")
        .withColumn("is_usual", label.eqNullSafe(F.col("usual")))
        .drop("usual")
    )


def group_respondents_by_shared_name(*tables: DataFrame) -> DataFrame:
    """Group respondent codes into connected components by shared name, keyed by their lowest code.

    Each code is linked to the lowest code for each of its names, so a name shared by n codes
    produces n edges rather than n squared.
    """
    code_name_pairs = (
        table.select(F.col("respondent").alias("node"), "respondent_name")
        for table in tables
    )
    names = checkpoint_dataframe(
        reduce(DataFrame.union, code_name_pairs)
        .filter(F.col("node").isNotNull())
        .distinct()
        .withColumn("name", comparable_name("respondent_name"))
    )
    edges = with_group_aggregate(
        names.dropna(subset="name"), ["name"], "other", F.col("node"), F.min
    )
    members = (
        names.select("node")
        .distinct()
        .join(connected_components(edges), "node", "left")
        .select(
            F.col("node").alias("respondent"),
            F.coalesce("root", "node").alias("group_code"),
        )
    )
    return with_group_aggregate(
        checkpoint_dataframe(members), ["group_code"], "group_size", F.lit(1), F.sum
    )
