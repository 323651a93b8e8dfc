"""Helpers to read text tables, materialize intermediate data and join results to documents."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.scratch import passing_path, new_scratch_path
from wattmill.session import setting
from wattmill.sources.folders import HadoopDirectory
from wattmill.sources.inputs import input_path

Materializer = Callable[[DataFrame], DataFrame]

_SMALL_FILE_BYTES = 256 * 2**20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Keep row groups, and therefore reader batches, small even when a single row is several megabytes.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, repartitioning a single small file across all cores."""
    path = input_path(data_dir, name)
    df = spark.read.parquet(path)
    file_size = HadoopDirectory(spark, path).file_size()
    if file_size is None or file_size > _SMALL_FILE_BYTES:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)


def column(name: str) -> Column:
    """Return a quoted column reference, so the name may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 and converting nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` cleaned by :func:`sanitize_text`, and any extra columns."""
    return docs.select(
        F.col("doc_id").cast("long"),
        sanitize_text("text").alias("text"),
        *extra_columns,
    )


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared scratch directory, so they survive executor loss.

    The write's shuffle files are never reused, so Spark is configured to delete them immediately.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, "corpus"))


@contextmanager
def temporary(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`stored`, for a large table that is only read inside the ``with`` block."""
    with passing_path(rows.sparkSession, "corpus") as path:
        yield _write_and_reload(rows, path)


@contextmanager
def temporaries() -> Iterator[Materializer]:
    """Yield a materializer like :func:`stored` whose tables last until the ``with`` block exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(temporary(rows))


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with setting(spark, _SHUFFLE_CLEANUP, "true"):
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Make ``doc_id`` a unique, non-null key, as required by operators that compare documents.

    Rows with a null id are dropped. For duplicate ids, the row with the greatest text is kept.
    If there are no duplicates, only the ids are shuffled.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter(F.col("count") > 1).count() == 0:
        return docs
    row = F.struct(*map(column, docs.columns))
    max_row = F.max_by(row, F.struct("text", F.to_json(row)))
    return docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to the texts for a table with one small row per document.

    The table grows with the corpus, so it is not broadcast. A hash join avoids sorting the texts.
    """
    return df.hint("shuffle_hash")


def join_doc_results(
    docs: DataFrame, doc_results: DataFrame, **output_columns: Column
) -> DataFrame:
    """Left-join results on ``doc_id`` and set columns computed from ``doc.*`` and ``found.*``.

    An output column replaces the document column of the same name. All other document columns pass
    through, regardless of their names.
    """
    joined = docs.select("doc_id", F.struct("*").alias("doc")).join(
        hint_shuffle_hash(doc_results.select("doc_id", F.struct("*").alias("found"))),
        "doc_id",
        "left",
    )
    doc_columns = [
        output_columns.pop(name.lower(), F.col("doc")[name]) for name in docs.columns
    ]
    aliased = [
        expr.alias(f"_{i}")
        for i, expr in enumerate([*doc_columns, *output_columns.values()])
    ]
    return joined.select(aliased).toDF(*docs.columns, *output_columns)
