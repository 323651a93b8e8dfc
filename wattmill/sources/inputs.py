"""Readers for input tables, each a Parquet file or directory at ``<data_dir>/<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattmill.operators.skew import spread
from wattmill.schemas import INPUT_SCHEMAS
from wattmill.sources.folders import HadoopDirectory


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(input_path(data_dir, table))


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed files with enough partitions to parse them on all cores."""
    return spread(read_input(spark, data_dir, "landed_files"), "file_id")


def read_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded feed responses with enough partitions to parse them on all cores."""
    return spread(read_input(spark, data_dir, "feed_pages"), "page_id")


def read_optional_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table, treating it as empty if missing. An unreadable table still raises."""
    if HadoopDirectory(spark, input_path(data_dir, table)).exists():
        return read_input(spark, data_dir, table)
    return create_empty_dataframe(spark, INPUT_SCHEMAS[table])


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_delivery: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream, oldest file first, with its declared schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    if files_per_delivery is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_delivery)
    # By default Spark skips files over a week older than the newest one; effectively disable that.
    reader = reader.option("maxFileAge", "36500d")
    # Unlike a plain path, a glob pattern can refer to either a single file or a directory.
    return reader.parquet(input_path(data_dir, f"{{{table}}}"))


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(columns).limit(0)
