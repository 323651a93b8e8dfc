"""I/O for the landing directory, which stores raw documents as ``<feed>/<workflow>/<date>.json``.

Spark's text writer generates its own file names and appends a newline to every document, and its
readers skip empty files and names that start with ``_``. Tasks therefore write, list and read the
files directly through the PyArrow file system API.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from math import inf
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_files
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType

from wattmill.schemas import schema
from wattmill.scratch import checkpoint_dataframe
from wattmill.sources.folders import HadoopDirectory

# Directories at this depth, one per feed and workflow, are distributed across tasks for listing.
_DISTRIBUTED_LISTING_DEPTH = 2
_NAMES_PER_BATCH = 10_000
_LISTING_SCHEMA = pa.schema(
    {"name": pa.string(), "is_folder": pa.bool_(), "millis": pa.int64()}
)


def document_path() -> Column:
    """Build a document's relative path from the ``feed``, ``workflow`` and ``data_date`` columns.

    The workflow directory is the sanitized workflow name, prefixed with a hash to avoid
    collisions between similar names.
    """
    digest = F.substring(F.sha2("workflow", 256), 1, 24)
    sanitized_name = F.substring(
        F.regexp_replace("workflow", "[^A-Za-z0-9_-]", "_"), 1, 80
    )
    date_str = F.coalesce(F.col("data_date").cast("string"), F.lit("undated"))
    return F.format_string(
        "%s/%s-%s/%s.json", "feed", digest, sanitized_name, date_str
    ).alias("name")


def write_documents(chunks: DataFrame, landing_dir: str) -> DataFrame:
    """Eagerly write ``text`` to the file given by each ``name``, overwriting only those files.

    A document's chunks must be contiguous within a partition. They are streamed to a temporary file
    that is renamed on completion, so retried or lost tasks are safe. Returns the other columns of
    each document's last chunk, plus ``written_bytes``.
    """
    result_schema = (
        chunks.drop("text").withColumn("written_bytes", F.lit(0).cast("bigint")).schema
    )
    write = partial(_write_partition, to_arrow_uri(chunks.sparkSession, landing_dir))
    return checkpoint_dataframe(chunks.mapInArrow(write, result_schema))


def list_documents(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Recursively list each JSON file's ``name`` and ``landed_at``. The directory need not exist."""
    uri = to_arrow_uri(spark, landing_dir)
    listing_schema = from_arrow_schema(_LISTING_SCHEMA)
    root_entry = spark.range(1, numPartitions=1).selectExpr(
        "'' AS name", "true AS is_folder"
    )
    return (
        root_entry.mapInArrow(
            partial(_list_partition, uri, _DISTRIBUTED_LISTING_DEPTH), listing_schema
        )
        .repartition(spark.sparkContext.defaultParallelism, "name")
        .mapInArrow(partial(_list_partition, uri, inf), listing_schema)
        .where(F.col("name").endswith(".json"))
        .select("name", F.timestamp_millis("millis").alias("landed_at"))
    )


def with_content(documents: DataFrame, landing_dir: str) -> DataFrame:
    """Add a ``content`` column with the bytes of the file ``name``, or null if it does not exist."""
    spark = documents.sparkSession
    read = partial(_read_partition, to_arrow_uri(spark, landing_dir))
    repartitioned = documents.repartition(spark.sparkContext.defaultParallelism, "name")
    return repartitioned.mapInArrow(
        read, schema(documents.schema, content=BinaryType())
    )


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a URI that PyArrow file systems accept."""
    return quote(
        re.sub(r"^s3[an]:", "s3:", HadoopDirectory(spark, path).uri), safe=":/@"
    )


def _list_partition(
    uri: str, depth: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Recursively expand each directory entry into its contents, up to ``depth`` levels."""
    fs, root = arrow_files.FileSystem.from_uri(uri)

    def walk(entry: dict, remaining_depth: float) -> Iterator[dict]:
        if not (entry["is_folder"] and remaining_depth):
            yield entry
            return
        selector = arrow_files.FileSelector(
            f"{root}/{entry['name']}", allow_not_found=True
        )
        for file_info in fs.get_file_info(selector):
            name = posixpath.join(entry["name"], file_info.base_name)
            is_dir = file_info.type == arrow_files.FileType.Directory
            mtime_ms = (file_info.mtime_ns or 0) // 1_000_000
            yield from walk(
                {"name": name, "is_folder": is_dir, "millis": mtime_ms},
                remaining_depth - 1,
            )

    entries = (entry for batch in batches for entry in batch.to_pylist())
    expanded_entries = (child for entry in entries for child in walk(entry, depth))
    while batch_rows := list(islice(expanded_entries, _NAMES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, _LISTING_SCHEMA)


def _read_partition(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = arrow_files.FileSystem.from_uri(uri)
    for batch in batches:
        for row_index, name in enumerate(batch["name"].to_pylist()):
            try:
                with fs.open_input_file(f"{root}/{name}") as stream:
                    content = stream.read()
            except FileNotFoundError:
                content = None
            yield batch.slice(row_index, 1).append_column(
                "content", pa.array([content], pa.binary())
            )


def _write_partition(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = arrow_files.FileSystem.from_uri(uri)
    chunks = (
        (name, text, batch, row_index)
        for batch in batches
        for row_index, (name, text) in enumerate(
            zip(batch["name"].to_pylist(), batch["text"])
        )
    )
    for name, document_chunks in groupby(chunks, key=itemgetter(0)):
        path = f"{root}/{name}"
        temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
        fs.create_dir(posixpath.dirname(path))
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**16
        ) as stream:
            for _, text, batch, row_index in document_chunks:
                stream.write(text.as_buffer())
            size = pa.array([stream.tell()], pa.int64())
        fs.move(temp_path, path)
        yield batch.drop_columns("text").slice(row_index, 1).append_column(
            "written_bytes", size
        )
