"""Shared scratch storage for intermediate results that must survive executor loss.

Results are read lazily, possibly long after a job returns, so they are not cleaned up here. Use a
storage retention policy to expire the directory's contents.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def is_single_process(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    Only a session on a single machine may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_process(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wattmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/wattmill-{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def passing_path(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path inside a new scratch directory, and delete the directory on exit."""
    temp_dir = new_scratch_path(spark, purpose)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    try:
        yield f"{temp_dir}/rows"
    finally:
        fs.delete(hadoop_path, True)


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint_dataframe`, but writes Parquet. Use for the smaller side of a join.

    This gives Spark accurate size statistics: it broadcasts ``df`` only if it is under the broadcast
    threshold, and otherwise shuffles both sides, which lets it split the larger side's skewed keys.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    # Small row groups keep the reader's batches small even if each row holds a whole document.
    df.write.option("parquet.block.size", 16 * 2**20).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
