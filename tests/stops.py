"""Fault injection helpers that simulate a node failure during a job's table write."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

_MESSAGE = "stopped by the test"


def stop_while_writing(table):
    """Fail a write to the table, leaving its data files on disk without a _SUCCESS marker."""
    return _inject_write_failure(table, finished=False)


def stop_after_writing(table):
    """Fail immediately after a write to the table completes, before the job can record it."""
    return _inject_write_failure(table, finished=True)


@contextmanager
def _inject_write_failure(table, finished):
    original_write = DataFrameWriter.parquet

    def write_then_fail(writer, path):
        if Path(path).parent.name != table:
            return original_write(writer, path)
        original_write(
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", finished),
            path,
        )
        raise RuntimeError(_MESSAGE)

    with patch.object(DataFrameWriter, "parquet", write_then_fail):
        with pytest.raises(Exception, match=_MESSAGE):
            yield
