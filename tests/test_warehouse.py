"""Tests for warehouse table write modes and partition pruning."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.builders import create_data_dir, file_mtimes, frame, sorted_rows, sale
from tests.stops import stop_while_writing
from wattmill.feeds import SALES
from wattmill.scratch import get_checkpoint_dir
from wattmill.sources.warehouse import Warehouse

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


def sales(spark, *rows):
    return frame(spark, "retail_sales", [sale(*row) for row in rows])


def collect_sales(df):
    return [int(value) for (value,) in sorted_rows(df, "sales")]


@pytest.fixture
def table(spark, tmp_path):
    stored = [sale(JANUARY, 1), sale("2025-02-28", 2), sale(None, 3)]
    data_dir = create_data_dir(tmp_path / "data", retail_sales=stored)
    return Warehouse(spark, tmp_path / "ware house").start_from(data_dir).stored(SALES)


def test_unwritten_table_is_empty(warehouse):
    df = warehouse.stored(SALES).read()
    assert (df.schema, df.count()) == (SALES.schema, 0)


@pytest.mark.parametrize("by_month", [True, False])
def test_appends_and_overwrites_apply_in_order(spark, table, by_month):
    table.append(sales(spark, (FEBRUARY, 4), (MARCH, 5), (None, 6)))
    assert collect_sales(table.read()) == [1, 2, 3, 4, 5, 6]
    table.replace_months(sales(spark, (FEBRUARY, 7)))
    table.append(sales(spark, (FEBRUARY, 8)))
    assert collect_sales(table.read()) == [1, 3, 5, 6, 7, 8]
    assert table.months_changed_since(1) == {FEBRUARY}
    table.replace(table.read().filter("sales > 5"), by_month=by_month)
    assert collect_sales(table.read()) == [6, 7, 8]
    assert table.months_changed_since(1) is None
    table.replace_months(sales(spark, (FEBRUARY, 9)))
    assert collect_sales(table.read()) == [6, 9]


def test_read_prunes_month_partitions(spark, table):
    table.append(sales(spark, (JANUARY, 4), (FEBRUARY, 5), (MARCH, 6)))
    february_df = table.read([FEBRUARY])
    assert collect_sales(february_df) == [2, 5]
    assert {Path(file).parent.name for file in february_df.inputFiles()} == {
        "retail_sales.parquet",
        "period_month=2025-02-01",
    }
    assert collect_sales(table.read(skip=[FEBRUARY])) == [1, 3, 4, 6]
    assert collect_sales(table.read([])) == []


def test_labeled_write_is_idempotent(spark, table):
    for value in (4, 5):
        table.append(sales(spark, (MARCH, value)), "first")
    assert collect_sales(table.written("first")) == [4]
    with pytest.raises(ValueError):
        table.append(sales(spark), "../elsewhere")


@pytest.mark.parametrize("write", ["append", "replace", "replace_months"])
def test_interrupted_write_is_atomic_and_retryable(spark, table, tmp_path, write):
    table.append(sales(spark, (JANUARY, 4)))
    mtimes_before = file_mtimes(tmp_path)
    with stop_while_writing(SALES.table):
        getattr(table, write)(sales(spark, (JANUARY, 9)), "again")
    assert collect_sales(table.read()) == [1, 2, 3, 4]
    getattr(table, write)(sales(spark, (JANUARY, 9)), "again")
    assert collect_sales(table.read()).count(9) == 1
    assert mtimes_before.items() <= file_mtimes(tmp_path).items()


def test_create_if_absent_preserves_existing_table(table, tmp_path):
    other_dir = create_data_dir(tmp_path / "other", retail_sales=[sale(MARCH, 9)])
    table.create_if_absent(f"{other_dir}/retail_sales.parquet")
    assert collect_sales(table.read()) == [1, 2, 3]
    with pytest.raises(FileNotFoundError):
        table.create_if_absent(str(tmp_path / "nowhere"))


def make_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_checkpoint_dir_uses_session_config():
    assert (
        get_checkpoint_dir(make_session("yarn", "hdfs:///scratch")) == "hdfs:///scratch"
    )


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_checkpoint_dir(make_session("local[2]", None))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            get_checkpoint_dir(make_session(master, None))
