"""Fixtures shared by all tests."""

import os

import pytest

from tests.builders import add_file, create_data_dir
from tests.odd_tables import make_edge_case_tables
from wattmill.operators.skew import SMALL_ROWS_SETTING
from wattmill.session import get_or_create_session
from wattmill.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    session = get_or_create_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return a data directory of typical size and content."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Create a data directory of edge-case rows, with each table split across three files."""
    data_dir = tmp_path_factory.mktemp("odd")
    for table, rows in make_edge_case_tables(seed=1).items():
        for part in range(3):
            add_file(data_dir, table, rows[part::3])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return create_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a session config value until the end of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def crowded(configure):
    """Force large-data code paths on small inputs: skew handling, many tasks and no broadcasts."""
    configure(SMALL_ROWS_SETTING, "1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
