"""Tests for loading a relational database, using one embedded in the test process."""

from unittest.mock import patch

import pytest

from tests.builders import arrival, frame, generation, sale
from wattmill.feeds import GENERATION, SALES
from wattmill.plans.database import URL_SETTING, sync_external_database


@pytest.fixture
def sales(spark):
    return frame(spark, "retail_arrivals", [arrival(sale(sales=5), 1)] * 2)


def test_cluster_mode_requires_jdbc_url_from_session_config(
    spark, empty_dir, configure
):
    with patch("wattmill.plans.database.is_single_process", return_value=False):
        with pytest.raises(ValueError, match=URL_SETTING):
            sync_external_database(spark, empty_dir)
        configure(URL_SETTING, "jdbc:nowhere:grid")
        with pytest.raises(Exception, match="jdbc:nowhere:grid"):
            sync_external_database(spark, empty_dir)
