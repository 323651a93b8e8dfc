"""Compare queries with their reference SQL, if any, on sample, edge-case and empty tables."""

import pytest

from tests.compare import QUERIES, REFERENCE_SQL, assert_matches_sql


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(QUERIES[name](spark, sample_dir), name, sample_dir)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_skewed_edge_cases_outside_utc(
    spark, odd_dir, crowded, configure, name
):
    configure("spark.sql.session.timeZone", "America/New_York")
    assert_matches_sql(QUERIES[name](spark, odd_dir), name, odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in REFERENCE_SQL:
        assert_matches_sql(result_df, name, empty_dir)
    else:
        assert result_df.collect() == []
