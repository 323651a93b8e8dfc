"""Tests for the physical plan properties that queries need to scale to large inputs."""

import re

import pytest

from tests.compare import QUERIES
from wattmill.feeds import SALES
from wattmill.plans import analytics, arrivals, dashboard
from wattmill.quality.gate import judge_files
from wattmill.quality.record_checks import judge_records
from wattmill.sources.envelopes import normalize
from wattmill.sources.inputs import read_input


def queries_for_topics(*topics):
    modules = {topic.__name__ for topic in topics}
    return [name for name, query in QUERIES.items() if query.__module__ in modules]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", queries_for_topics(dashboard, arrivals, analytics))
def test_reports_use_only_equi_joins_and_no_row_wise_python_udfs(
    spark, odd_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, odd_dir))
    assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython", plan)


@pytest.mark.parametrize("step", [normalize, judge_files, judge_records])
def test_files_are_parsed_and_validated_without_shuffle(spark, odd_dir, plan_of, step):
    plan = plan_of(step(read_input(spark, odd_dir, "landed_files"), SALES))
    assert "Exchange" not in plan
    assert "EqualTo(feed,sales)" in plan
    assert plan.count("from_json") == 1


def test_dashboard_pushes_down_date_filter_and_prunes_columns(spark, odd_dir, plan_of):
    plan = plan_of(dashboard.dashboard_refresh(spark, odd_dir))
    assert (
        plan.count("GreaterThanOrEqual(period,2025-01-01), LessThanOrEqual(period") == 2
    )
    assert (
        "ReadSchema: struct<period:date,fuel_type:string,value:decimal(18,6)>" in plan
    )
    assert plan.count("ReadSchema") == 2


def test_rankings_apply_partial_limit_before_shuffle(spark, odd_dir, plan_of):
    for query in analytics.top_respondents_by_fuel, dashboard.saved_views_state_panel:
        assert re.search(r", (5|10), Partial", plan_of(query(spark, odd_dir)))
