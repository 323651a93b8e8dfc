"""Test queries with no reference SQL against brute-force results, error bounds and holdout data."""

import random
import statistics
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import arrival, frame, generation, sorted_rows
from tests.compare import assert_same_table, connect_duckdb
from wattmill.models.batch_scores import score_batches
from wattmill.models.forecasts import DAILY_GENERATION
from wattmill.models.forecasts import DAILY_GENERATION
from wattmill.models.peer_groups import cluster_respondents
from wattmill.plans import analytics, arrivals, learning
from wattmill.plans.loads_sql import GENERATION_KEY, USABLE_GENERATION
from wattmill.plans.marts_sql import MONTH
from wattmill.reports.labels import group_respondents_by_shared_name
from wattmill.reports.series import compute_clipped_baseline, find_outliers
from wattmill.sources.stored import read_generation


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def series(values, respondent="R1", fuel="GAS"):
    days = (date(2025, 1, 1) + timedelta(offset) for offset in range(len(values)))
    return [
        generation(day, value, respondent, fuel) for day, value in zip(days, values)
    ]


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    expected = connect_duckdb(data_dir).sql(f"""
        SELECT month, count(*), count(DISTINCT respondent), count(DISTINCT ({GENERATION_KEY}))
        FROM (SELECT *, {MONTH} AS month FROM {USABLE_GENERATION})
        GROUP BY ROLLUP (month) ORDER BY month NULLS FIRST""")
    actual = sorted_rows(arrivals.approx_distinct_arrivals(spark, data_dir))
    for approx_row, exact_row in zip(actual, expected.fetchall(), strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.02)


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    groups = connect_duckdb(data_dir).sql(f"""
        SELECT fuel_type, {MONTH}, list(value) FROM fuel_generation WHERE value IS NOT NULL
        GROUP BY ALL ORDER BY 1, 2""")
    actual = sorted_rows(analytics.approx_generation_quantiles(spark, data_dir))
    for (*group_key, values), row in zip(groups.fetchall(), actual, strict=True):
        assert row[:3] == (*group_key, len(values))
        for probability, quantile in zip((0.05, 0.5, 0.95), row[3:]):
            assert quantile in values
            assert sum(value < quantile for value in values) <= (
                probability + 0.01
            ) * len(values)
            assert sum(value <= quantile for value in values) >= (
                probability - 0.01
            ) * len(values)


def test_heavy_hitter_counts_are_exact(spark, data_dir):
    expected = connect_duckdb(data_dir).sql("""
        SELECT respondent, count(*) AS sent, sum(sent) OVER () AS everything
        FROM generation_arrivals WHERE respondent IS NOT NULL
        GROUP BY respondent QUALIFY sent * 1000 >= everything ORDER BY 1""")
    assert (
        sorted_rows(arrivals.approx_heavy_respondents(spark, data_dir))
        == expected.fetchall()
    )


def reference_sigma_clip(values):
    sample, iterations = [Fraction(value) for value in values], 0
    while True:
        mean, variance = statistics.mean(sample), statistics.pvariance(sample)
        deviations = [max(abs(value - mean) - Fraction("1e-6"), 0) for value in sample]
        inliers = [
            value
            for value, deviation in zip(sample, deviations)
            if deviation**2 <= 9 * variance
        ]
        if inliers == sample:
            return (
                iterations,
                len(sample),
                len(values) - len(sample),
                float(mean),
                min(sample),
                max(sample),
            )
        sample, iterations = inliers, iterations + 1


def test_sigma_clipping_matches_exact_reference(spark, data_dir):
    groups = connect_duckdb(data_dir).sql("""
        SELECT respondent, fuel_type, timezone, list(value) FROM fuel_generation
        WHERE value IS NOT NULL GROUP BY ALL ORDER BY 1, 2, 3""")
    expected = [
        (*key, *reference_sigma_clip(values)) for *key, values in groups.fetchall()
    ]
    assert (
        sorted_rows(analytics.clipped_generation_baseline(spark, data_dir)) == expected
    )


def test_sigma_clipping_keeps_value_at_three_sigma_and_has_no_iteration_limit(spark):
    boundary_rows = series([-7] * 9 + ["999999999999.999999"], "A")
    geometric_rows = series(
        [0] * 20 + [Decimal(5**exponent) / 1000 for exponent in range(21)], "B"
    )
    result_df = compute_clipped_baseline(
        frame(spark, "fuel_generation", boundary_rows + geometric_rows)
    )
    assert sorted_rows(result_df, "respondent", "rounds", "dropped") == [
        ("A", 0, 0),
        ("B", 21, 21),
    ]


def test_value_at_exactly_five_median_absolute_deviations_is_not_an_outlier(spark):
    rows = series(["-0.3", "0.1", "0.1", "0.2", "0.3", "0.3", "0.700001"])
    outliers_df = find_outliers(frame(spark, "fuel_generation", rows))
    assert sorted_rows(outliers_df, "value", "median_value", "spread") == [
        (Decimal("0.700001"), 0.2, 0.1)
    ]


def reference_connected_components(pairs):
    groups = {code: {code} for code, _ in pairs}
    first_code_by_name = {}
    for code, name in pairs:
        if name and name.strip(" "):
            merged = (
                groups[code]
                | groups[first_code_by_name.setdefault(name.strip(" ").lower(), code)]
            )
            groups.update(dict.fromkeys(merged, merged))
    return sorted((code, min(group), len(group)) for code, group in groups.items())


def test_identity_groups_match_reference_connected_components(spark, data_dir):
    pairs = connect_duckdb(data_dir).sql(
        """
        SELECT respondent, respondent_name FROM fuel_generation
        UNION
        SELECT respondent, respondent_name FROM generation_arrivals WHERE respondent IS NOT NULL"""
    )
    actual = sorted_rows(analytics.respondent_identity_groups(spark, data_dir))
    assert actual == reference_connected_components(pairs.fetchall())


def test_identity_groups_resolve_long_rename_chain(spark):
    codes = [f"C{number}" for number in random.Random(1).sample(range(200), 200)]
    pairs = [
        (code, name)
        for n, code in enumerate(codes)
        for name in (f" É{n}", f"é{n + 1} ")
    ]
    pairs += [("blank", " "), ("also blank", "  "), ("nameless", None)]
    rows = [generation(respondent=code, respondent_name=name) for code, name in pairs]
    assert sorted_rows(
        group_respondents_by_shared_name(frame(spark, "fuel_generation", rows))
    ) == reference_connected_components(pairs)


def assert_cluster_quality(generation_pdf, clusters):
    """Assert at least 50% explained variance and 99% assignment to the nearest centroid."""
    positive_pdf = generation_pdf[generation_pdf.value > 0].astype({"value": float})
    totals = (
        positive_pdf.groupby(["respondent", "fuel_type"])
        .value.sum()
        .unstack(fill_value=0)
    )
    clusters = clusters.toPandas().set_index("respondent").sort_index()
    assert list(clusters.main_fuel.items()) == list(totals.idxmax(axis=1).items())
    assert np.allclose(clusters.total_generation.astype(float), totals.sum(axis=1))
    assert set(clusters.cluster_id) <= set(range(5))

    fuel_shares = totals.div(totals.sum(axis=1), axis=0)
    centroids = fuel_shares.groupby(clusters.cluster_id).mean()
    sq_distances = ((fuel_shares.values[:, None] - centroids.values[None]) ** 2).sum(
        axis=2
    )
    sq_errors = (
        (fuel_shares.values - centroids.loc[clusters.cluster_id].values) ** 2
    ).sum(axis=1)
    assert sq_errors.sum() <= ((fuel_shares - fuel_shares.mean()).values ** 2).sum() / 2
    assert np.mean(sq_errors <= sq_distances.min(axis=1) + 1e-12) >= 0.99


def test_clusters_are_compact_and_independent_of_partitioning(spark, data_dir):
    generation_df = read_generation(spark, data_dir)
    clusters_df = learning.fuel_mix_clusters(spark, data_dir)
    assert_cluster_quality(generation_df.toPandas(), clusters_df)
    assert sorted_rows(clusters_df) == sorted_rows(
        cluster_respondents(generation_df.repartition(5))
    )


@pytest.mark.parametrize("respondents", [1, 3, 60])
def test_clustering_handles_respondents_with_same_main_fuel(spark, respondents):
    fuels = ["SUN", "WND", "HYD", "OIL"]
    rows = [generation(value=100, respondent=str(n)) for n in range(respondents)]
    for i in range(respondents):
        rows.append(generation(value=30 + i, respondent=str(i), fuel=fuels[i % 4]))
    generation_df = frame(spark, "fuel_generation", rows)
    assert_cluster_quality(generation_df.toPandas(), cluster_respondents(generation_df))


def test_clustering_distinguishes_hundreds_of_fuel_types(spark):
    rows = [
        generation(value=10**6, respondent=str(n), fuel=f"main {n % 4}")
        for n in range(20)
    ]
    rows += [
        generation(respondent=str(n), fuel=f"f{fuel}")
        for n in range(20)
        for fuel in range(300)
    ]
    generation_df = frame(spark, "fuel_generation", rows)
    assert_cluster_quality(generation_df.toPandas(), cluster_respondents(generation_df))


def test_oldest_training_row_affects_forecast(spark):
    def forecast(oldest_value):
        days = [date(2024, 12, 1) + timedelta(offset) for offset in range(70)]
        rows = [
            generation(day, oldest_value if day == days[0] else 100) for day in days
        ]
        generation_df = frame(spark, "fuel_generation", rows)
        forecast_date = date(2025, 2, 9)
        return DAILY_GENERATION.forecast(
            generation_df, forecast_date, forecast_date
        ).first()

    assert forecast(100).forecast == pytest.approx(100)
    assert 100.1 < forecast(150).forecast < 105


FORECASTS = {
    "generation": (
        learning.forecast_generation,
        "respondent, fuel_type, timezone",
        "period",
        "SELECT *, value AS figure FROM fuel_generation WHERE value IS NOT NULL",
        ("2025-02-15", "2025-02-28", "DAY", 14),
    ),
    "sales": (
        learning.forecast_retail_sales,
        "state_id, sector_id",
        "month",
        f"""SELECT state_id, sector_id, {MONTH} AS month, avg(sales) AS figure FROM retail_sales
            WHERE state_id IS NOT NULL AND sector_id IS NOT NULL AND sales IS NOT NULL
            GROUP BY ALL""",
        ("2024-09-01", "2025-02-01", "MONTH", 12),
    ),
}


def mean_error(rows, prediction_col):
    observed_rows = [row for row in rows if row["actual"] is not None]
    pairs = [
        (float(row[prediction_col]), float(row["actual"])) for row in observed_rows
    ]
    return statistics.mean(
        abs(a - b) / (abs(a) + abs(b)) if a or b else 0 for a, b in pairs
    )


@pytest.mark.parametrize("kind", FORECASTS)
def test_forecasts_beat_naive_baseline_on_holdout_data(spark, sample_dir, kind):
    (
        query,
        key_cols,
        time_col,
        observations_sql,
        (start, end, unit, min_observations),
    ) = FORECASTS[kind]
    expected = connect_duckdb(sample_dir).sql(f"""
        WITH figures AS ({observations_sql})
        SELECT {key_cols}, {time_col}, figure AS actual, naive
        FROM (SELECT *, unnest(generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 {unit}))
                        ::DATE AS {time_col}
              FROM (SELECT {key_cols}, arg_max(figure, {time_col}) AS naive FROM figures
                    WHERE {time_col} < '{start}' GROUP BY ALL HAVING count(*) >= {min_observations}))
        LEFT JOIN figures USING ({key_cols}, {time_col})""")
    result = query(spark, sample_dir).toArrow()
    assert_same_table(result.drop_columns("forecast"), expected.to_arrow_table())
    assert np.isfinite(result["forecast"].to_numpy()).all()
    assert mean_error(result.to_pylist(), "forecast") < 0.9 * mean_error(
        result.to_pylist(), "naive"
    )


def test_forecasts_avoid_data_leakage_and_handle_constant_or_spiking_series(spark):
    def forecast(future_value):
        histories = {
            "zero": [0] * 14,
            "negative": [-4] * 14,
            "spike": [5] * 13 + [10**9],
            "short": [None, *[1] * 13],
        }
        rows = [
            row
            for name, history in histories.items()
            for row in series([*history, future_value], name, name)
        ]
        date_range = date(2025, 1, 15), date(2025, 1, 15)
        forecast_df = DAILY_GENERATION.forecast(
            frame(spark, "fuel_generation", rows), *date_range
        )
        return dict(sorted_rows(forecast_df, "respondent", "forecast"))

    assert forecast(1) == forecast(10**6) == {"negative": -4, "spike": 5, "zero": 0}


def test_batch_scoring_flags_only_injected_anomalies(spark):
    rng = random.Random(1)
    fuels = ["GAS", "SUN", "WND", "HYD"]

    def make_rows(period, respondents=range(30), fuels=fuels, scale=1):
        return [
            generation(period, round(rng.gauss(100, 5) * scale), f"R{respondent}", fuel)
            for respondent in respondents
            for fuel in fuels
        ]

    stored_rows = [
        row for day in range(1, 15) for row in make_rows(date(2025, 1, day), range(120))
    ]
    batch_date = date(2025, 3, 1)
    anomalies = {
        "size": make_rows(batch_date, range(90)),
        "mix": make_rows(batch_date, range(120), ["GAS"]),
        "values": make_rows(batch_date, scale=1000),
        "series": make_rows(batch_date, range(500, 530)),
    }
    invalid_batch = make_rows(batch_date, scale=1000) + make_rows(batch_date)[:1]
    batches = [
        *anomalies.values(),
        invalid_batch,
        *(make_rows(batch_date, range(29 + n % 3)) for n in range(40)),
    ]
    arrival_rows = [
        arrival(row, batch_id, pos)
        for batch_id, batch in enumerate(batches)
        for pos, row in enumerate(batch)
    ]
    scores_df = score_batches(
        frame(spark, "generation_arrivals", arrival_rows + arrival_rows[-50:]),
        frame(spark, "fuel_generation", stored_rows),
    )
    assert scores_df.count() == len(batches)
    assert sorted_rows(scores_df.where("is_unusual"), "batch_id", "reason") == list(
        enumerate(anomalies)
    )
    assert sorted_rows(scores_df.where(~F.col("passes_checks")), "batch_id") == [
        (len(anomalies),)
    ]


def test_batches_are_scored_when_all_fail_validation(spark, odd_dir):
    scores = learning.score_unusual_batches(spark, odd_dir).collect()
    assert len(scores) == 12
    assert all(
        row.score >= 0 and not row.passes_checks and not row.is_unusual
        for row in scores
    )


@pytest.mark.parametrize("sound", [19, 20])
def test_scoring_is_consistent_across_valid_batch_counts(spark, sound):
    arrival_rows = [
        arrival(generation(respondent=f"R{pos}"), batch_id, pos)
        for batch_id, size in enumerate([100] * sound + [50] * 70)
        for pos in range(size)
    ]
    stored_df = frame(spark, "fuel_generation", [])
    scores_df = score_batches(
        frame(spark, "generation_arrivals", arrival_rows), stored_df
    )
    assert sorted_rows(scores_df.select("key_count", F.round("score")).distinct()) == [
        (50, 0),
        (100, 35),
    ]
