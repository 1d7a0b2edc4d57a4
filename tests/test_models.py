"""Tests for the error bounds of approximate aggregates and the holdout accuracy of models."""

from datetime import datetime

import numpy as np
import pytest

from railhouse.analytics import forecasting, seasonality
from railhouse.analytics.delays import DelayModel
from railhouse.jobs.reporting import correct_arrival_times, forecast_monthly_demand
from railhouse.operators.rows import report_frame
from railhouse.plans.forecasting import station_season_clusters
from railhouse.plans.ridership import approx_ridership_percentiles
from railhouse.plans.service import approx_daily_feed_reach, arrival_time_correction
from railhouse.plans.shared_sql import (
    DATED_FACTS,
    FACTS,
    train_call_ctes,
    parse_timestamp_sql,
)
from railhouse.sources.tables import read_star, read_table
from tests.support import assert_same_rows, get_data_dir, connect_duckdb, make_star

MONTHLY_TOTALS_SQL = f"""(
    SELECT station_id, year, month, max(total_entry_exit) AS figure
    FROM {FACTS} WHERE month BETWEEN 1 AND 12 AND total_entry_exit > 0 GROUP BY ALL)"""


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1"])
def data_dir(request):
    return get_data_dir(request.param)


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1", "awkward"])
def any_data_dir(request, awkward_dir):
    """Include the edge-case dataset: error bounds hold on any data, but models need a signal."""
    return awkward_dir if request.param == "awkward" else get_data_dir(request.param)


def make_monthly_star(spark, totals):
    """Build a star schema from ``(station, year, month, total)`` rows."""
    return make_star(
        spark,
        stations=[
            (station_id, None, "Halt") for station_id in {row[0] for row in totals}
        ],
        dates=[
            (y * 100 + m, y, None, m, False)
            for y in range(2019, 2023)
            for m in range(1, 13)
        ],
        ridership=[
            (n, s, y * 100 + m, total) for n, (s, y, m, total) in enumerate(totals)
        ],
    )


def test_approx_percentiles_are_input_values_within_rank_error(spark, any_data_dir):
    totals_sql = f"""
        SELECT year, list(total_entry_exit ORDER BY total_entry_exit) FROM {DATED_FACTS}
        WHERE is_annual AND total_entry_exit IS NOT NULL GROUP BY year"""
    sorted_totals = dict(connect_duckdb(any_data_dir).sql(totals_sql).fetchall())
    estimates = approx_ridership_percentiles(spark, any_data_dir).collect()

    assert dict(row[:2] for row in estimates) == {
        y: len(v) for y, v in sorted_totals.items()
    }
    for year, count, *values in estimates:
        for quantile, value in zip((0.1, 0.5, 0.9, 0.99), values, strict=True):
            ranks = np.flatnonzero(np.array(sorted_totals[year]) == value) + 1
            assert np.abs(ranks - quantile * count).min() <= 0.001 * count + 1


def test_feed_reach_is_within_five_percent(spark, any_data_dir):
    counts_sql = f"""
        SELECT coalesce(day, 'all'), count(*),
               count(DISTINCT (line_name, vehicle_id)) FILTER (line_name || vehicle_id IS NOT NULL),
               count(DISTINCT station_name), count(DISTINCT arrival_id)
        FROM (SELECT *, strftime({parse_timestamp_sql("predicted_at")}, '%Y-%m-%d') AS day FROM arrival_archive)
        WHERE day IS NOT NULL GROUP BY ROLLUP (day)"""
    exact_rows = sorted(connect_duckdb(any_data_dir).sql(counts_sql).fetchall())
    approx_rows = sorted(approx_daily_feed_reach(spark, any_data_dir).collect())

    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_monthly_forecast_error_is_at_most_a_third_of_baseline(
    spark, data_dir, tmp_path
):
    forecast_df, metrics = forecast_monthly_demand(
        read_star(spark, data_dir), 2022, str(tmp_path)
    )

    actuals_sql = f"""
        SELECT station_id, month::INT, figure
        FROM (
            SELECT station_id, unnest(range(1, 13)) AS month
            FROM (SELECT DISTINCT station_id FROM {MONTHLY_TOTALS_SQL} WHERE year = 2021)
        ) LEFT JOIN (FROM {MONTHLY_TOTALS_SQL} WHERE year = 2022) USING (station_id, month)"""
    assert_same_rows(
        forecast_df.drop("forecast"),
        connect_duckdb(data_dir).sql(actuals_sql).fetchall(),
    )
    relative_errors = [
        abs(row.forecast / row.actual - 1)
        for row in forecast_df.collect()
        if row.actual
    ]
    assert metrics.model_error == pytest.approx(np.mean(relative_errors))
    assert metrics.model_error <= metrics.baseline_error / 3


def test_monthly_forecast_handles_missing_months_without_data_leakage(spark):
    levels = {2019: 100, 2020: 40, 2021: 200}
    history = [
        (1, y, m, level * m) for y, level in levels.items() for m in range(1, 13)
    ]
    history.remove((1, 2021, 12, 2400))
    edge_cases = [
        (1, 2022, 5, 10**9),
        (2, 2021, 3, 70),
        (3, 2020, 1, 5),
        (3, 2022, 1, 5),
    ]

    rows = forecasting.forecast_monthly_ridership(
        make_monthly_star(spark, history + edge_cases)
    ).collect()
    expected = {(1, m): 200 * m for m in range(1, 13)} | {
        (2, m): 70 for m in range(1, 13)
    }
    assert {row[:2]: row.forecast for row in rows} == pytest.approx(expected, rel=0.001)


def test_trend_forecast_extrapolates_linearly_and_requires_five_years(spark):
    years = [2014, 2015, 2017, 2018, 2021]
    facts = [(1, year, 1000 - 100 * (year - 2014)) for year in years] + [
        (1, 2022, 10**6)
    ]
    facts += [(2, year, None if year == 2014 else 5) for year in years]
    star = make_star(
        spark,
        stations=[(1, None, "Falling"), (2, None, "Short")],
        dates=[(year, year, None, None, True) for year in [*years, 2022]],
        ridership=[(fact_id, *fact) for fact_id, fact in enumerate(facts)],
    )
    assert_same_rows(forecasting.forecast_annual_trend(star), [(1, 5, 200.0, -200.0)])


def test_season_clusters_explain_three_quarters_of_variance(spark, data_dir):
    full_year_sql = f"""
        SELECT station_id, list(figure ORDER BY month) FROM {MONTHLY_TOTALS_SQL}
        WHERE year = 2021 GROUP BY ALL HAVING count(*) = 12 ORDER BY 1"""
    expected_ids, totals = zip(*connect_duckdb(data_dir).sql(full_year_sql).fetchall())
    station_ids, peak_months, clusters = np.array(
        sorted(station_season_clusters(spark, data_dir).collect())
    ).T

    def sum_of_squares(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    profiles = np.array(totals) / np.sum(totals, axis=1, keepdims=True)
    assert tuple(station_ids) == expected_ids
    assert list(peak_months) == list(profiles.argmax(axis=1) + 1)
    assert set(clusters) <= {0, 1, 2, 3}
    assert (
        sum(sum_of_squares(profiles[clusters == c]) for c in set(clusters))
        <= sum_of_squares(profiles) / 4
    )


def test_season_clusters_are_scale_invariant_and_handle_few_stations(spark):
    totals = [(1, 2021, m, m) for m in range(1, 13)] + [
        (2, 2021, m, 64 * m) for m in range(1, 13)
    ]
    totals += [(3, 2021, m, 9) for m in range(1, 13)] + [(4, 2021, 1, 9)]

    small, large, flat = sorted(
        seasonality.cluster_by_seasonality(make_monthly_star(spark, totals)).collect()
    )
    assert small.cluster_id == large.cluster_id != flat.cluster_id
    assert (small.peak_month, flat.peak_month) == (12, 1)
    assert (
        seasonality.cluster_by_seasonality(
            make_monthly_star(spark, totals[:12])
        ).count()
        == 1
    )
    assert seasonality.cluster_by_seasonality(
        make_monthly_star(spark, totals[-1:])
    ).isEmpty()


def get_delay_examples(data_dir, comparison_op):
    """Return distinct predictions for calls ending before (<) or on/after (>=) 11 June."""
    examples_sql = f"""
        WITH {train_call_ctes()}
        SELECT DISTINCT line_name, vehicle_id, station_name, made, expected,
                        epoch(arrival - expected)::BIGINT
        FROM outcomes WHERE made < call_ended AND call_ended {comparison_op} '2026-06-11'"""
    return connect_duckdb(data_dir).sql(examples_sql).fetchall()


def test_every_holdout_prediction_gets_finite_correction(spark, awkward_dir):
    corrected_df = arrival_time_correction(spark, awkward_dir)
    assert_same_rows(
        corrected_df.drop("predicted_delay"), get_delay_examples(awkward_dir, ">=")
    )
    assert np.isfinite([row.predicted_delay for row in corrected_df.collect()]).all()


def test_corrections_outperform_raw_feed_and_median_baseline(spark, data_dir, tmp_path):
    archive_df = read_table(spark, data_dir, "arrival_archive")
    corrected_df, metrics = correct_arrival_times(
        archive_df, datetime(2026, 6, 11), str(tmp_path)
    )

    assert_same_rows(
        corrected_df.drop("predicted_delay"), get_delay_examples(data_dir, ">=")
    )
    median = np.median([example[-1] for example in get_delay_examples(data_dir, "<")])
    actual, predicted = np.array(
        corrected_df.select("actual_delay", "predicted_delay").collect()
    ).T
    assert metrics.model_error == pytest.approx(np.abs(actual - predicted).mean())
    assert metrics.model_error < np.abs(actual).mean()
    assert metrics.model_error <= 0.9 * np.abs(actual - median).mean()


def test_delay_model_handles_unseen_lines_and_empty_training_set(spark):
    schema = "line_name string, made bigint, expected bigint, delay bigint"
    history = [("Known", 0, horizon, horizon // 5) for horizon in range(0, 600, 5)]
    test_df = report_frame(
        spark, [("New", 7200, 7500, None), ("Known", 0, -(10**9), None)], schema
    )

    def fit_and_predict(training_rows):
        model = DelayModel.fit(report_frame(spark, training_rows, schema))
        return model.predict(test_df).select("line_name", "predicted_delay")

    assert_same_rows(fit_and_predict(history), [("New", 60.0), ("Known", 0.0)])
    assert_same_rows(fit_and_predict([]), [("New", 0.0), ("Known", 0.0)])


def test_delay_model_fits_long_horizons_and_is_robust_to_timestamp_outliers(spark):
    schema = "line_name string, made bigint, expected bigint, delay bigint"
    history = [("Red", 0, horizon, horizon // 10) for horizon in range(0, 7200, 60)]
    outliers = [("Red", 0, 10**9, -(10**9))] * 3
    model = DelayModel.fit(report_frame(spark, history + outliers, schema))

    test_df = report_frame(
        spark, [("Red", 0, 3600, None), ("Red", 0, 5400, None)], schema
    )
    predicted = sorted(row.predicted_delay for row in model.predict(test_df).collect())
    assert predicted == pytest.approx([360, 540], abs=0.1)
