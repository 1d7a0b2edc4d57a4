"""Tests for reports on small synthetic datasets with hand-calculated expected results."""

from datetime import date

import pytest

from railhouse.analytics import (
    coverage,
    growth,
    quality,
    ridership,
    seasonality,
    service,
)
from railhouse.modelling import constraints
from railhouse.operators.rows import report_frame
from tests.support import assert_same_rows, make_star

OPENED = date(2017, 1, 1)
CLOSED = date(2018, 1, 1)
FACT_TABLE = "fact_passenger_entry_exit"


@pytest.fixture(scope="module")
def star(spark):
    """Build a star schema with two stations named Ash and no ID 9 in any dimension."""
    return make_star(
        spark,
        networks=[(1, "Metro", "Rail")],
        lines=[(1, "Red", "#F00"), (2, "Blue"), (3, "Unused")],
        stations=[
            (1, "10", "Ash", 1, True, False, False, True, True, True),
            (2, None, "Ash", None, True, None, None, None, False, False),
            (3, None, "Elm", 9, False, False, True, False, None, True),
            (4, None, "Oak", None, None, None, None, None, True, True),
        ],
        dates=[
            (1, 2020, None, None, True),
            (2, 2021, None, None, True),
            (3, 2021, 1, 1, False),
        ],
        station_lines=[
            (1, 1, 1, True, OPENED),
            (1, 1, 1, True, OPENED),
            (2, 1, 2, False, OPENED),
            (3, 2, 1, None, OPENED, CLOSED),
            (4, 3, 1, False, OPENED),
            (5, 3, 9, False, OPENED),
            (6, 9, 2, True, None),
            (7, 9, 2, True, None),
        ],
        ridership=[
            (1, 1, 2, 1_000_000, None, None, "Annual"),
            (2, 1, 2, 5_000, None, None, "Annual"),
            (3, 9, 2, 1, None, None, "Annual"),
            (4, 2, 3, -6, None, None, "Monthly"),
            (5, 2, 1, None, None, None, "Annual"),
            (6, None, 2, 0, None, None, "Annual"),
            (7, 3, None, 0, None, None, "Annual"),
        ],
    )


def test_key_violations_ignore_composite_keys_containing_null(star):
    assert_same_rows(
        constraints.key_violations(star),
        [
            ("fact_station_lines", "station_line_id", "1", 2),
            (
                "fact_station_lines",
                "station_id,line_id,effective_from",
                "1|1|2017-01-01",
                2,
            ),
            (FACT_TABLE, "station_id,date_id,record_type", "1|2|Annual", 2),
        ],
    )


def test_only_zeros_and_nulls_are_quality_issues(star):
    assert_same_rows(
        quality.quality_issues(star),
        [
            (FACT_TABLE, "Records with zero passengers", 2),
            (FACT_TABLE, "Records with NULL station_id", 1),
            (FACT_TABLE, "Records with NULL date_id", 1),
            ("dim_stations", "Stations with NULL network_id", 2),
        ],
    )


def test_stations_without_facts_excludes_stations_with_any_fact_row(star):
    assert quality.stations_without_facts(star).collect() == [(4, "Oak")]


def test_yearly_totals_include_annual_facts_of_any_station_and_round_half_up(star):
    assert_same_rows(
        growth.yearly_totals(star),
        [(2020, None, None, 1, None), (2021, 1_005_001, 1.01, 2, 502_501.0)],
    )


def test_measure_profile_includes_monthly_zero_and_negative_totals(star):
    assert_same_rows(
        quality.profile_measures_by_year(star),
        [(2020, None, None, None, None), (2021, 1_004_995, 200_999.0, -6, 1_000_000)],
    )


def test_station_summary_counts_unknown_lines_but_not_closed_or_duplicate_links(star):
    columns = ("station_id", "network_name", "number_of_lines", "lines_served")
    assert_same_rows(
        coverage.station_summary(star).select(*columns),
        [
            (1, "Metro", 2, "Blue, Red"),
            (2, None, 0, None),
            (3, None, 2, "Red"),
            (4, None, 0, None),
        ],
    )


def test_night_stations_include_stations_without_lines(star):
    assert_same_rows(
        coverage.night_stations(star),
        [
            (1, "Ash", True, False, False, True, 2, "Blue, Red"),
            (4, "Oak", *[None] * 4, 0, None),
        ],
    )


def test_service_distribution_counts_station_under_each_of_its_services(star):
    assert dict(coverage.service_distribution(star).collect()) == {
        "London Underground": 2,
        "Elizabeth Line": 0,
        "London Overground": 1,
        "DLR": 1,
        "Night Tube": 2,
    }


def test_network_line_counts_group_null_and_unknown_networks_together(star):
    assert_same_rows(
        coverage.network_line_counts(star),
        [("Metro", "Red", 2), ("Metro", "Blue", 1), (None, "Red", 2)],
    )


def test_line_service_summary_counts_distinct_known_stations(star):
    assert_same_rows(
        coverage.summarize_line_service(star),
        [("Red", "#F00", 3, 1, 1, 33.33), ("Blue", None, 1, 0, 1, 100.0)],
    )


def test_station_performance_groups_by_name_and_counts_records_with_null_totals(star):
    assert_same_rows(
        ridership.station_performance(star),
        [("Ash", 1_004_994, 334_998.0, 1_000_000, -6, 4, 334_998.0)],
    )


def test_passengers_per_call_divides_daily_passengers_by_average_daily_calls(
    spark, star
):
    # Ash has three calls: one with two predictions, one eleven minutes later and one the next day.
    predictions = [
        ("Ash", "01T08:00"),
        ("Ash", "01T08:10"),
        ("Ash", "01T08:21"),
        ("Ash", "02T08:00"),
    ]
    rows = [
        ("Red", "1", name, *[f"2026-06-{time}:00Z"] * 2) for name, time in predictions
    ]
    rows.append(("Red", "1", "Oak", *rows[0][3:]))
    columns = (
        "line_name",
        "vehicle_id",
        "station_name",
        "predicted_at",
        "expected_arrival",
    )
    archive_df = report_frame(
        spark, rows, ", ".join(f"{name} string" for name in columns)
    )
    assert_same_rows(
        service.passengers_per_call(archive_df, star),
        [("Ash", 3, 2, 1_005_000, 1_005_000 / 365 / 1.5), ("Oak", 1, 1, None, None)],
    )


def test_seasonal_index_uses_max_monthly_totals_from_complete_years(spark):
    months = [
        (year * 100 + month, year, None, month)
        for year in (2020, 2021)
        for month in range(1, 13)
    ]
    facts = [
        (date_id, 1, date_id, 0 if date_id == 202105 else 10) for date_id, *_ in months
    ]
    star = make_star(
        spark,
        stations=[(1, None, "Ash")],
        dates=months,
        ridership=[*facts, (1, 1, 202007, 130)],
    )
    expected = [
        (1, month, 1, 130, 6.5) if month == 7 else (1, month, 1, 10, 0.5)
        for month in range(1, 13)
    ]
    assert_same_rows(seasonality.compute_seasonal_index(star), expected)
