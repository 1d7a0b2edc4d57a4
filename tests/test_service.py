"""Tests for train calls, headways and running times against hand-computed results."""

import pytest

from railhouse.analytics import service
from railhouse.analytics.calls import sessionize_calls
from railhouse.operators.rows import report_frame
from tests.support import (
    assert_same_rows,
    get_final_plan,
    datetime_from_seconds,
    get_physical_plan,
)

ARCHIVE_SCHEMA = (
    "line_name string, direction string, vehicle_id string, station_name string,"
    " predicted_at string, expected_arrival string"
)


def make_archive(spark, *predictions):
    """Build an arrival archive for one line.

    Predictions are ``(vehicle, station, predicted_at, expected_arrival)``, with times in seconds.
    """

    def to_iso(seconds):
        return f"{datetime_from_seconds(seconds).isoformat()}Z"

    rows = [
        ("Red", "inbound", v, s, to_iso(predicted_at), to_iso(eta))
        for v, s, predicted_at, eta in predictions
    ]
    return report_frame(spark, rows, ARCHIVE_SCHEMA)


def test_sessionize_calls_allows_gaps_up_to_ten_minutes(spark):
    times = [(599, 5000), (1199, 1300), (1199, 1250), (1800, 1900)]
    calls_df = sessionize_calls(
        make_archive(spark, *(("1", "Ash", *pair) for pair in times))
    )

    assert_same_rows(calls_df.select("arrival"), [(1300,), (1900,)])
    assert "SortAggregate" not in get_physical_plan(calls_df)


def test_headways_include_simultaneous_arrivals_and_exclude_long_gaps(spark):
    arrivals = [100, 100, 160, 3760, 7361, 7381]
    archive_df = make_archive(
        spark, *((str(n), "Ash", 0, eta) for n, eta in enumerate(arrivals))
    )
    assert service.line_headways(archive_df).collect() == [
        ("Red", "inbound", 4, 920.0, 40.0, 3600)
    ]


def test_link_running_time_is_lower_median_of_trip_durations(spark):
    durations = {"1": 60, "2": 900, "3": 901, "4": 0}
    departures = [(vehicle, "Ash", 0, 100) for vehicle in durations]
    arrivals = [
        (vehicle, "Elm", 0, 100 + seconds) for vehicle, seconds in durations.items()
    ]
    links_df = service.running_times(make_archive(spark, *departures, *arrivals))
    assert links_df.collect() == [("Ash", "Elm", 2, 60)]


def test_prediction_errors_exclude_final_prediction_and_negative_horizons(spark):
    times = [(0, 119), (0, 119), (30, 140), (50, 49), (100, 130)]
    archive_df = make_archive(spark, *(("1", "Ash", *pair) for pair in times))
    assert_same_rows(
        service.prediction_error_by_horizon(archive_df),
        [("Red", 1, 3, 4.0, 32 / 3, 11)],
    )


@pytest.mark.parametrize("copies", [1, 2_000], ids=["ordinary key", "hot key"])
def test_prediction_errors_count_duplicates_break_ties_and_skip_invalid_rows(
    spark, copies
):
    two_calls = [
        (599, 1290),
        (1199, 1250),
        (1199, 1300),
        (1199, 1300),
        (1800, 1930),
        (1801, 1900),
    ]
    # Synthetic test data: rows with a null key or a missing or invalid timestamp.
    earlier = "1970-01-01T00:25:00Z"
    later = "1970-01-01T00:26:00Z"
    invalid_rows = [
        ("Red", None, "1", "Ash", earlier, eta)
        for eta in (None, "", "1970-02-30T00:00:00Z")
    ]
    invalid_rows += [("Red", None, "1", "Ash", None, earlier)]
    for line, vehicle, station in [
        (None, "1", "Ash"),
        ("Red", None, "Ash"),
        ("Red", "1", None),
    ]:
        invalid_rows += [
            (line, None, vehicle, station, predicted_at, later)
            for predicted_at in (earlier, later)
        ]
    replicated_df = (
        make_archive(spark, *(("1", "Ash", *pair) for pair in two_calls))
        .union(report_frame(spark, invalid_rows, ARCHIVE_SCHEMA))
        .crossJoin(spark.range(copies).select())
    )
    archive_df = replicated_df.union(
        make_archive(spark, ("", "", 0, 10), ("", "", 5, 17))
    )

    errors_df = service.prediction_error_by_horizon(archive_df)
    assert_same_rows(
        errors_df.drop("line_name"),
        [
            (0, 1, 7.0, 7.0, 7),
            (2, copies, -30.0, 30.0, 30),
            (11, copies, 10.0, 10.0, 10),
        ],
    )
    assert ("session_start" in get_final_plan(errors_df)) == (copies > 1)


def test_prediction_errors_are_empty_for_empty_archive(spark):
    assert service.prediction_error_by_horizon(make_archive(spark)).collect() == []


def test_predictions_are_parsed_and_shuffled_once_without_hot_keys(spark, tmp_path):
    path = str(tmp_path / "archive")
    make_archive(spark, ("1", "Ash", 0, 119), ("1", "Ash", 100, 130)).write.parquet(
        path
    )

    plan_nodes = get_final_plan(
        service.prediction_error_by_horizon(spark.read.parquet(path))
    ).splitlines()
    assert (
        sum("Exchange" in node and "station_name" in node for node in plan_nodes) == 1
    )
    assert sum("Generate" in node for node in plan_nodes) == 1
