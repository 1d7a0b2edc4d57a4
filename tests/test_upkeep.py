"""Tests for archive compaction and service history consolidation, using synthetic data."""

from datetime import date, datetime

import pytest

from railhouse.analytics.calls import summarize_calls
from railhouse.jobs import upkeep
from railhouse.operators.rows import report_frame
from railhouse.sources.filesystem import replacing
from railhouse.sources.tables import write_parquet
from railhouse.streaming.messages import ARRIVAL_COLUMNS
from tests.support import assert_same_rows, make_star, get_physical_plan


def _make_archive(spark, *rows: dict):
    schema = ", ".join(f"{name} string" for name in ARRIVAL_COLUMNS)
    return report_frame(
        spark, [list(map(row.get, ARRIVAL_COLUMNS)) for row in rows], schema
    )


@pytest.fixture
def table_writes(monkeypatch):
    """Capture the DataFrames written to the compacted table."""
    written_dfs = []

    def spy_replacing(df, path):
        written_dfs.append(df)
        return replacing(df, path)

    monkeypatch.setattr(upkeep, "replacing", spy_replacing)
    return written_dfs


def test_compaction_counts_deliveries_rejects_undated_rows_and_overwrites_output(
    spark, tmp_path
):
    paths = str(tmp_path / "table"), str(tmp_path / "rejects")
    upkeep.compact_archive(
        _make_archive(spark, {"predicted_at": "2026-05-01T00:00:00Z"}, {}), *paths
    )

    base_row = {
        "predicted_at": "2026-06-01T23:59:59Z",
        "time_to_live": "2026-06-31T00:00:00Z",
    }
    rows = [
        base_row | {"time_to_station": value}
        for value in ("7", "7", "07", " 7", "9" * 19)
    ]
    clean_df, rejected_df = upkeep.compact_archive(
        _make_archive(spark, *rows, {"predicted_at": "x"}), *paths
    )

    feed_date = date(2026, 6, 1)
    predicted_at = datetime(2026, 6, 1, 23, 59, 59)
    assert_same_rows(
        clean_df.select(
            "feed_date", "predicted_at", "time_to_live", "time_to_station", "deliveries"
        ),
        [
            (feed_date, predicted_at, None, *rest)
            for rest in ((7, 2), (7, 1), (None, 1), (None, 1))
        ],
    )
    assert rejected_df.select("predicted_at", "deliveries").collect() == [("x", 1)]
    assert [path.name for path in tmp_path.glob("table/feed_date=*")] == [
        "feed_date=2026-06-01"
    ]


def test_compaction_refuses_to_overwrite_its_input(spark, tmp_path):
    archive_df = write_parquet(_make_archive(spark, {}), str(tmp_path / "archive"))
    with pytest.raises(ValueError, match="its own input"):
        upkeep.compact_archive(
            archive_df, str(tmp_path / "table"), str(tmp_path / "archive")
        )


def test_compaction_shuffles_once_without_intermediate_copy(
    spark, tmp_path, table_writes
):
    row = {"predicted_at": "2026-06-01T08:00:00Z"}
    archive_df = write_parquet(
        _make_archive(spark, row, row, {}), str(tmp_path / "archive")
    )
    upkeep.compact_archive(
        archive_df, str(tmp_path / "table"), str(tmp_path / "rejects")
    )

    (written_df,) = table_writes
    assert sorted(written_df.inputFiles()) == sorted(archive_df.inputFiles())
    assert get_physical_plan(written_df).count("Exchange") == 1


def test_compaction_splits_skewed_line_across_tasks_and_still_deduplicates(
    spark, tmp_path
):
    base_row = {"predicted_at": "2026-06-01T08:00:00Z", "line_name": "Red"}
    rows = [base_row | {"arrival_id": str(arrival_id)} for arrival_id in range(1000)]
    paths = str(tmp_path / "table"), str(tmp_path / "rejects")
    clean_df, _ = upkeep.compact_archive(
        _make_archive(spark, *rows, *rows), *paths, rows_per_task=100
    )

    assert_same_rows(
        clean_df.select("arrival_id", "deliveries"),
        [(r["arrival_id"], 2) for r in rows],
    )
    assert (
        max(
            row_count
            for _, row_count in clean_df.groupBy("_metadata.file_name")
            .count()
            .collect()
        )
        <= 100
    )


def test_compaction_preaggregates_heavily_duplicated_rows_before_range_partitioning(
    spark, tmp_path, table_writes
):
    duplicate_row = {"predicted_at": "2026-06-01T08:00:00Z"}
    rows = (
        [duplicate_row, {}] * 300
        + [duplicate_row | {"towards": ""}] * 2
        + [{"towards": ""}]
    )
    paths = str(tmp_path / "table"), str(tmp_path / "rejects")
    clean_df, rejected_df = upkeep.compact_archive(
        _make_archive(spark, *rows), *paths, rows_per_task=100
    )

    assert_same_rows(clean_df.select("towards", "deliveries"), [(None, 300), ("", 2)])
    assert_same_rows(
        rejected_df.select("towards", "deliveries"), [(None, 300), ("", 1)]
    )
    _, upstream_plan = get_physical_plan(table_writes[0]).split(
        "Exchange rangepartitioning"
    )
    assert "partial_sum" in upstream_plan


def test_consolidation_merges_overlapping_and_adjacent_intervals_idempotently(
    spark, tmp_path
):
    def to_date(day):
        return day and date(2020, 1, day)

    def consolidate(links):
        star = make_star(spark, stations=[(1,)], lines=[(1,)], station_lines=links)
        return upkeep.consolidate_service_history(
            star, f"{tmp_path}/clean", f"{tmp_path}/rejects"
        )

    valid_rows = [(5, None, 1, 9), (5, None, 1, 9), (4, True, 2, 3), (6, False, 10, 10)]
    valid_rows += [(7, None, 12, None), (8, None, 20, 21)]
    invalid_rows = [(9, None, 11, 10), (10, None, None, 11)]
    links = [
        (key, 1, 1, flag, *map(to_date, days))
        for key, flag, *days in valid_rows + invalid_rows
    ]
    links += [(11, 2, 1, None, to_date(11)), (12, 1, None, None, to_date(11))]
    clean_df, rejected_df = consolidate(links)

    intervals = [
        (4, 1, 1, True, to_date(1), to_date(10)),
        (7, 1, 1, False, to_date(12), None),
    ]
    assert_same_rows(clean_df, [(*intervals[0], 3), (*intervals[1], 2)])
    assert_same_rows(rejected_df.select("station_line_id"), [(9,), (10,), (11,), (12,)])
    assert_same_rows(consolidate(intervals).clean.drop("merged_rows"), intervals)


def test_call_ends_when_prediction_gap_exceeds_ten_minutes(spark):
    def make_ts(minute, second=0):
        return datetime(2026, 6, 1, 8, minute, second)

    call_key = {"line_name": "Red", "vehicle_id": "1", "station_name": "Ash"}
    times = [
        (make_ts(5), make_ts(30)),
        (make_ts(15), make_ts(20)),
        (make_ts(15), make_ts(20)),
        (make_ts(15), make_ts(21)),
    ]
    times.append((make_ts(25, 1), make_ts(40)))
    rows = [
        call_key
        | {
            "predicted_at": f"{predicted.isoformat()}Z",
            "expected_arrival": f"{expected.isoformat()}Z",
        }
        for predicted, expected in times
    ]
    assert_same_rows(
        summarize_calls(_make_archive(spark, *rows)).drop(*call_key),
        [
            (make_ts(5), make_ts(15), make_ts(21), 4),
            (make_ts(25, 1), make_ts(25, 1), make_ts(40), 1),
        ],
    )
