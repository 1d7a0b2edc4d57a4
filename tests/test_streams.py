"""Streaming results match batch results regardless of batching, order, restarts and replays."""

import json
import shutil
import threading
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException

from railhouse.operators.rows import report_frame
from railhouse.plans import feed as feed_plans
from railhouse.plans import monitors as monitor_plans
from railhouse.sources.filesystem import Journal
from railhouse.sources.tables import read_star
from railhouse.sources.versioned import VersionedTable
from railhouse.streaming import consumers, monitors, totals, upserts
from railhouse.streaming.inputs import (
    CHANGE_SCHEMA,
    RESPONSE_SCHEMA,
    stream_parquet,
    stream_responses,
)
from railhouse.streaming.runner import Run, monitor_queries
from railhouse.streaming.topics import MESSAGE_SCHEMA, FolderTopic
from railhouse.streaming.upserts import LiveMode
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_star,
    datetime_from_seconds,
    count_shuffled_rows,
)


class Consumer(NamedTuple):
    start: Callable
    read: Callable
    sql: str
    table: str = "arrival_messages"
    schema: str = MESSAGE_SCHEMA
    needs_star: bool = False


def split_messages(messages, path, run):
    return consumers.split_bad_messages(messages, f"{path}-good", path, run)


CONSUMERS = {
    "archive": Consumer(
        consumers.archive_arrivals,
        consumers.read_archive,
        feed_plans.ARCHIVE_ARRIVALS_SQL,
    ),
    "rejects": Consumer(
        split_messages, consumers.read_rejects, feed_plans.SPLIT_BAD_MESSAGES_SQL
    ),
    "by vehicle": Consumer(
        upserts.upsert_by_vehicle,
        upserts.read_keyed_table,
        feed_plans.UPSERT_ARRIVALS_BY_VEHICLE_SQL,
    ),
    "by direction": Consumer(
        upserts.upsert_by_direction,
        upserts.read_keyed_table,
        feed_plans.UPSERT_ARRIVALS_BY_DIRECTION_SQL,
    ),
    "health": Consumer(
        monitors.track_feed_health,
        monitors.read_feed_health,
        monitor_plans.STREAM_FEED_HEALTH_SQL,
    ),
    "activity": Consumer(
        monitors.track_line_activity,
        monitors.read_line_activity,
        monitor_plans.STREAM_LINE_ACTIVITY_SQL,
    ),
    "runs": Consumer(
        monitors.track_train_runs,
        monitors.read_train_runs,
        monitor_plans.STREAM_TRAIN_RUNS_SQL,
    ),
    "boards": Consumer(
        monitors.track_departure_boards,
        monitors.read_departure_boards,
        monitor_plans.STREAM_DEPARTURE_BOARD_SQL,
    ),
    "unique": Consumer(
        monitors.keep_unique_predictions,
        monitors.read_unique_predictions,
        monitor_plans.STREAM_UNIQUE_PREDICTIONS_SQL,
    ),
    "unlisted": Consumer(
        monitors.track_unlisted_stops,
        monitors.read_unlisted_stops,
        monitor_plans.STREAM_UNLISTED_STOPS_SQL,
        needs_star=True,
    ),
    "totals": Consumer(
        totals.track_yearly_totals,
        totals.read_yearly_totals,
        monitor_plans.STREAM_RIDERSHIP_TOTALS_SQL,
        table="ridership_changes",
        schema=CHANGE_SCHEMA,
        needs_star=True,
    ),
}


class ConsumerHarness:
    """Runs one consumer with its own landing, output and checkpoint directories."""

    def __init__(self, spark, base_dir: Path, name: str, star=None):
        self.spark = spark
        self.consumer = CONSUMERS[name]
        self.star = star
        self.landing = base_dir / "landing"
        self.checkpoint = base_dir / "checkpoint"
        self.output = str(base_dir / "output")
        self.landing.mkdir()

    def input_files(self, data_dir: str) -> list[Path]:
        return sorted(Path(data_dir, f"{self.consumer.table}.parquet").iterdir())

    def land(self, rows) -> None:
        df = report_frame(self.spark, rows, self.consumer.schema)
        df.coalesce(1).write.mode("append").parquet(str(self.landing))

    def start(self, interval=None):
        stream_df = stream_parquet(
            self.spark, str(self.landing), self.consumer.schema, 1
        )
        inputs = (stream_df, self.star) if self.consumer.needs_star else (stream_df,)
        return self.consumer.start(
            *inputs, self.output, Run(str(self.checkpoint), interval)
        )

    def run(self):
        return monitor_queries(self.start())

    def forget_commit(self, batch_id: int) -> None:
        """Delete a batch's checkpoint commit to simulate a crash right after it was written."""
        for name in (f"{batch_id}", f".{batch_id}.crc"):
            (self.checkpoint / "commits" / name).unlink()

    def result(self):
        return self.consumer.read(self.spark, self.output)


def make_message(seq: int, predicted: int, received: int | None = None, **fields):
    """Build an arrival message for one train and station, with times in epoch seconds."""
    defaults = {"lineName": "Red", "vehicleId": "1", "stationName": "Ash"}
    payload = (
        defaults
        | {"timestamp": f"{datetime_from_seconds(predicted).isoformat()}Z"}
        | fields
    )
    return (
        seq,
        None,
        datetime_from_seconds(predicted if received is None else received),
        None,
        json.dumps(payload),
    )


@pytest.mark.parametrize("name", CONSUMERS)
def test_result_is_unaffected_by_batch_order_restart_and_replay(
    spark, awkward_dir, tmp_path, name
):
    harness = ConsumerHarness(spark, tmp_path, name, read_star(spark, awkward_dir))
    *initial_files, last_file = harness.input_files(awkward_dir)
    for file in initial_files:
        shutil.copy(file, harness.landing)
    assert [report.batch_id for report in harness.run()] == [0, 1]

    harness.forget_commit(1)
    shutil.copy(last_file, harness.landing)
    assert [report.batch_id for report in harness.run()] == [1, 2]
    assert_matches_sql(harness.result(), harness.consumer.sql, awkward_dir)


@pytest.mark.parametrize(
    ("name", "commits"), [("activity", 2), ("runs", 1), ("totals", 2)]
)
def test_recovers_from_failure_before_last_commit_of_batch(
    spark, awkward_dir, tmp_path, monkeypatch, name, commits
):
    harness = ConsumerHarness(spark, tmp_path, name, read_star(spark, awkward_dir))
    for file in harness.input_files(awkward_dir):
        shutil.copy(file, harness.landing)
    original_add, batch_commits = Journal.add, []

    def fail_on_last_commit(journal, entry):
        if 1 in entry.get("batches", {}).values():
            batch_commits.append(entry)
            if len(batch_commits) == commits:
                raise InterruptedError
        original_add(journal, entry)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Journal, "add", fail_on_last_commit)
        harness.run()
    assert len(batch_commits) == commits

    harness.run()
    assert_matches_sql(harness.result(), harness.consumer.sql, awkward_dir)


def test_split_reports_batch_counts_and_routes_each_record_to_one_output(
    spark, tmp_path
):
    harness = ConsumerHarness(spark, tmp_path, "rejects")
    # Synthetic data: a truncated message between two valid ones.
    harness.land(
        [
            make_message(1, 0),
            (2, None, datetime_from_seconds(0), "k", '{"id": "cut'),
            make_message(3, 0),
        ]
    )

    assert harness.run() == [(0, 3, 1)]
    assert harness.run() == []
    assert harness.result().collect() == [(2, "k", '{"id": "cut', "malformed")]
    valid_df = spark.read.parquet(f"{harness.output}-good").select(
        "message_seq", "station_name"
    )
    assert_same_rows(valid_df, [(1, "Ash"), (3, "Ash")])


def test_split_runs_one_job_per_output_and_reports_full_counts_on_replay(
    spark, tmp_path
):
    harness = ConsumerHarness(spark, tmp_path, "rejects")
    sc = spark.sparkContext
    harness.land(
        [
            make_message(1, 0),
            make_message(1, 0),
            (2, None, datetime_from_seconds(0), None, None),
        ]
    )

    query = harness.start()
    assert monitor_queries(query) == [(0, 3, 1)]
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(sc.statusTracker().getJobIdsForGroup(query.runId)) == 2

    harness.forget_commit(0)
    assert harness.run() == [(0, 3, 1)]
    harness.land([])
    assert harness.run() == [(1, 0, 0)]
    harness.land([(3, None, datetime_from_seconds(0), None, "")] * 2)
    assert harness.run() == [(2, 2, 2)]
    assert_same_rows(
        harness.result(), [(2, None, None, "empty"), *[(3, None, "", "empty")] * 2]
    )
    assert_same_rows(
        spark.read.parquet(f"{harness.output}-good").select("message_seq"), [(1,), (1,)]
    )


def test_split_caches_raw_payload_only_for_rejects(spark, tmp_path, monkeypatch):
    original_rejected_messages = consumers.rejected_messages
    decoded_rows = []

    def spy_rejected_messages(decoded_df):
        decoded_rows.extend(
            decoded_df.select("station_name", "message_key", "message_value").collect()
        )
        return original_rejected_messages(decoded_df)

    monkeypatch.setattr(consumers, "rejected_messages", spy_rejected_messages)
    # Synthetic data: a valid message and a truncated one.
    rows = [
        (1, None, datetime_from_seconds(0), "a", '{"stationName": "Ash"}'),
        (2, None, datetime_from_seconds(0), "b", "{"),
    ]
    rejected_df = _run_consumer(spark, tmp_path, "rejects", rows)

    assert rejected_df.collect() == [(2, "b", "{", "malformed")]
    assert_same_rows(decoded_rows, [("Ash", None, None), (None, "b", "{")])


def test_late_message_merges_two_train_runs_across_hour_boundary(spark, tmp_path):
    harness = ConsumerHarness(spark, tmp_path, "runs")
    harness.land(
        [
            make_message(1, 0),
            make_message(2, 6900),
            make_message(3, 8100, stationName="Elm"),
        ]
    )
    harness.run()
    assert harness.result().count() == 3
    initial_files = set(harness.result().inputFiles())

    harness.land(
        [make_message(4, 7500, received=11_100), make_message(5, 300, received=3901)]
    )
    harness.run()
    assert_same_rows(
        harness.result().drop("line_name", "vehicle_id"),
        [
            (datetime_from_seconds(0), datetime_from_seconds(0), 1, 1),
            (datetime_from_seconds(6900), datetime_from_seconds(8100), 3, 2),
        ],
    )
    assert initial_files < set(harness.result().inputFiles())


def test_far_future_event_time_does_not_drop_other_predictions(spark, tmp_path):
    harness = ConsumerHarness(spark, tmp_path, "activity")
    for row in (make_message(1, 10**9, received=0), make_message(2, 10)):
        harness.land([row])
        harness.run()
    assert harness.result().count() == 2


def test_correction_can_remove_a_year_or_set_its_total_to_null(spark, tmp_path):
    star = make_star(
        spark,
        dates=[(year, year, None, None, True) for year in (2018, 2019, 2020)],
        ridership=[(1, None, 2018, 10), (1, None, 2018, 10), (2, None, 2019, 20)],
    )
    harness = ConsumerHarness(spark, tmp_path, "totals", star)

    def make_change(fact_id, year, total, updated_at):
        return (
            fact_id,
            None,
            year,
            total,
            *[None] * 5,
            datetime_from_seconds(updated_at),
        )

    harness.run()
    assert_same_rows(harness.result(), [(2018, 1, 10), (2019, 1, 20)])
    for rows in (
        [make_change(1, 2020, 11, 5), make_change(2, 2019, None, 5)],
        [make_change(1, 2018, 99, 4)],
    ):
        harness.land(rows)
        harness.run()
        assert_same_rows(harness.result(), [(2019, 1, None), (2020, 1, 11)])


def test_lookup_of_min_and_max_fact_ids_prunes_other_partitions(spark, tmp_path):
    columns = ("id AS entry_exit_id", "1L AS date_id", "id AS total_entry_exit")
    facts_df = spark.range(5_000).selectExpr(*columns)
    versions = totals.FactVersions(facts_df, str(tmp_path))
    partitions = sorted(
        tmp_path.glob("*/id_range=*"), key=lambda path: int(path.name.split("=")[1])
    )
    assert len(partitions) > 8
    # Corrupt the middle partitions so that reading any of them would fail.
    for file in (
        file for partition in partitions[1:-1] for file in partition.glob("*.parquet")
    ):
        file.write_bytes(b"damaged")

    result_df = versions.current(facts_df.filter("entry_exit_id IN (0, 4999)"))
    assert_same_rows(result_df, [(0, 1, 0, None), (4999, 1, 4999, None)])


def _run_consumer(spark, tmp_path, name, *batches, star=None):
    harness = ConsumerHarness(spark, tmp_path, name, star)
    for batch in batches:
        harness.land(batch)
    harness.run()
    return harness.result()


def test_upsert_by_direction_fills_key_defaults_and_keeps_latest_message(
    spark, tmp_path
):
    first_batch = [
        make_message(5, 0, direction="in", towards="North"),
        make_message(6, 0, 77, timestamp=None),
    ]
    second_batch = [make_message(4, 0, direction="in", towards="older")]
    result_df = _run_consumer(
        spark, tmp_path, "by direction", first_batch, second_batch
    )
    assert_same_rows(
        result_df.select("rowkey", "towards", "direction"),
        [
            ("Ash_Red_in_1970-01-01T00:00:00Z", "North", "in"),
            ("Ash_Red_unknown_77", "", ""),
        ],
    )


def test_departure_board_shows_first_two_trains_of_latest_poll(spark, tmp_path):
    def make_prediction(predicted, vehicle_id, expected):
        expected_arrival = f"{datetime_from_seconds(expected).isoformat()}Z"
        return make_message(
            0, predicted, vehicleId=vehicle_id, expectedArrival=expected_arrival
        )

    first_batch = [
        make_prediction(60, "b", 300),
        make_prediction(60, "c", 200),
        make_prediction(60, "c", 500),
    ]
    second_batch = [make_prediction(60, "a", 300), make_prediction(30, "stale", 40)]
    boards_df = _run_consumer(spark, tmp_path, "boards", first_batch, second_batch)
    assert_same_rows(
        boards_df.drop("station_name", "line_name"),
        [
            (1, "c", datetime_from_seconds(200), datetime_from_seconds(60)),
            (2, "a", datetime_from_seconds(300), datetime_from_seconds(60)),
        ],
    )


def test_closed_and_unknown_stops_are_unlisted(spark, tmp_path):
    closed_date = datetime_from_seconds(0).date()
    star = make_star(
        spark,
        lines=[(1, "Red")],
        stations=[(1, None, "Ash"), (2, None, "Elm")],
        station_lines=[(1, 1, 1), (2, 2, 1, None, closed_date, closed_date)],
    )
    first_batch = [
        make_message(1, 5),
        make_message(2, 9, stationName="Elm"),
        make_message(3, 7, stationName="ash"),
    ]
    second_batch = [make_message(4, 2, stationName="Elm")]
    assert_same_rows(
        _run_consumer(
            spark, tmp_path, "unlisted", first_batch, second_batch, star=star
        ),
        [
            ("Red", "Elm", 2, datetime_from_seconds(2), datetime_from_seconds(9), True),
            (
                "Red",
                "ash",
                1,
                datetime_from_seconds(7),
                datetime_from_seconds(7),
                False,
            ),
        ],
    )


def test_duplicate_and_incomplete_warehouse_rows_do_not_double_count_messages(
    spark, tmp_path
):
    star = make_star(
        spark,
        lines=[(1, "Red"), (1, "Red"), (2, None)],
        stations=[
            (1, None, "Ash"),
            (1, None, "Ash"),
            (2, None, "Ash"),
            (3, None, None),
        ],
        station_lines=[
            (1, 2, 1),
            (1, 2, 1),
            (2, 1, 2),
            (3, 3, 1),
            (4, None, 1),
            (5, 1, None),
        ],
    )
    blue_message = make_message(1, 5, lineName="Blue")
    first_batch = [
        blue_message,
        blue_message,
        make_message(2, 6),
        make_message(3, 7, lineName=None),
    ]
    last_batch = [
        make_message(4, 8, stationName=None),
        make_message(5, 9, stationName=""),
    ]
    assert_same_rows(
        _run_consumer(
            spark, tmp_path, "unlisted", first_batch, [], last_batch, star=star
        ),
        [
            (
                "Blue",
                "Ash",
                2,
                datetime_from_seconds(5),
                datetime_from_seconds(5),
                True,
            ),
            ("Red", "", 1, datetime_from_seconds(9), datetime_from_seconds(9), False),
        ],
    )


def test_all_stops_are_unlisted_when_warehouse_is_empty(spark, tmp_path):
    unlisted_df = _run_consumer(
        spark, tmp_path, "unlisted", [make_message(1, 5)], star=make_star(spark)
    )
    assert unlisted_df.collect() == [
        ("Red", "Ash", 1, datetime_from_seconds(5), datetime_from_seconds(5), False)
    ]


def test_batches_do_not_shuffle_a_warehouse_too_large_to_broadcast(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    star = make_star(
        session,
        lines=[(1, "Red")],
        stations=[(n, None, f"Halt {n}") for n in range(500)],
        station_lines=[(n, n, 1) for n in range(500)],
    )
    original_merge = VersionedTable.merge
    shuffled_row_counts = []

    def spy_merge(table, changes, batch):
        shuffled_row_counts.append(count_shuffled_rows(changes))
        original_merge(table, changes, batch)

    monkeypatch.setattr(VersionedTable, "merge", spy_merge)
    batch = [make_message(1, 5), make_message(2, 5, stationName="Halt 7")]
    unlisted_df = _run_consumer(session, tmp_path, "unlisted", batch, batch, star=star)

    assert unlisted_df.collect() == [
        ("Red", "Ash", 2, datetime_from_seconds(5), datetime_from_seconds(5), False)
    ]
    # Each batch shuffles three rows: its two stops, then the unlisted one again.
    assert shuffled_row_counts == [3, 3]


@pytest.mark.parametrize("fails", [False, True])
def test_cached_warehouse_is_unpersisted_when_stream_terminates(spark, tmp_path, fails):
    spark.catalog.clearCache()
    harness = ConsumerHarness(
        spark, tmp_path, "unlisted", make_star(spark, stations=[(1, None, "Ash")])
    )
    harness.land([make_message(1, 5)])
    if fails:
        # Add a corrupt input file to make the stream fail.
        (harness.landing / "late.parquet").write_bytes(b"damaged")

    query = harness.start()
    with pytest.raises(StreamingQueryException) if fails else nullcontext():
        monitor_queries(query)
    for thread in threading.enumerate():
        if thread.name.endswith(query.runId):
            thread.join()
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_feed_health_counts_messages_filtered_out_by_other_monitors(spark, tmp_path):
    # Synthetic data: the last message of this batch is truncated.
    first_batch = [
        make_message(1, 0, 3600),
        make_message(2, 0, 3601),
        (3, None, datetime_from_seconds(3700), None, "{"),
    ]
    second_batch = [make_message(4, 0, 3650, timestamp="soon")]
    assert_same_rows(
        _run_consumer(spark, tmp_path, "health", first_batch, second_batch),
        [
            ("Red", datetime_from_seconds(3600), 3, 0, 1, 1, 3601.0),
            (None, datetime_from_seconds(3600), 1, 1, 0, 0, None),
        ],
    )


def test_monitor_queries_retains_only_latest_reports(spark, tmp_path):
    harness = ConsumerHarness(spark, tmp_path, "archive")
    for seq in range(3):
        harness.land([make_message(seq, 0)])
    assert monitor_queries(harness.start(), kept=2) == [(1, 1, 0), (2, 1, 0)]


def test_stream_with_trigger_interval_stays_active(spark, tmp_path):
    harness = ConsumerHarness(spark, tmp_path, "by vehicle")
    query = harness.start(interval="100 milliseconds")
    try:
        for seq, platform in ((2, "newer"), (1, "older")):
            harness.land([make_message(seq, 0, platformName=platform)])
            time.sleep(0.2)
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert harness.result().select("platform").collect() == [("newer",)]


def test_producer_and_consumer_resume_separately(spark, awkward_dir, tmp_path):
    landing_dir = tmp_path / "responses"
    table_path = str(tmp_path / "table")
    topic = FolderTopic(str(tmp_path / "topic"))
    run = Run(str(tmp_path / "checkpoint"))
    landing_dir.mkdir()

    def run_pipeline(mode):
        responses_df = stream_responses(spark, str(landing_dir))
        return upserts.run_live_arrivals(
            spark, responses_df, topic, table_path, run, mode
        )

    first_file, second_file, third_file = Path(
        awkward_dir, "arrival_snapshots.parquet"
    ).iterdir()
    shutil.copy(first_file, landing_dir)
    assert run_pipeline(LiveMode.PRODUCER) is None
    shutil.copy(second_file, landing_dir)
    assert run_pipeline(LiveMode.CONSUMER).count() == 5
    shutil.copy(third_file, landing_dir)
    assert_matches_sql(
        run_pipeline(LiveMode.BOTH),
        feed_plans.LIVE_ARRIVALS_END_TO_END_SQL,
        awkward_dir,
    )


def test_live_table_preserves_non_integer_time_to_station(spark, tmp_path):
    times_to_station = [30, "due", 1.5]
    body = json.dumps(
        [{"vehicleId": n, "timeToStation": t} for n, t in enumerate(times_to_station)]
    )
    landing_dir = str(tmp_path / "responses")
    table_path = str(tmp_path / "table")
    report_frame(
        spark, [(1, datetime_from_seconds(0), 200, body)], RESPONSE_SCHEMA
    ).write.parquet(landing_dir)
    topic = FolderTopic(str(tmp_path / "topic"))
    run = Run(str(tmp_path / "checkpoint"))

    result_df = upserts.run_live_arrivals(
        spark, stream_responses(spark, landing_dir), topic, table_path, run
    )
    assert [row.time_to_station for row in result_df.collect()] == ["30", "due", "1.5"]


def test_producer_and_consumer_with_trigger_interval_run_until_stopped(
    spark, awkward_dir, tmp_path
):
    session = spark.newSession()
    responses_df = stream_responses(session, f"{awkward_dir}/arrival_snapshots.parquet")
    topic = FolderTopic(str(tmp_path / "topic"))
    table_path = str(tmp_path / "table")
    run = Run(str(tmp_path / "checkpoint"), interval="200 milliseconds")

    def has_merges():
        table = VersionedTable(spark, table_path, upserts.LATEST_MESSAGE_RULE)
        return table.exists and table.merges

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            upserts.run_live_arrivals, session, responses_df, topic, table_path, run
        )
        deadline = time.monotonic() + 180
        try:
            while not (future.done() or has_merges()) and time.monotonic() < deadline:
                time.sleep(0.2)
            assert len(session.streams.active) == 2
        finally:
            for query in session.streams.active:
                query.stop()
    assert_matches_sql(
        future.result(), feed_plans.LIVE_ARRIVALS_END_TO_END_SQL, awkward_dir
    )


def test_stream_parquet_repartitions_single_file_but_not_directory(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    spark.range(1_000, numPartitions=1).write.parquet(str(landing_dir))

    def count_rows_per_partition(path: Path) -> list[int]:
        counts = []

        def record_counts(batch_df, _):
            counts.extend(
                row["count"] for row in batch_df.groupBy("task").count().collect()
            )

        stream_df = stream_parquet(spark, str(path), "id long")
        partition_ids_df = stream_df.selectExpr("spark_partition_id() AS task")
        monitor_queries(
            Run(f"{tmp_path}/progress-{path.stem}").for_each_batch(
                partition_ids_df, record_counts
            )
        )
        return counts

    partition_sizes = count_rows_per_partition(next(landing_dir.glob("*.parquet")))
    assert (
        sum(partition_sizes) == 1_000
        and len(partition_sizes) == spark.sparkContext.defaultParallelism
    )
    assert count_rows_per_partition(landing_dir) == [1_000]
