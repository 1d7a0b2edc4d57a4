"""Producers and consumers of the arrival feed, run until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.plans.shared_sql import train_call_ctes
from railhouse.scratch import scratch_folder
from railhouse.sources.tables import ParquetFolder
from railhouse.streaming import consumers, producers, upserts
from railhouse.streaming.inputs import stream_responses
from railhouse.streaming.messages import ARRIVAL_COLUMNS, ARRIVAL_FIELDS
from railhouse.streaming.runner import monitor_queries, create_scratch_run
from railhouse.streaming.topics import FolderTopic, read_message_stream

_FIELDS = ", ".join(
    f"item ->> '$.{json_field}' AS {name}"
    for json_field, name in ARRIVAL_FIELDS.items()
)
_ELEMENTS = """(
    FROM (
        SELECT poll_id, generate_subscripts(items, 1)::INT AS element_no, unnest(items) AS item
        FROM (
            SELECT poll_id, json_extract(try_cast(body AS JSON), '$[*]') AS items
            FROM arrival_snapshots WHERE http_status < 400
        )
    ) WHERE json_type(item) = 'OBJECT')"""
DECODED = f"""(
    SELECT * EXCLUDE (item), (json_type(item) = 'OBJECT') IS TRUE AS readable, {_FIELDS}
    FROM (SELECT *, try_cast(message_value AS JSON) AS item FROM arrival_messages))"""


def _read_response_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_responses(
        spark, ParquetFolder(spark, data_dir).location("arrival_snapshots")
    )


def _read_published_messages(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    return topic.read(spark).selectExpr(
        "message_seq AS poll_id",
        "cast(element_no AS int) AS element_no",
        "message_key",
        "message_value",
    )


def publish_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the landed responses as 13-field JSON messages and return the topic's contents."""
    topic = FolderTopic(scratch_folder(spark, "topic"))
    monitor_queries(
        producers.publish_arrivals(
            _read_response_stream(spark, data_dir), topic, create_scratch_run(spark)
        )
    )
    return _read_published_messages(spark, topic)


_WHOLE_SECONDS = """if(
    json_type(item, '$.timeToStation') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND try_cast(item ->> '$.timeToStation' AS DOUBLE) % 1 = 0,
    item -> '$.timeToStation', NULL)"""
_MEMBER_VALUES = {
    json_field: f"to_json(item ->> '$.{json_field}')" for json_field in ARRIVAL_FIELDS
}
_MEMBERS = ", ".join(
    f"""'"{json_field}":' || {value}"""
    for json_field, value in (
        _MEMBER_VALUES | {"timeToStation": _WHOLE_SECONDS}
    ).items()
)
PUBLISH_ARRIVALS_SQL = f"""
    SELECT poll_id, element_no, item ->> '$.id' AS message_key,
           '{{' || concat_ws(',', {_MEMBERS}) || '}}' AS message_value
    FROM {_ELEMENTS}"""


def forward_raw_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each raw prediction and return the messages with their JSON field counts."""
    topic = FolderTopic(scratch_folder(spark, "topic"))
    monitor_queries(
        producers.forward_raw_arrivals(
            _read_response_stream(spark, data_dir), topic, create_scratch_run(spark)
        )
    )
    field_count = F.size(F.json_object_keys("message_value"))
    return _read_published_messages(spark, topic).withColumn(
        "member_count", field_count
    )


def archive_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the messages into a CSV archive and return its contents."""
    path = scratch_folder(spark, "archive")
    monitor_queries(
        consumers.archive_arrivals(
            read_message_stream(spark, data_dir), path, create_scratch_run(spark)
        )
    )
    return consumers.read_archive(spark, path)


ARCHIVE_ARRIVALS_SQL = f"""
    SELECT nullif(COLUMNS(*), '') AS '\\0'
    FROM (SELECT {", ".join(ARRIVAL_COLUMNS)} FROM {DECODED})"""


def archive_to_train_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the messages into a CSV archive and return the train calls derived from it."""
    messages = read_message_stream(spark, data_dir)
    path = scratch_folder(spark, "archive")
    return consumers.archive_and_find_calls(messages, path, create_scratch_run(spark))


ARCHIVE_TO_TRAIN_CALLS_SQL = f"""
    WITH arrival_archive AS ({ARCHIVE_ARRIVALS_SQL}), {train_call_ctes()}
    SELECT line_name, vehicle_id, station_name, min(made) AS first_predicted,
           max(made) AS last_predicted, arrival, count(*) AS predictions
    FROM outcomes GROUP BY line_name, vehicle_id, station_name, call_no, arrival"""


def split_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate valid messages from empty or malformed ones and return the reject table."""
    valid_path = scratch_folder(spark, "arrivals")
    rejects_path = scratch_folder(spark, "rejects")
    messages = read_message_stream(spark, data_dir)
    monitor_queries(
        consumers.split_bad_messages(
            messages, valid_path, rejects_path, create_scratch_run(spark)
        )
    )
    return consumers.read_rejects(spark, rejects_path)


SPLIT_BAD_MESSAGES_SQL = rf"""
    SELECT message_seq, message_key, message_value,
           if(regexp_full_match(concat(message_value), '[ \t\r\n]*'), 'empty', 'malformed')
               AS reason
    FROM {DECODED} WHERE NOT readable"""


def upsert_arrivals_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest predictions by station, vehicle and time, and return the table."""
    path = scratch_folder(spark, "by_vehicle")
    monitor_queries(
        upserts.upsert_by_vehicle(
            read_message_stream(spark, data_dir), path, create_scratch_run(spark)
        )
    )
    return upserts.read_keyed_table(spark, path)


_BY_VEHICLE = """
    concat_ws('_', station_name, vehicle_id, predicted_at) AS rowkey, station_name AS station,
    line_name AS line, towards, expected_arrival AS arrival, vehicle_id AS vehicle,
    platform_name AS platform, direction, destination_name AS destination, time_to_station"""
UPSERT_ARRIVALS_BY_VEHICLE_SQL = f"""
    SELECT {_BY_VEHICLE} FROM {DECODED} WHERE rowkey <> ''
    QUALIFY message_seq = max(message_seq) OVER (PARTITION BY rowkey)"""


def upsert_arrivals_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest predictions by station, line, direction and time, and return the table."""
    path = scratch_folder(spark, "by_direction")
    monitor_queries(
        upserts.upsert_by_direction(
            read_message_stream(spark, data_dir), path, create_scratch_run(spark)
        )
    )
    return upserts.read_keyed_table(spark, path)


UPSERT_ARRIVALS_BY_DIRECTION_SQL = f"""
    SELECT rowkey, {", ".join(f"concat({name}) AS {name}" for name in upserts.DIRECTION_COLUMNS)}
    FROM (
        SELECT *, concat_ws(
            '_', ifnull(station_name, 'unknown'), ifnull(line_name, 'unknown'),
            ifnull(direction, 'unknown'),
            ifnull(predicted_at, floor(epoch(received_at))::BIGINT::VARCHAR)
        ) AS rowkey
        FROM {DECODED} WHERE readable
    )
    QUALIFY message_seq = max(message_seq) OVER (PARTITION BY rowkey)"""


def live_arrivals_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run producer and consumer from responses to the keyed table; return its first five rows."""
    topic = FolderTopic(scratch_folder(spark, "topic"))
    path = scratch_folder(spark, "by_vehicle")
    responses = _read_response_stream(spark, data_dir)
    return upserts.run_live_arrivals(
        spark, responses, topic, path, create_scratch_run(spark)
    )


LIVE_ARRIVALS_END_TO_END_SQL = f"""
    SELECT *, count(*) OVER () AS table_rows FROM (
        SELECT {_BY_VEHICLE} FROM (SELECT poll_id, element_no, {_FIELDS} FROM {_ELEMENTS})
        WHERE rowkey <> ''
        QUALIFY row_number() OVER (PARTITION BY rowkey ORDER BY poll_id DESC, element_no DESC) = 1
    ) ORDER BY rowkey LIMIT 5"""
