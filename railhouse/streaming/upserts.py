"""Keyed prediction tables, upserted so that the latest message for each key is retained."""

from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railhouse.functions.times import seconds_of
from railhouse.sources.versioned import MergeRule, VersionedTable
from railhouse.streaming.consumers import decode_and_count
from railhouse.streaming.producers import forward_raw_arrivals
from railhouse.streaming.runner import Run, monitor_queries
from railhouse.streaming.topics import MESSAGE_ORDER, Topic

LATEST_MESSAGE_RULE = MergeRule.newest(["rowkey"], MESSAGE_ORDER)

# Maps each column of the vehicle-keyed table to its source arrival column.
VEHICLE_COLUMN_MAP = {
    "station": "station_name",
    "line": "line_name",
    "towards": "towards",
    "arrival": "expected_arrival",
    "vehicle": "vehicle_id",
    "platform": "platform_name",
    "direction": "direction",
    "destination": "destination_name",
    "time_to_station": "time_to_station",
}

# Columns of the direction-keyed table.
DIRECTION_COLUMNS = (
    "station_name",
    "line_name",
    "towards",
    "expected_arrival",
    "platform_name",
    "direction",
    "time_to_station",
    "vehicle_id",
)


def key_by_vehicle(decoded_df: DataFrame) -> DataFrame:
    """Key rows by station, vehicle and time, omitting null key parts and dropping empty keys."""
    return decoded_df.selectExpr(
        "concat_ws('_', station_name, vehicle_id, predicted_at) AS rowkey",
        *(f"{source} AS {target}" for target, source in VEHICLE_COLUMN_MAP.items()),
        *MESSAGE_ORDER,
    ).filter("rowkey <> ''")


def key_by_direction(decoded_df: DataFrame) -> DataFrame:
    """Key readable rows by station, line, direction and time, replacing nulls with defaults.

    A null prediction time falls back to ``received_at`` in seconds, so keys are stable on replay.
    """
    parts = [
        F.coalesce(c, F.lit("unknown"))
        for c in ("station_name", "line_name", "direction")
    ]
    received_seconds = F.floor(seconds_of(F.col("received_at"))).cast("string")
    return decoded_df.filter("readable").select(
        F.concat_ws("_", *parts, F.coalesce("predicted_at", received_seconds)).alias(
            "rowkey"
        ),
        *(
            F.expr(f"coalesce({column}, '') AS {column}")
            for column in DIRECTION_COLUMNS
        ),
        *MESSAGE_ORDER,
    )


def upsert_by_vehicle(messages: DataFrame, path: str, run: Run) -> StreamingQuery:
    """Upsert the latest prediction per station, vehicle and time."""
    return run.merge_into(
        key_by_vehicle(decode_and_count(messages)), path, LATEST_MESSAGE_RULE
    )


def upsert_by_direction(messages: DataFrame, path: str, run: Run) -> StreamingQuery:
    """Upsert the latest prediction per station, line, direction and time."""
    return run.merge_into(
        key_by_direction(decode_and_count(messages)), path, LATEST_MESSAGE_RULE
    )


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read either keyed table, dropping the message ordering columns."""
    return VersionedTable(spark, path, LATEST_MESSAGE_RULE).read().drop(*MESSAGE_ORDER)


def scan_keyed_table(spark: SparkSession, path: str, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rows in key order, with the total row count as ``table_rows``."""
    df = read_keyed_table(spark, path)
    row_count = df.agg(F.count("*")).scalar()
    return df.orderBy("rowkey").limit(limit).withColumn("table_rows", row_count)


class LiveMode(StrEnum):
    PRODUCER = "producer"
    CONSUMER = "consumer"
    BOTH = "both"


def run_live_arrivals(
    spark: SparkSession,
    responses: DataFrame | None,
    topic: Topic,
    path: str | None,
    run: Run,
    mode: LiveMode = LiveMode.BOTH,
) -> DataFrame | None:
    """Run the producer (responses to topic), the consumer (topic to vehicle-keyed table), or both.

    Predictions are forwarded unmodified, so the table stores the service's original values. The
    producer and consumer have separate checkpoints and resume independently. Returns a table scan
    for verification, or None in producer-only mode.
    """
    queries = []
    if mode != LiveMode.CONSUMER:
        queries.append(forward_raw_arrivals(responses, topic, run.part("producer")))
        if not run.interval:
            # A one-shot consumer only reads messages published before it started.
            monitor_queries(queries.pop())
    if mode != LiveMode.PRODUCER:
        queries.append(
            upsert_by_vehicle(topic.subscribe(spark), path, run.part("consumer"))
        )
    monitor_queries(*queries)
    return None if mode == LiveMode.PRODUCER else scan_keyed_table(spark, path)
