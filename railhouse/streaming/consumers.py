"""Consumers that append the arrival topic to tables, exactly once across restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from railhouse.analytics.calls import summarize_calls
from railhouse.sources.delimited import WITH_HEADER, read_delimited
from railhouse.sources.filesystem import Folder
from railhouse.sources.versioned import BatchId
from railhouse.streaming.messages import (
    ARRIVAL_COLUMNS,
    decode_arrivals,
    rejected_messages,
)
from railhouse.streaming.runner import Run, observe_row_counts, monitor_queries
from railhouse.streaming.topics import MESSAGE_ORDER

_REJECT_SCHEMA = (
    "message_seq bigint, message_key string, message_value string, reason string"
)


def decode_and_count(messages: DataFrame) -> DataFrame:
    """Decode a stream and report the total and unreadable message counts per micro-batch."""
    return observe_row_counts(decode_arrivals(messages), unreadable=~F.col("readable"))


def archive_arrivals(messages: DataFrame, path: str, run: Run) -> StreamingQuery:
    """Append one CSV record per message. Unreadable messages produce all-null records."""
    arrivals_df = decode_and_count(messages).select(*ARRIVAL_COLUMNS)
    writer = arrivals_df.writeStream.format("csv").options(
        path=path, **WITH_HEADER.write_options()
    )
    return run.start(writer)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the committed records of an archive."""
    schema = StructType([StructField(name, StringType()) for name in ARRIVAL_COLUMNS])
    return read_delimited(spark, path, schema)


def archive_and_find_calls(messages: DataFrame, path: str, run: Run) -> DataFrame:
    """Archive the messages, then summarize the train calls in the entire archive."""
    monitor_queries(archive_arrivals(messages, path, run))
    return summarize_calls(read_archive(messages.sparkSession, path))


def split_bad_messages(
    messages: DataFrame, valid_path: str, reject_path: str, run: Run
) -> StreamingQuery:
    """Write decoded messages to a Parquet table and route unreadable ones to a reject table.

    Each batch has its own partition in both tables, which a replay overwrites.
    """
    for path in (valid_path, reject_path):
        Folder(messages.sparkSession, path).create()

    def write_batch(decoded_df: DataFrame, batch: BatchId) -> None:
        partition = f"batch={batch.stream}-{batch.number}"
        valid_df = decoded_df.filter("readable").select(
            *MESSAGE_ORDER, "received_at", *ARRIVAL_COLUMNS
        )
        valid_df.write.parquet(f"{valid_path}/{partition}", mode="overwrite")
        rejected_messages(decoded_df).write.parquet(
            f"{reject_path}/{partition}", mode="overwrite"
        )

    # Only rejects are written raw, so null out the other raw payloads to avoid caching them.
    raw_columns = {
        name: F.when(~F.col("readable"), F.col(name))
        for name in ("message_key", "message_value")
    }
    return run.for_each_batch(
        decode_and_count(messages).withColumns(raw_columns), write_batch, reads_all=True
    )


def read_rejects(spark: SparkSession, reject_path: str) -> DataFrame:
    """Read the reject table written by ``split_bad_messages``."""
    return spark.read.schema(_REJECT_SCHEMA).parquet(reject_path).drop("batch")
