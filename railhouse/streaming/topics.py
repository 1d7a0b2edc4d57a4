"""Message topics backed by Kafka or by a directory of Parquet files.

Both read and write rows of ``MESSAGE_SCHEMA``. Messages are ordered by ``message_seq`` and then
``element_no``. In this package, "later" always refers to that ordering rather than processing
order, so results do not depend on batch boundaries or replays.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from railhouse.functions.times import to_utc_ntz
from railhouse.sources.tables import ParquetFolder
from railhouse.streaming.inputs import stream_parquet

MESSAGE_SCHEMA = (
    "message_seq bigint, element_no bigint, received_at timestamp_ntz,"
    " message_key string, message_value string"
)
MESSAGE_ORDER = ("message_seq", "element_no")

_FALLBACK_SEQ_EXPR = f"unix_millis(timestamp) - {2**62}"


class Topic(Protocol):
    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return the topic's messages as a streaming DataFrame."""

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream of messages."""


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic, always read from the beginning. Publishing is exactly-once."""

    path: str
    files_per_batch: int | None = None

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(spark, self.path, MESSAGE_SCHEMA, self.files_per_batch)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return messages.writeStream.format("parquet").option("path", self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ``arrival_messages`` table in ``data_dir`` as a file-backed topic."""
    return FolderTopic(
        ParquetFolder(spark, data_dir).location("arrival_messages")
    ).subscribe(spark)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` package. Publishing is at-least-once.

    ``start`` is "earliest" or "latest" and only applies to a query without a checkpoint.
    ``options`` are passed to the connector, for instance ``kafka.security.protocol``.
    ``messages_per_batch`` is only a rate limit; the entire backlog is still read.
    """

    servers: str
    name: str
    start: str = "earliest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    messages_per_batch: int = 5_000_000

    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.start,
            "includeHeaders": "true",
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def subscribe(self, spark: SparkSession) -> DataFrame:
        # Split the offset ranges so that few or skewed Kafka partitions do not limit parallelism.
        partition_options = {
            "minPartitions": str(spark.sparkContext.defaultParallelism)
        }
        reader = spark.readStream.format("kafka").options(
            **partition_options | self.read_options()
        )
        return from_kafka(reader.load())

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            to_kafka(messages)
            .writeStream.format("kafka")
            .options(**self.write_options())
        )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records.

    Headers carry the ordering columns, since Kafka does not preserve order across partitions.
    """
    headers = ", ".join(
        f"struct('{name}' AS key, cast(cast({name} AS string) AS binary) AS value)"
        for name in MESSAGE_ORDER
    )
    return messages.selectExpr(
        "message_key AS key", "message_value AS value", f"array({headers}) AS headers"
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages.

    Records from other producers have no poll sequence number, and timestamps are not comparable
    with one. They sort before all sequenced messages, by timestamp and then offset.
    """

    def build_header_expr(name: str) -> str:
        value_expr = f"get(filter(headers, header -> header.key = '{name}'), 0).value"
        return f"try_cast(cast({value_expr} AS string) AS bigint)"

    return records.select(
        F.expr(
            f"coalesce({build_header_expr('message_seq')}, {_FALLBACK_SEQ_EXPR}) AS message_seq"
        ),
        F.expr(f"coalesce({build_header_expr('element_no')}, offset) AS element_no"),
        to_utc_ntz(F.col("timestamp")).alias("received_at"),
        F.expr("cast(key AS string) AS message_key"),
        F.expr("cast(value AS string) AS message_value"),
    )
