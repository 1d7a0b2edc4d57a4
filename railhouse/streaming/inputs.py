"""File-based streaming sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.functions.times import to_utc_ntz
from railhouse.schema import RIDERSHIP, UPDATED_AT
from railhouse.sources.filesystem import Folder

RESPONSE_SCHEMA = (
    "poll_id bigint, polled_at timestamp_ntz, http_status int, body string"
)
CHANGE_SCHEMA = ", ".join(f"{f.name} {f.type}" for f in (*RIDERSHIP.fields, UPDATED_AT))

_FILES_PER_CORE = 64


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet landing directory or a single Parquet file.

    A directory's backlog is split into several batches, so that a restart does not lose all catch-up
    progress, and its files are parsed without a shuffle. A single file is one batch and is often not
    splittable, so it is repartitioned across all cores: parsing costs far more than the shuffle.
    """
    parallelism = spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(schema)
    if Folder(spark, path).is_file():
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        parent, separator, filename = path.rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{filename}}}").repartition(
            parallelism
        )
    max_files = files_per_batch or _FILES_PER_CORE * parallelism
    return reader.option("maxFilesPerTrigger", max_files).parquet(path)


def stream_responses(spark: SparkSession, path: str) -> DataFrame:
    """Stream arrival service responses from a Parquet table with one row per poll."""
    return stream_parquet(spark, path, RESPONSE_SCHEMA)


def stream_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream arrival service responses from one JSON file per poll, ordered by modification time."""
    modified_at = F.col("_metadata.file_modification_time")
    return spark.readStream.text(path, wholetext=True).select(
        F.unix_millis(modified_at).alias("poll_id"),
        to_utc_ntz(modified_at).alias("polled_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )
