"""Helpers for starting streaming queries and monitoring their progress."""

import logging
import uuid
from collections import deque
from collections.abc import Callable, Iterable
from contextlib import suppress
from dataclasses import dataclass, replace
from threading import Thread
from typing import NamedTuple

from py4j.protocol import Py4JError
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from railhouse.operators.rows import cached, report_frame
from railhouse.scratch import scratch_folder
from railhouse.sources.filesystem import Journal
from railhouse.sources.versioned import BatchId, MergeRule, VersionedTable

log = logging.getLogger(__name__)

_OBSERVATION_NAME = "railhouse_batch"
_POLL_SECONDS = 2


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger settings for a streaming query.

    With an ``interval`` such as "10 seconds", the query runs until stopped. Without one, it processes
    all available data and terminates. Either way, the next run resumes from the checkpoint.
    """

    checkpoint: str
    interval: str | None = None

    def part(self, name: str) -> "Run":
        """Return a copy with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self,
        stream: DataFrame,
        batch_handler: Callable[[DataFrame, BatchId], None],
        reads_all: bool = False,
    ) -> StreamingQuery:
        """Call ``batch_handler`` on each cached micro-batch. A restart may replay the last batch.

        Batch numbers reset with a new checkpoint, so a batch id also identifies the checkpoint.

        A batch only reports its metrics if it is fully scanned, so it is materialized first. Set
        ``reads_all`` to skip that pass if the handler starts with a full scan, even on a replay.
        """
        identity_journal = Journal(stream.sparkSession, f"{self.checkpoint}/identity")
        if identity_journal.latest is None:
            identity_journal.add({"stream": uuid.uuid4().hex})

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            with cached(batch_df):
                if not reads_all:
                    batch_df.count()
                batch_handler(
                    batch_df, BatchId(identity_journal.latest["stream"], batch_number)
                )

        return self.start(stream.writeStream.foreachBatch(process_batch))

    def merge_into(
        self, stream: DataFrame, path: str, rule: MergeRule
    ) -> StreamingQuery:
        """Merge each micro-batch into a versioned table exactly once; see ``VersionedTable.merge``."""
        table = VersionedTable(stream.sparkSession, path, rule).create(
            rule.combine(stream).schema
        )
        return self.for_each_batch(stream, table.merge)


def create_scratch_run(spark: SparkSession) -> Run:
    """Create a one-off run that processes all available data with a new checkpoint."""
    return Run(scratch_folder(spark, "checkpoint"))


def unpersist_on_termination(
    query: StreamingQuery, *cached_dfs: DataFrame
) -> StreamingQuery:
    """Unpersist cached DataFrames when the query that uses them finishes, fails or is stopped."""

    def await_and_unpersist() -> None:
        # Query failures are reported to the caller that monitors the query.
        with suppress(StreamingQueryException):
            query.awaitTermination()
        # The session may already be shutting down, which also clears the cache.
        with suppress(Py4JError):
            for df in cached_dfs:
                df.unpersist()

    Thread(
        target=await_and_unpersist, name=f"uncache-{query.runId}", daemon=True
    ).start()
    return query


class BatchReport(NamedTuple):
    batch_id: int
    records: int
    unreadable: int


def observe_row_counts(
    stream: DataFrame, unreadable: Column | None = None
) -> DataFrame:
    """Attach observed metrics that count the total and unreadable rows in each micro-batch."""
    is_unreadable = F.lit(False) if unreadable is None else unreadable
    return stream.observe(
        _OBSERVATION_NAME,
        F.count(F.lit(1)).alias("records"),
        F.count_if(is_unreadable).alias("unreadable"),
    )


def monitor_queries(*queries: StreamingQuery, kept: int = 10_000) -> list[BatchReport]:
    """Wait for queries to terminate, logging the micro-batch metrics from ``observe_row_counts``.

    Every batch is logged. A query may run indefinitely, so only the last ``kept`` reports are
    returned. If one query fails or the wait is interrupted, all are stopped and the error is
    raised.
    """
    reports: deque[BatchReport] = deque(maxlen=kept)
    last_logged_batch = {query.id: -1 for query in queries}
    active_queries = list(queries)
    try:
        while active_queries:
            for query in list(active_queries):
                if query.awaitTermination(_POLL_SECONDS):
                    active_queries.remove(query)
                for report in _get_recent_reports(query):
                    if report.batch_id > last_logged_batch[query.id]:
                        last_logged_batch[query.id] = report.batch_id
                        reports.append(report)
                        level = logging.WARNING if report.unreadable else logging.INFO
                        log.log(level, "Batch %d: %d records, %d unreadable", *report)
    finally:
        for query in active_queries:
            query.stop()
    return list(reports)


def build_batch_report(
    spark: SparkSession, reports: Iterable[BatchReport]
) -> DataFrame:
    """Convert the reports returned by ``monitor_queries`` to a DataFrame."""
    return report_frame(
        spark, reports, "batch_id bigint, records bigint, unreadable bigint"
    )


def _get_recent_reports(query: StreamingQuery) -> list[BatchReport]:
    return [
        BatchReport(progress.batchId, metrics["records"], metrics["unreadable"])
        for progress in query.recentProgress
        if (metrics := progress.observedMetrics.get(_OBSERVATION_NAME))
    ]
