"""Producers that publish landed arrival service responses to a topic."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from railhouse.streaming.messages import encode_arrivals, envelope_raw_arrivals
from railhouse.streaming.runner import Run, observe_row_counts
from railhouse.streaming.topics import Topic


def publish_arrivals(responses: DataFrame, topic: Topic, run: Run) -> StreamingQuery:
    """Publish each prediction with only the thirteen declared fields."""
    return run.start(topic.writer(observe_row_counts(encode_arrivals(responses))))


def forward_raw_arrivals(
    responses: DataFrame, topic: Topic, run: Run, missing_key: str | None = "unknown"
) -> StreamingQuery:
    """Publish each prediction's full payload, for consumers that also need undeclared fields."""
    return run.start(
        topic.writer(observe_row_counts(envelope_raw_arrivals(responses, missing_key)))
    )
