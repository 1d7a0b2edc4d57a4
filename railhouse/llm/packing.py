"""Pack tokenised documents into fixed-length training sequences by concatenating and chunking."""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railhouse.llm import ragged
from railhouse.llm.bpe import ID_BYTES, TEXT_SLICE_BYTES, Codec, count_ids, pack_ids
from railhouse.llm.columns import sanitize_text
from railhouse.llm.execution import map_slices
from railhouse.operators.rows import report_frame
from railhouse.scratch import materialize_parquet

SEQUENCE_LENGTH = 2048

# At 16 bytes per partition, this caps the broadcast table at 64 MB.
_MAX_BROADCAST_PARTITIONS = 4_000_000


def pack(
    documents: DataFrame,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    codec: Codec | None = None,
    id_column: str = "doc_id",
) -> DataFrame:
    """Concatenate documents, each followed by ``end_id``, and split into fixed-length sequences.

    The first pass materialises each document with its offset within its partition. The second adds
    the prefix sum of the partition token counts, giving global offsets without shuffling tokens.
    Only the last sequence can be short. Both offsets come from the materialised table, so task
    retries cannot change them.

    Reads the ``token_ids`` column by default. If a ``codec`` is given, reads ``text`` instead and
    tokenises it during the first pass.

    Returns one boundary record per document segment in a sequence: ``doc_id``, ``start`` (token
    offset in the document), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the
    sequence) and ``token_ids``. Every row is treated as a document, even with a null or duplicate
    id. A null or empty document produces a segment containing only ``end_id``, and an empty table
    produces no segments. Other columns are ignored.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token")
    content = sanitize_text("text") if codec else F.coalesce("token_ids", F.lit(b""))
    offsets_df = materialize_parquet(
        map_slices(
            documents.select(F.col(id_column).cast("long"), content),
            partial(_with_partition_offsets, codec, end_id),
            "doc_id long, token_ids binary, doc_tokens long, part long, part_offset long",
            TEXT_SLICE_BYTES,
        )
    )

    doc_start = F.col("first")
    doc_tokens = F.col("doc_tokens")
    last_token_sql = "(first + doc_tokens - 1)"
    sequence_ids_sql = (
        f"sequence(first div {sequence_length}, {last_token_sql} div {sequence_length})"
    )
    sequence_start = F.col("sequence_id") * sequence_length
    segment_start = F.greatest(doc_start, sequence_start)
    offset_in_doc = segment_start - doc_start
    length = (
        F.least(doc_start + doc_tokens, sequence_start + sequence_length)
        - segment_start
    )
    byte_offset, byte_length = (
        (count * ID_BYTES).cast("int") for count in (offset_in_doc, length)
    )
    segment = F.substring("token_ids", byte_offset + 1, byte_length)
    return (
        offsets_df.join(_compute_partition_starts(offsets_df), "part")
        .withColumn("first", F.col("part_start") + F.col("part_offset"))
        .withColumn("sequence_id", F.explode(F.expr(sequence_ids_sql)))
        .select(
            "doc_id",
            offset_in_doc.alias("start"),
            length.alias("length"),
            "doc_tokens",
            "sequence_id",
            (segment_start - sequence_start).alias("offset"),
            segment.alias("token_ids"),
        )
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate the segments from ``pack`` into one row per sequence.

    Returns ``sequence_id``, ``n_tokens`` (before padding), ``token_ids`` and the ``boundaries``
    needed to mask cross-document attention. A short sequence is padded to ``sequence_length``
    unless its length is a power of two, which accelerators accept without padding.
    """
    segment = F.struct("offset", "length", "doc_id", "start", "token_ids")
    sorted_segments = F.array_sort(F.collect_list(segment)).alias("pieces")
    grouped_df = segments.groupBy("sequence_id").agg(sorted_segments)
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padded_ids = F.rpad(
        "token_ids", sequence_length * ID_BYTES, F.lit(pack_ids(pad_id))
    )
    is_power_of_two = F.bit_count(count_ids("token_ids")) == 1
    return grouped_df.withColumn("token_ids", token_ids).select(
        "sequence_id",
        count_ids("token_ids").alias("n_tokens"),
        F.when(is_power_of_two, F.col("token_ids"))
        .otherwise(padded_ids)
        .alias("token_ids"),
        F.transform("pieces", lambda segment: segment.dropFields("token_ids")).alias(
            "boundaries"
        ),
    )


def _with_partition_offsets(
    codec: Codec | None, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    total_tokens = 0
    for doc_ids, contents in (batch.columns for batch in batches):
        token_ids = codec.encode(contents) if codec else contents
        terminated_ids = pc.binary_join_element_wise(token_ids, pack_ids(end_id), b"")
        offsets = (
            ragged.get_binary_buffers(terminated_ids)[0] // ID_BYTES + total_tokens
        )
        total_tokens = offsets[-1]
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "token_ids": terminated_ids,
                "doc_tokens": np.diff(offsets),
                "part": pa.repeat(partition_id, len(terminated_ids)),
                "part_offset": offsets[:-1],
            }
        )


def _compute_partition_starts(offsets_df: DataFrame) -> DataFrame:
    """Prefix-sum the partition token counts. Collects only one row per partition to the driver."""
    totals = sorted(offsets_df.groupBy("part").agg(F.sum("doc_tokens")).collect())
    starts = accumulate((total for _, total in totals), initial=0)
    partition_ids = (partition_id for partition_id, _ in totals)
    starts_df = report_frame(
        offsets_df.sparkSession,
        zip(partition_ids, starts),
        "part long, part_start long",
    )
    return (
        F.broadcast(starts_df)
        if len(totals) <= _MAX_BROADCAST_PARTITIONS
        else starts_df
    )
