"""SimHash near-duplicate detection using the pigeonring principle (Qin and Xiao, 2018).

Split two fingerprints into ``m`` segments arranged in a ring. If they differ in at most ``d`` bits,
there is a starting segment from which the first ``l`` segments differ in at most ``l * d / m`` bits,
for every ``l``. These thresholds force most segments of the chain to match exactly, and the matching
segments form the shuffle key. Pairs with equal keys are filtered by the chain's prefix thresholds,
then verified against the full Hamming distance. There are no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, combinations, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from railhouse.llm import ragged
from railhouse.llm.columns import document_key, sanitize_text, with_document_key
from railhouse.llm.components import compute_spanning_edges, with_component_ids
from railhouse.llm.execution import (
    map_columns,
    materialize_with_shuffle_cleanup,
    apply_arrow_udf,
)
from railhouse.operators.joins import skew_join
from railhouse.operators.rows import union_all
from railhouse.scratch import materialize_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_BITS = 64
_HASHES_PER_STEP = 65_535
_BUCKET_SLICE_BYTES = 256 << 10
_LINK_SCHEMA = "source long, target long"


class SegmentChain(NamedTuple):
    """Consecutive ring segments, of which a chosen subset is allowed to differ."""

    key: int
    """Mask of the bits that must match exactly."""
    prefixes: tuple[int, ...]
    """Cumulative bitmasks: the first segment, the first two, and so on."""
    budgets: tuple[int, ...]
    """Maximum Hamming distance for each prefix."""


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the unsigned SimHash of UTF-8 text: the bits set in over half of its shingle hashes.

    Only A to Z are lowercased, and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), ">u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes())


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are connected when their Hamming distance is at most ``max_distance``, and the
    component id is the smallest id in the connected component. Null and blank texts have
    fingerprint zero and are matched normally. Rows with duplicate or null ids are treated as
    separate documents; a group with only null ids has a null component id. Empty input returns no
    rows, and other columns are ignored.
    """
    return _assign_duplicate_groups(
        documents, shingle_words, max_distance, id_column, text_column
    ).select(
        "doc_id",
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``near_duplicate_groups``.

    A row with the smallest id is kept. A null id is chosen only if every id in the group is null.
    """
    sort_key = F.struct(F.isnull("doc_id"), "key_id", "key_hash")
    canonical_keys = (
        _assign_duplicate_groups(
            documents, shingle_words, max_distance, id_column, text_column
        )
        .groupBy("component")
        .agg(F.min(sort_key).alias("winner"))
        .select("winner.key_id", "winner.key_hash")
    )
    keyed, key = with_document_key(documents, id_column, text_column)
    return (
        keyed.dropDuplicates(key)
        .join(materialize_with_shuffle_cleanup(canonical_keys).toDF(*key), key)
        .drop(*key)
    )


def hamming_links(
    nodes: DataFrame, max_distance: int, bucket_size: int = 256
) -> DataFrame:
    """Return ``(source, target)`` edges connecting all 64-bit ``node`` values within ``max_distance``.

    Values are deduplicated first, so exact duplicates add no comparisons. When more than
    ``bucket_size`` distinct values share a key, the bucket is split by reapplying the ring to the
    remaining bits. No task ever holds an oversized bucket, and no bucket is truncated.
    """
    num_segments = max_distance + 3
    # A bucket above this size has at least as many free bits as segments, so its keys get longer.
    bucket_size = max(bucket_size, 1 << (num_segments - 1))
    pending, parent_masks, edges = (
        nodes.select("node").distinct().withColumn("chain", F.lit(0)),
        [0],
        [],
    )
    while parent_masks:
        chains = [
            chain
            for mask in parent_masks
            for chain in ring_chains(mask, max_distance, num_segments)
        ]
        candidates = materialize_with_shuffle_cleanup(
            _candidate_buckets(pending, chains, len(chains) // len(parent_masks))
        )
        is_oversized = F.col("count") > bucket_size
        buckets = (
            candidates.filter(~is_oversized)
            .groupBy("chain", "key")
            .agg(F.collect_list("node"))
        )
        find_edges = partial(_links_in_buckets, chains, max_distance)
        edges.append(
            map_columns(
                buckets.drop("key"), find_edges, _LINK_SCHEMA, _BUCKET_SLICE_BYTES
            )
        )

        oversized_chain_ids = [
            row.chain
            for row in candidates.filter(is_oversized)
            .select("chain")
            .distinct()
            .collect()
        ]
        parent_masks = [chains[chain_id].key for chain_id in oversized_chain_ids]
        parent_index = (
            F.array_position(
                F.lit(oversized_chain_ids).cast("array<int>"), F.col("chain")
            ).cast("int")
            - 1
        )
        pending = candidates.filter(is_oversized).select(
            "node", parent_index.alias("chain")
        )
    return union_all(edges)


def ring_chains(
    fixed_mask: int, max_distance: int, num_segments: int
) -> Iterator[SegmentChain]:
    """Yield chains over the bits outside ``fixed_mask``.

    Any pair that agrees on the fixed bits and is within ``max_distance`` satisfies at least one.
    """
    free_bits = [1 << bit for bit in range(_BITS) if not fixed_mask >> bit & 1]
    boundaries = [len(free_bits) * i // num_segments for i in range(num_segments + 1)]
    ring = [sum(free_bits[start:end]) for start, end in zip(boundaries, boundaries[1:])]
    thresholds = tuple(
        length * max_distance // num_segments for length in range(1, num_segments)
    )
    for first in range(num_segments):
        chain = (ring + ring)[first : first + len(thresholds)]
        for differing in combinations(range(len(chain)), thresholds[-1]):
            if all(
                min_distance <= thresholds[index]
                for min_distance, index in enumerate(differing, 1)
            ):
                key_mask = (
                    fixed_mask + sum(chain) - sum(chain[index] for index in differing)
                )
                yield SegmentChain(key_mask, tuple(accumulate(chain)), thresholds)


def _assign_duplicate_groups(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("A shingle needs a word, and a distance cannot be negative")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = [fingerprint(text, shingle_words) for text in texts.to_pylist()]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    node = apply_arrow_udf(
        documents,
        compute_fingerprints,
        "long",
        sanitize_text(text_column).cast("binary"),
    )
    fingerprints = materialize_parquet(
        documents.select(
            F.col(id_column).cast("long").alias("doc_id"),
            *document_key(id_column, text_column),
            node.alias("node"),
        )
    )
    return with_component_ids(
        fingerprints, hamming_links(fingerprints, max_distance), "doc_id"
    )


def _candidate_buckets(
    pending: DataFrame, chains: list[SegmentChain], chains_per_parent: int
) -> DataFrame:
    """Bucket nodes by their parent's chains, add each bucket's ``count``, and drop singletons."""
    masks = F.lit(np.array([chain.key for chain in chains], np.uint64).view(np.int64))
    first_chain_id = F.col("chain") * chains_per_parent
    keyed = pending.select(
        "node",
        F.explode(
            F.sequence(first_chain_id, first_chain_id + chains_per_parent - 1)
        ).alias("chain"),
    ).withColumn("key", F.col("node").bitwiseAND(F.get(masks, "chain")))
    bucket_sizes = keyed.groupBy("key", "chain").count().filter("count > 1")
    return skew_join(keyed, bucket_sizes, ["key", "chain"])


def _links_in_buckets(
    chains: list[SegmentChain],
    max_distance: int,
    numbers: pa.Array,
    buckets: pa.ListArray,
) -> dict:
    """Compare all pairs in each bucket, one lag at a time, and return edges spanning the matches."""
    offsets = ragged.get_list_offsets(buckets)
    nodes = buckets.flatten().to_numpy()
    bucket_ids = ragged.offsets_to_parent_indices(offsets)
    prefix_masks = np.array([chain.prefixes for chain in chains], np.uint64)[
        numbers.to_numpy()
    ]
    indices = np.arange(len(nodes))
    left = []
    right = []
    for lag in range(1, np.diff(offsets).max()):
        indices = indices[indices + lag < offsets[bucket_ids[indices] + 1]]
        candidates = indices
        diff_bits = (nodes[indices] ^ nodes[indices + lag]).view(np.uint64)
        for prefix_index, threshold in enumerate(chains[0].budgets):
            within_threshold = (
                np.bitwise_count(
                    diff_bits & prefix_masks[bucket_ids[candidates], prefix_index]
                )
                <= threshold
            )
            candidates = candidates[within_threshold]
            diff_bits = diff_bits[within_threshold]
        candidates = candidates[np.bitwise_count(diff_bits) <= max_distance]
        left.append(nodes[candidates])
        right.append(nodes[candidates + lag])
    source, target = compute_spanning_edges(np.concatenate(left), np.concatenate(right))
    return {"source": source, "target": target}
