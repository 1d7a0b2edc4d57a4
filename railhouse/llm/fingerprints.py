"""Order MinHash signatures (Marcais et al., 2019), a locality-sensitive hash for edit distance.

Standard MinHash treats a text as a set of k-mers, so it cannot detect reordering or repetition.
Order MinHash tags each k-mer with its occurrence number to capture repetition, and hashes the
lowest-ranked k-mers of each permutation in text order to capture ordering.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.llm import ragged
from railhouse.llm.columns import sanitize_text
from railhouse.llm.execution import apply_arrow_udf

# The increment and the two multipliers of SplitMix64.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_MAX_RANK = np.iinfo(np.uint32).max
# Permutations are applied in batches of about this many ranks so that they fit in the CPU cache.
_RANKS_PER_STEP = 1 << 17


@dataclass(frozen=True)
class OrderMinHash:
    """Sketch with ``permutations`` tuples of ``tuple_size`` k-mers, each ``kmer_chars`` long."""

    kmer_chars: int = 8
    tuple_size: int = 2
    permutations: int = 64
    seed: int = 0

    def __post_init__(self):
        if min(self.kmer_chars, self.tuple_size, self.permutations) < 1:
            raise ValueError("K-mers, tuples and signatures cannot be empty")

    def signature(self, text: str) -> np.ndarray:
        """Return a 32-bit tuple hash per permutation. Text shorter than k counts as one k-mer."""
        kmers = self.kmers(text)
        tuple_hashes = self._salts
        for positions in self.selected(kmers).T:
            tuple_hashes = _mix_bits(tuple_hashes + kmers[positions])
        return (tuple_hashes >> 32).astype(np.uint32)

    def kmers(self, text: str) -> np.ndarray:
        """Return a 64-bit hash of the k-mer starting at each code point."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4") + np.uint64(1)
        kmer_length = min(self.kmer_chars, len(code_points))
        hashes = np.zeros(len(code_points) - kmer_length + 1, np.uint64)
        for offset in range(kmer_length):
            hashes += code_points[offset : offset + len(hashes)]
            hashes *= _GOLDEN_GAMMA
        return _mix_bits(hashes)

    def selected(self, kmers: np.ndarray) -> np.ndarray:
        """Return the sorted positions of the lowest-ranked k-mer occurrences per permutation."""
        occurrence_hashes = hash_kmer_occurrences(kmers)
        positions = np.empty(
            (self.permutations, min(self.tuple_size, len(kmers))), np.int64
        )
        batch_size = max(1, _RANKS_PER_STEP // len(kmers))
        for start in range(0, self.permutations, batch_size):
            ranks = (
                self.multipliers[start : start + batch_size, None] * occurrence_hashes
            )
            for slot in range(positions.shape[1]):
                min_positions = positions[start : start + batch_size, slot] = (
                    ranks.argmin(axis=1)
                )
                ranks[np.arange(len(ranks)), min_positions] = _MAX_RANK
        return np.sort(positions, axis=1)

    @cached_property
    def multipliers(self) -> np.ndarray:
        """Odd multipliers, each defining a permutation of the 32-bit integers."""
        return self._salts.astype(np.uint32) | np.uint32(1)

    @cached_property
    def _salts(self) -> np.ndarray:
        counters = np.arange(1, self.permutations + 1, dtype=np.uint64)
        return _mix_bits(counters * _GOLDEN_GAMMA + np.uint64(self.seed))


def with_signatures(
    documents: DataFrame,
    sketch: OrderMinHash = OrderMinHash(),
    text_column: str = "text",
    signature_column: str = "signature",
) -> DataFrame:
    """Add or replace ``signature_column`` with the ``array<int>`` signature of each full text.

    The signature depends only on the text, so identical texts get identical signatures. Null text
    is treated as empty. All rows and other columns are preserved, and no shuffle is required.
    """

    def compute_signatures(texts: pa.Array) -> pa.Array:
        values = np.concatenate([sketch.signature(text) for text in texts.to_pylist()])
        offsets = np.arange(len(texts) + 1) * sketch.permutations
        return ragged.build_list_array(offsets, values.view(np.int32))

    signature = apply_arrow_udf(
        documents, compute_signatures, "array<int>", sanitize_text(text_column)
    )
    return documents.withColumn(signature_column, signature)


def signature_similarity(left: str | Column, right: str | Column) -> Column:
    """Return the fraction of matching hashes: 1 for identical texts, near 0 for unrelated ones."""
    matches = F.zip_with(left, right, lambda x, y: x == y)
    return F.size(F.array_remove(matches, False)) / F.size(left)


def signature_to_hex(signature: str | Column) -> Column:
    """Format a signature as a string with eight lowercase hex digits per tuple hash."""

    def to_hex(value: Column) -> Column:
        return F.lpad(F.hex(value.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")

    return F.lower(F.array_join(F.transform(signature, to_hex), ""))


def hash_kmer_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each (k-mer, occurrence number) pair."""
    return (_mix_bits(kmers + count_prior_occurrences(kmers)) >> 32).astype(np.uint32)


def count_prior_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each k-mer.

    Each k-mer's low bits are replaced by its position, so an unstable sort groups equal k-mers in
    text order. The much slower stable sort is a fallback for k-mers that differ only in those bits.
    """
    indices = np.arange(len(kmers))
    position_bits = len(kmers).bit_length()
    sorted_keys = np.sort(
        kmers >> position_bits << position_bits | indices.view(np.uint64)
    )
    positions = sorted_keys.view(np.int64) & (1 << position_bits) - 1
    sorted_kmers = kmers[positions]
    if np.any(sorted_kmers[1:] < sorted_kmers[:-1]):
        positions = np.argsort(kmers, kind="stable")
        sorted_kmers = kmers[positions]
    run_starts = indices.copy()
    run_starts[1:] *= sorted_kmers[1:] != sorted_kmers[:-1]
    prior_counts = np.empty(len(kmers), np.uint64)
    prior_counts[positions] = (indices - np.maximum.accumulate(run_starts)).view(
        np.uint64
    )
    return prior_counts


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIXERS[0]
    values = (values ^ values >> 27) * _MIXERS[1]
    return values ^ values >> 31
