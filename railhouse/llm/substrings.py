"""Exact substring deduplication using difference-cover anchors.

In a difference cover modulo a period, every residue is the difference of two members. For any two
positions, there is therefore an offset smaller than the period that shifts both onto cover
positions. Identical windows thus share an aligned anchor, even though only a fraction of all
positions is hashed. Duplicate anchors are extended to the surrounding windows, and only those
candidate windows are compared.

Both steps count equal hashes instead of generating pairs, so a passage shared by a third of all
documents costs the same as any other text of that size.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_128_digest

from railhouse.llm.columns import (
    document_key,
    sanitize_text,
    unique_column_name,
    with_document_key,
    with_struct_fields,
)
from railhouse.llm.execution import (
    map_columns,
    materialize_with_shuffle_cleanup,
    apply_arrow_udf,
)
from railhouse.operators.joins import skew_join

WINDOW_WORDS = 35

# Perfect difference sets, keyed by period. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

# A longer period gives fewer but shorter anchors, which are more likely to repeat by chance.
_PERIOD_TO_WINDOW_RATIO = 2 / 3
_KEY = ["key_id", "key_hash"]
_POSITION_SCHEMA = "key_id long, key_hash long, position int"


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    count_columns: tuple[str, str] = ("n_words", "n_removed"),
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that occurs more than once.

    All occurrences are removed, including repeats within a document, and duplicates are detected
    on the original input. Words are split on ASCII whitespace and compared verbatim; windows are
    compared by 128-bit hash. Each removed word's trailing whitespace is also removed, and the
    remaining text keeps its layout.

    Every row is returned with its updated text. ``count_columns`` are added or replaced with the
    original and removed word counts. Texts with no removals are unchanged, so null stays null and
    has zero words. Duplicate rows count as repeats of each other, and ids may be null or duplicated.
    """
    cover = Cover.for_window(window_words)
    texts = documents.select(
        *document_key(id_column, text_column),
        sanitize_text(text_column).cast("binary").alias("text"),
    )
    anchors = materialize_with_shuffle_cleanup(_shared_anchors(texts, cover))
    unique_windows = materialize_with_shuffle_cleanup(
        _unique_windows(skew_join(texts, anchors, _KEY), cover)
    )

    keyed, key = with_document_key(documents, id_column, text_column)
    temp_columns = [
        unique_column_name(documents, name) for name in ("anchors", "lone_windows")
    ]
    positions = anchors.join(unique_windows, _KEY, "left").toDF(*key, *temp_columns)
    joined = skew_join(keyed, positions, key, "left")
    result = apply_arrow_udf(
        joined,
        cover.cut,
        "text string, n_words long, n_removed long",
        F.make_valid_utf8(F.col(text_column).cast("string")).cast("binary"),
        *(F.coalesce(name, F.array().cast("array<int>")) for name in temp_columns),
    )
    words_column, removed_column = count_columns
    deduplicated = with_struct_fields(
        joined, result, text=text_column, n_words=words_column, n_removed=removed_column
    )
    return deduplicated.drop(*key, *temp_columns)


def _shared_anchors(texts: DataFrame, cover: "Cover") -> DataFrame:
    """Return the positions of anchors that occur more than once, grouped by document."""
    anchors = map_columns(
        texts, cover.anchors, f"{_POSITION_SCHEMA}, hash long, repeated boolean"
    )
    is_shared = F.col("repeated") | (F.count("*").over(Window.partitionBy("hash")) > 1)
    return _collect_positions(
        anchors.withColumn("shared", is_shared).filter("shared"), "anchors"
    )


def _unique_windows(texts_with_anchors: DataFrame, cover: "Cover") -> DataFrame:
    """Return the positions of candidate windows that occur only once, grouped by document.

    These lie at the boundaries of repeated passages and are far fewer than the duplicate windows.
    """
    windows = map_columns(
        texts_with_anchors, cover.windows, f"{_POSITION_SCHEMA}, high long, low long"
    )
    position_aggs = (F.min(name).alias(name) for name in (*_KEY, "position"))
    window_counts = windows.groupBy("high", "low").agg(
        F.count("*").alias("count"), *position_aggs
    )
    return _collect_positions(window_counts.filter("count = 1"), "lone_windows")


def _collect_positions(positions: DataFrame, output_column: str) -> DataFrame:
    return positions.groupBy(*_KEY).agg(F.collect_set("position").alias(output_column))


class _Words(NamedTuple):
    """Start and end byte offsets of the words in a text."""

    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> "_Words":
        codes = np.frombuffer(b" " + text + b" ", np.uint8)
        is_whitespace = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        return cls(boundaries[::2], boundaries[1::2])


@dataclass(frozen=True)
class Cover:
    """The three deduplication passes, each operating on a batch of Arrow columns."""

    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> "Cover":
        if window < 1:
            raise ValueError("A window must hold at least one word")
        valid_periods = (
            period
            for period in DIFFERENCE_COVERS
            if period <= window * _PERIOD_TO_WINDOW_RATIO
        )
        return cls(window, max(valid_periods, default=1))

    def anchors(self, ids: pa.Array, hashes: pa.Array, texts: pa.Array) -> dict:
        """Hash the anchor at each cover position: the longest n-gram that always fits the window."""
        anchor_length = self.window - self.period + 1
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        positions, digests = [], []
        for text in map(_normalize_whitespace, texts.to_pylist()):
            words = _Words.of(text)
            valid_starts = np.arange(len(words.starts) - anchor_length + 1)
            positions.append(valid_starts[in_cover[valid_starts % self.period]])
            digests += map(
                xxh3_64_digest,
                _extract_passages(text, words, positions[-1], anchor_length),
            )
        columns = _position_columns(ids, hashes, positions)
        anchor_hashes = np.frombuffer(b"".join(digests), np.int64)

        # Duplicates within the batch are flagged locally. Leave the first occurrence unsalted so it
        # can match other batches, and salt the rest by position to avoid hot keys in the shuffle.
        _, first_indices, inverse_indices, counts = np.unique_all(anchor_hashes)
        salt = (
            (columns["key_id"] << 20)
            + columns["position"]
            + np.arange(1, len(anchor_hashes) + 1)
        )
        salt[first_indices] = 0
        return columns | {
            "hash": anchor_hashes ^ salt,
            "repeated": counts[inverse_indices] > 1,
        }

    def windows(
        self, ids: pa.Array, hashes: pa.Array, texts: pa.Array, anchors: pa.Array
    ) -> dict:
        """Extend shared anchors to candidate windows and hash each window once."""
        positions, digests = [], []
        for text, shared_anchors in zip(
            map(_normalize_whitespace, texts.to_pylist()), anchors
        ):
            words = _Words.of(text)
            positions.append(
                np.flatnonzero(
                    self._candidates(words, shared_anchors.values.to_numpy())
                )
            )
            digests += map(
                xxh3_128_digest,
                _extract_passages(text, words, positions[-1], self.window),
            )
        hash_halves = np.frombuffer(b"".join(digests), np.int64)
        return _position_columns(ids, hashes, positions) | {
            "high": hash_halves[::2],
            "low": hash_halves[1::2],
        }

    def cut(
        self, texts: pa.Array, anchors: pa.Array, unique_windows: pa.Array
    ) -> pa.Array:
        """Remove the words covered by candidate windows that are not in ``unique_windows``."""
        results = []
        for text, shared_anchors, unique_starts in zip(
            texts.to_pylist(), anchors, unique_windows
        ):
            words = _Words.of(text or b"")
            removed_word_mask = ()
            if len(shared_anchors):
                is_duplicate = self._candidates(words, shared_anchors.values.to_numpy())
                is_duplicate[unique_starts.values.to_numpy()] = False
                starts = np.flatnonzero(is_duplicate)
                removed_word_mask = _coverage_mask(
                    starts, starts + self.window, len(words.starts)
                )
                byte_lengths = np.diff(words.starts, prepend=0, append=len(text))
                removed_byte_mask = np.repeat(
                    np.concatenate([[False], removed_word_mask]), byte_lengths
                )
                text = np.frombuffer(text, np.uint8)[~removed_byte_mask].tobytes()
                text = text.rstrip() if removed_word_mask[-1] else text
            results.append(
                (text, len(words.starts), np.count_nonzero(removed_word_mask))
            )
        fields = {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
        return pa.array(results, pa.struct(fields))

    def _candidates(self, words: _Words, anchors: np.ndarray) -> np.ndarray:
        """Return a mask of the windows with a shared anchor starting in their first period."""
        return _coverage_mask(
            anchors - self.period + 1, anchors + 1, len(words.starts) - self.window + 1
        )


def _normalize_whitespace(text: bytes) -> bytes:
    return b" ".join(text.split())


def _extract_passages(
    text: bytes, words: _Words, positions: np.ndarray, length: int
) -> list[bytes]:
    bounds = zip(
        words.starts[positions].tolist(), words.ends[positions + length - 1].tolist()
    )
    return [text[start:end] for start, end in bounds]


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions within any ``[start, end)`` interval."""
    size = max(size, 0)
    start_counts, end_counts = (
        np.bincount(bounds.clip(0, size), minlength=size + 1)
        for bounds in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:size] > 0


def _position_columns(
    ids: pa.Array, hashes: pa.Array, positions: list[np.ndarray]
) -> dict:
    counts = [len(doc_positions) for doc_positions in positions]
    return {
        "key_id": np.repeat(ids.to_numpy(), counts),
        "key_hash": np.repeat(hashes.to_numpy(), counts),
        "position": np.concatenate(positions).astype(np.int32),
    }
