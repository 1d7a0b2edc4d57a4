"""PII detection and redaction using rules and a character-level BiLSTM-CRF.

The rules match values that can be validated. The tagger also scans the full text and adds what they
miss, such as a mistyped card number, a phone number without a country code, or
``name[at]host[dot]org``.
"""

import re
import string
import unicodedata
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railhouse.llm import ragged
from railhouse.llm.columns import bounded_sample, sanitize_text
from railhouse.llm.execution import apply_arrow_udf
from railhouse.llm.pii_rules import PII_KINDS, Span, extract_digits, find_rule_spans
from railhouse.llm.tagger import OUTSIDE, Tagger

WINDOW_SIZE = 256
WINDOW_MARGIN = 24

_STRIDE = WINDOW_SIZE - 2 * WINDOW_MARGIN
_WINDOWS_PER_STEP = 1024
_TRAINING_WINDOW = 64

# BIO tagging: OUTSIDE, followed by a begin tag and an inside tag for each PII kind.
_NUM_TAGS = 1 + 2 * len(PII_KINDS)
# One symbol per ASCII punctuation character, plus one for each remaining character class.
_ALPHABET = " \n0aAé…" + string.punctuation

# Minimum format checks on predicted spans, so that ordinary prose is never redacted.
_DIGIT_COUNTS_BY_KIND = {
    "ip": range(4, 13),
    "card": range(13, 20),
    "phone": range(9, 16),
}
_EMAIL_PATTERN = re.compile(r"\S(@|\Wat\W)\S+(\.|\Wdot\W)\S", re.IGNORECASE)

_DETECTED_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "by_rule": pa.bool_()}
)


def train_tagger(
    examples: DataFrame,
    max_examples: int = 8_000,
    steps: int = 500,
    hidden_size: int = 8,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on at most ``max_examples`` rows of ``text`` and ``spans(kind, start, end)``.

    Examples should be sentences or paragraphs; ``generate_synthetic_examples`` builds them from any
    corpus. Null texts and spans are treated as empty. With no examples, the tagger learns to
    predict no spans.
    """
    labelled_df = examples.select(sanitize_text("text").alias("text"), "spans")
    sample = bounded_sample(labelled_df, max_examples, "text").collect()
    # Separate examples with the same whitespace padding used at inference time.
    text = "".join(row.text + " " * WINDOW_MARGIN for row in sample).ljust(
        _TRAINING_WINDOW
    )
    tags = np.full(len(text), OUTSIDE, np.uint8)
    offset = 0
    for row in sample:
        for span in row.spans or ():
            begin_tag = 1 + 2 * PII_KINDS.index(span.kind)
            tags[offset + span.start : offset + span.end] = begin_tag + 1
            tags[offset + span.start] = begin_tag
        offset += len(row.text) + WINDOW_MARGIN

    def to_sliding_windows(values: np.ndarray) -> np.ndarray:
        return np.lib.stride_tricks.sliding_window_view(values, _TRAINING_WINDOW).T

    tagger = Tagger.untrained(
        len(_ALPHABET), _NUM_TAGS, hidden_size, features=5, seed=seed
    )
    windows = to_sliding_windows(encode_symbols(text)), to_sliding_windows(tags)
    tagger.train(*windows, steps, batch=48, rate=0.04, seed=seed)
    return tagger


def with_pii_spans(
    documents: DataFrame,
    tagger: Tagger,
    text_column: str = "text",
    spans_column: str = "spans",
) -> DataFrame:
    """Add or replace ``spans_column`` with the PII spans in each full text, without a shuffle.

    The column is an array of ``(kind, start, end, by_rule)`` with code point offsets, sorted by
    kind (email, ip, card, phone) and start. It contains all rule spans, plus any tagger spans that
    do not overlap them. Null or empty text has no spans. All rows and other columns are preserved.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans_per_text = (
            sorted(
                [(*span, True) for span in rule_spans]
                + [(*span, False) for span in tagger_spans],
                key=lambda span: (PII_KINDS.index(span[0]), span[1]),
            )
            for rule_spans, tagger_spans in _detect_spans(tagger, texts.to_pylist())
        )
        return pa.array(spans_per_text, pa.list_(_DETECTED_SPAN_TYPE))

    schema = "array<struct<kind: string, start: int, end: int, by_rule: boolean>>"
    spans = apply_arrow_udf(documents, detect_batch, schema, sanitize_text(text_column))
    return documents.withColumn(spans_column, spans)


def redact(
    documents: DataFrame, tagger: Tagger, text_column: str = "text"
) -> DataFrame:
    """Replace each span that ``with_pii_spans`` detects with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged under the first span's placeholder. Null text, text without PII and
    all other columns are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        values = texts.fill_null("").to_pylist()
        detections = _detect_spans(tagger, values)
        redacted = [
            _redact_text(text, rule_spans + tagger_spans)
            for text, (rule_spans, tagger_spans) in zip(values, detections)
        ]
        return pa.array(
            redacted, pa.string(), mask=texts.is_null().to_numpy(zero_copy_only=False)
        )

    text = F.make_valid_utf8(F.col(text_column).cast("string"))
    return documents.withColumn(
        text_column, apply_arrow_udf(documents, redact_batch, "string", text)
    )


def predict_spans(tagger: Tagger, texts: Sequence[str]) -> list[list[Span]]:
    """Predict the spans in each text by decoding overlapping windows and merging the results.

    Every character lies in the core of exactly one window, with ``WINDOW_MARGIN`` characters of
    context on each side. Texts are padded with whitespace so that no window covers two of them.
    """
    window_counts = np.array([-(-len(text) // _STRIDE) for text in texts], np.int64)
    padded_lengths = window_counts * _STRIDE + WINDOW_MARGIN
    padded_text = (
        " " * WINDOW_MARGIN
        + "".join(map(str.ljust, texts, padded_lengths.tolist()))
        + " " * WINDOW_SIZE
    )
    sliding_windows = np.lib.stride_tricks.sliding_window_view(
        encode_symbols(padded_text), WINDOW_SIZE
    )

    window_offsets = ragged.lengths_to_offsets(window_counts)
    text_indices = ragged.offsets_to_parent_indices(window_offsets)
    core_starts = (
        np.arange(len(text_indices)) - window_offsets[text_indices]
    ) * _STRIDE
    window_starts = (
        ragged.lengths_to_offsets(padded_lengths)[text_indices] + core_starts
    )

    candidates_by_text = defaultdict(list)
    for batch_start in range(0, len(window_starts), _WINDOWS_PER_STEP):
        symbols = sliding_windows[
            window_starts[batch_start : batch_start + _WINDOWS_PER_STEP]
        ]
        for window_index, (kind, start, end), score in _decode_window_spans(
            tagger, symbols
        ):
            text_index = text_indices[batch_start + window_index]
            offset = int(core_starts[batch_start + window_index]) - WINDOW_MARGIN
            span = Span(
                kind, max(start + offset, 0), min(end + offset, len(texts[text_index]))
            )
            candidates_by_text[text_index].append((span, score))
    return [
        [
            span
            for span in resolve_span_overlaps(candidates_by_text.get(index, ()))
            if _is_plausible(span, text)
        ]
        for index, text in enumerate(texts)
    ]


def resolve_span_overlaps(scored_spans: Iterable[tuple[Span, float]]) -> list[Span]:
    """Resolve the scored spans from all windows of a text into non-overlapping spans.

    Overlapping spans of the same kind refer to one entity and are merged. Where kinds conflict,
    weighted interval scheduling selects the non-overlapping spans with the highest total score.
    """
    merged: list[tuple[Span, float]] = []
    for span, score in sorted(scored_spans):
        if (
            merged
            and merged[-1][0].kind == span.kind
            and span.start < merged[-1][0].end
        ):
            prev_span, prev_score = merged.pop()
            span, score = (
                prev_span._replace(end=max(prev_span.end, span.end)),
                score + prev_score,
            )
        merged.append((span, score))

    merged.sort(key=lambda scored_span: scored_span[0].end)
    ends = [span.end for span, _ in merged]
    best_scores = [0.0]
    for i, (span, score) in enumerate(merged):
        best_scores.append(
            max(
                best_scores[-1],
                best_scores[bisect_right(ends, span.start, hi=i)] + score,
            )
        )
    selected, i = [], len(merged)
    while i:
        if best_scores[i] > best_scores[i - 1]:
            selected.append(merged[i - 1][0])
            i = bisect_right(ends, selected[-1].start, hi=i - 1)
        else:
            i -= 1
    return selected[::-1]


def _detect_spans(
    tagger: Tagger, texts: list[str]
) -> Iterator[tuple[list[Span], list[Span]]]:
    """Yield each text's rule spans and the tagger spans that do not overlap them."""
    for text, tagger_spans in zip(texts, predict_spans(tagger, texts)):
        rule_spans, rule_mask = find_rule_spans(text), np.zeros(len(text), bool)
        for span in rule_spans:
            rule_mask[span.start : span.end] = True
        yield rule_spans, [
            span for span in tagger_spans if not rule_mask[span.start : span.end].any()
        ]


def _decode_window_spans(
    tagger: Tagger, symbols: np.ndarray
) -> Iterator[tuple[int, Span, float]]:
    """Yield ``(window_index, span, score)`` for each decoded span overlapping its window's core."""
    window_indices, tag_paths, scores = tagger.decode(np.ascontiguousarray(symbols.T))
    for column in np.flatnonzero(tag_paths.any(axis=0)):
        for span in _tags_to_spans(tag_paths[:, column]):
            if span.start < WINDOW_SIZE - WINDOW_MARGIN and span.end > WINDOW_MARGIN:
                yield window_indices[column], span, scores[
                    span.start : span.end, column
                ].sum()


def _tags_to_spans(tags: np.ndarray) -> Iterator[Span]:
    """Decode BIO tags, starting a span at each begin tag or kind change (e.g. at a window edge)."""
    kinds = (tags + 1) // 2
    starts = np.flatnonzero((tags % 2 == 1) | (np.diff(kinds, prepend=0) != 0)).tolist()
    for start, end in zip(starts, [*starts[1:], len(tags)]):
        if kinds[start]:
            yield Span(PII_KINDS[kinds[start] - 1], start, end)


def _is_plausible(span: Span, text: str) -> bool:
    value = text[span.start : span.end]
    if span.kind == "email":
        return len(value) <= WINDOW_SIZE and _EMAIL_PATTERN.search(value) is not None
    return len(extract_digits(value)) in _DIGIT_COUNTS_BY_KIND[span.kind] and (
        span.kind != "ip" or value.count(".") == 3
    )


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def encode_symbols(text: str) -> np.ndarray:
    return _symbol_table().take(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
    )


@cache
def _symbol_table() -> np.ndarray:
    """Map each 16-bit code point to a symbol id. Higher code points use the last entry, "other"."""

    def to_symbol(character: str) -> str:
        if character in string.punctuation or character == "\n":
            return character
        if character in string.ascii_letters:
            return "a" if character.islower() else "A"
        if character.isspace():
            return " "
        return {"L": "é", "M": "é", "N": "0"}.get(
            unicodedata.category(character)[0], "…"
        )

    return np.array(
        [_ALPHABET.index(to_symbol(chr(code_point))) for code_point in range(1 << 16)],
        np.uint8,
    )
