"""Format conversations for fine-tuning, with a loss mask aligned by token offsets.

A conversation is rendered as one text and encoded once, so its token ids match what the model sees
at inference time. The mask is derived from the offsets: each assistant message is a span of the
rendered text, and a binary search finds the tokens that overlap it.
"""

import json
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from railhouse.llm import ragged
from railhouse.llm.bpe import ID_BYTES, TEXT_SLICE_BYTES, Codec
from railhouse.llm.columns import sanitize_text
from railhouse.llm.execution import distribute_file, map_columns
from railhouse.llm.vocabulary import is_lossless
from railhouse.operators.joins import skew_join
from railhouse.operators.numbering import RowOrder
from railhouse.scratch import materialize_parquet

TRAINED_ROLE = "assistant"

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that delimit turns. Each is a single special token.

    Message text is escaped by doubling backslashes and inserting one after the first character of
    any control string, so a message can never open or close a turn.
    """

    start: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    """The prefix, role/text separator and suffix for roles not in ``markers``."""
    reserved: tuple[str, ...] = ("<|startoftext|>", "<|endoftext|>")
    """The tokenizer's own special tokens."""

    @cached_property
    def controls(self) -> tuple[str, ...]:
        role_markers = (marker for pair in self.markers.values() for marker in pair)
        return (self.start, *role_markers, *self.other_role)

    def escape(self, text: str) -> str:
        return self._to_escape.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return _ESCAPED.sub(r"\1", text)

    def render(
        self,
        turns: Iterable[tuple[str, str]],
        add_start_token: bool = True,
        train_on_end: bool = False,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render ``(role, text)`` turns and return the text with the sorted spans to train on."""
        segments = [self.start * add_start_token]
        spans = []
        length = len(segments[0])
        for role, text in turns:
            prefix, separator, suffix = self.other_role
            fallback_markers = prefix + self.escape(role) + separator, suffix
            open_marker, close_marker = self.markers.get(role, fallback_markers)
            segments.append(open_marker + self.escape(text) + close_marker)
            start = length + len(open_marker)
            length = length + len(segments[-1])
            if role == TRAINED_ROLE:
                spans.append(
                    (start, length if train_on_end else length - len(close_marker))
                )
        return "".join(segments), spans

    def parse(self, rendered: str) -> Iterator[tuple[str, str]]:
        """Parse text produced by ``render`` back into ``(role, text)`` turns."""
        role_by_marker = {
            open_marker: role for role, (open_marker, _) in self.markers.items()
        }
        segments = self._control.split(rendered)
        for previous_text, control, text in zip(
            segments[::2], segments[1::2], segments[2::2]
        ):
            if control in role_by_marker:
                yield role_by_marker[control], self.unescape(text)
            elif control == self.other_role[1]:
                yield self.unescape(previous_text), self.unescape(text)

    @cached_property
    def _control(self) -> re.Pattern:
        longest_first = sorted({*self.controls, *self.reserved}, key=len, reverse=True)
        return re.compile("(" + "|".join(map(re.escape, longest_first)) + ")")

    @cached_property
    def _to_escape(self) -> re.Pattern:
        special_tokens = (*self.controls, *self.reserved)
        first_char_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in special_tokens
        )
        return re.compile("|".join([r"\\", *first_char_patterns]))


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    train_on_end: bool = False,
    max_turns: int = 2_000,
) -> DataFrame:
    """Render and encode the conversations in ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``part``, ``parts``, the rendered ``text``, ``token_ids``, each token's
    ``token_starts`` and ``token_ends`` in code points, and the ``loss_mask``. The mask covers
    assistant messages, plus their closing token if ``train_on_end`` is set. Control strings missing
    from the tokenizer are appended to its vocabulary. With a whitespace-preserving tokenizer, such
    as a byte-level one, the mask is exact to the character.

    Each conversation produces one row, unless it has more than ``max_turns`` turns. It is then split
    into parts that concatenate to the text, ids and mask of the full conversation.

    Every input row is a turn, including duplicates, ordered by turn (nulls last), role and text. A
    null role or text is treated as empty. Rows with a null ``conv_id`` form one conversation. Other
    columns are ignored.
    """
    tokenizer_json = _add_control_tokens(tokenizer_path, template)
    tokenizer_name = distribute_file(
        turns.sparkSession, tokenizer_json.encode(), ".json"
    )
    tokenize = (
        _tokenize_with_length_offsets
        if is_lossless(json.loads(tokenizer_json))
        else _tokenize_with_alignment
    )

    def encode_batch(
        conv_ids: pa.Array,
        part_indices: pa.Array,
        part_counts: pa.Array,
        conversations: pa.Array,
    ) -> dict:
        rendered = [
            template.render(
                ((t["role"], t["text"]) for t in conversation),
                part_index == 0,
                train_on_end,
            )
            for part_index, conversation in zip(
                part_indices.to_pylist(), conversations.to_pylist()
            )
        ]
        texts = pa.array([text for text, _ in rendered])
        row_offsets, ids, token_offsets = tokenize(tokenizer_name, texts)
        token_offsets_by_row = np.split(token_offsets, row_offsets[1:-1])
        masks = [
            tokens_in_spans(offsets, spans)
            for offsets, (_, spans) in zip(token_offsets_by_row, rendered)
        ]
        return {
            "conv_id": conv_ids,
            "part": part_indices,
            "parts": part_counts,
            "text": texts,
            "token_ids": ragged.binary_from(row_offsets, ids),
            "token_starts": ragged.build_list_array(row_offsets, token_offsets[:, 0]),
            "token_ends": ragged.build_list_array(row_offsets, token_offsets[:, 1]),
            "loss_mask": ragged.build_list_array(row_offsets, np.concatenate(masks)),
        }

    schema = (
        "conv_id long, part long, parts long, text string, token_ids binary, "
        "token_starts array<int>, token_ends array<int>, loss_mask array<boolean>"
    )
    return map_columns(
        _group_conversations(turns, max_turns), encode_batch, schema, TEXT_SLICE_BYTES
    )


def tokens_in_spans(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Return a mask of the tokens that overlap any span, given sorted ``(start, end)`` offsets."""
    mask = np.zeros(len(offsets), bool)
    starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
    start_indices = np.searchsorted(offsets[:, 1], starts, side="right")
    end_indices = np.searchsorted(offsets[:, 0], ends, side="left")
    for start_idx, end_idx in zip(
        start_indices[starts < ends], end_indices[starts < ends]
    ):
        mask[start_idx:end_idx] = True
    return mask


def extract_masked_text(
    text: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray
) -> str:
    """Return the rendered text selected by a loss mask, without unescaping it."""
    run_bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return "".join(
        text[starts[start_idx] : ends[end_idx - 1]]
        for start_idx, end_idx in run_bounds.reshape(-1, 2)
    )


def _group_conversations(turns: DataFrame, max_turns: int) -> DataFrame:
    """Return ``conv_id``, ``part``, ``parts`` and up to ``max_turns`` sorted turns per part."""
    turn_struct = F.struct(
        F.isnull("turn").alias("unnumbered"),
        F.col("turn").cast("long").alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    # Wrapping the id in a struct makes the join key null-safe.
    conversation_key = F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias(
        "conversation"
    )
    keyed_df = turns.select(conversation_key, turn_struct.alias("turn"))
    long_conversations = materialize_parquet(
        keyed_df.groupBy("conversation").count().filter(F.col("count") > max_turns)
    )

    parts_df = skew_join(
        keyed_df, long_conversations, "conversation", "left_anti"
    ).selectExpr("conversation", "0L AS part", "1L AS parts", "turn")
    if not long_conversations.isEmpty():
        parts_df = parts_df.unionByName(
            _split_long_conversations(
                skew_join(keyed_df, long_conversations, "conversation"), max_turns
            )
        )
    return parts_df.groupBy("conversation.conv_id", "part", "parts").agg(
        F.sort_array(F.collect_list("turn"))
    )


def _split_long_conversations(df: DataFrame, max_turns: int) -> DataFrame:
    """Assign turns to parts with a distributed sort, so no task must hold a whole conversation."""
    # Salting lets the sort spread many identical turns across partitions.
    salted_df = materialize_parquet(
        df.withColumn("salt", F.monotonically_increasing_id())
    )
    sorted_df = salted_df.orderBy("conversation", "turn", "salt")
    indexed_df = materialize_parquet(
        sorted_df.withColumn("place", F.monotonically_increasing_id())
    )
    numbered_df = RowOrder(indexed_df, "place").with_ids("number")
    first_row_numbers = numbered_df.groupBy("conversation").agg(
        F.min("number").alias("first")
    )
    return skew_join(numbered_df, first_row_numbers, "conversation").selectExpr(
        "conversation",
        f"(number - first) div {max_turns} AS part",
        f"(count - 1) div {max_turns} + 1 AS parts",
        "turn",
    )


class _TokenBatch(NamedTuple):
    """The concatenated tokens of a batch of texts."""

    borders: np.ndarray
    """Row offsets: the index of each text's first token, followed by the total token count."""
    ids: np.ndarray
    offsets: np.ndarray
    """Each token's ``(start, end)`` offsets within its text."""


def _tokenize_with_length_offsets(name: str, texts: pa.Array) -> _TokenBatch:
    """Tokenize and derive offsets from token lengths, a fast path for lossless tokenizers."""
    codec = Codec(name)
    byte_offsets, data = ragged.get_binary_buffers(codec.encode(texts))
    row_offsets = byte_offsets // ID_BYTES
    ids = data.view("<u4")
    return _TokenBatch(
        row_offsets, ids, codec.vocabulary.token_spans(texts, row_offsets, ids)
    )


def _tokenize_with_alignment(name: str, texts: pa.Array) -> _TokenBatch:
    """Tokenize and track character alignment through normalisation, as lossy tokenizers require."""
    ids, token_offsets = [], []
    for text in texts.to_pylist():
        encoding = _load_distributed_tokenizer(name).encode(
            text, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, "<u4"))
        token_offsets.append(np.array(encoding.offsets, np.int32).reshape(-1, 2))
    row_offsets = ragged.lengths_to_offsets(list(map(len, ids)))
    return _TokenBatch(row_offsets, np.concatenate(ids), np.concatenate(token_offsets))


@lru_cache(maxsize=2)
def _load_distributed_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(SparkFiles.get(name))


def _add_control_tokens(tokenizer_path: str, template: ChatTemplate) -> str:
    """Return the tokenizer JSON with the template's control strings added as special tokens."""
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    special_tokens = {token.content for token in added_tokens if token.special}
    if unreserved_tokens := special_tokens - {*template.controls, *template.reserved}:
        raise ValueError(
            f"The template must reserve the special tokens {sorted(unreserved_tokens)}"
        )
    tokenizer.add_special_tokens(list(template.controls))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()
