"""A byte-level BPE vocabulary: pre-tokenization, encoding to token ids, and decoding to text."""

import heapq
import json
import re
import unicodedata
from functools import cache, lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from tokenizers import Tokenizer

from railhouse.llm import ragged

# Byte-level vocabularies map these bytes to their own code points, and the rest to U+0100 upwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(zip(_PRINTABLE, _PRINTABLE)) | dict(
    enumerate((byte for byte in range(0x100) if byte not in _PRINTABLE), 0x100)
)

# Preprocessing for word-level vocabularies: apply NFC, lowercase, and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Preprocessing for lossless vocabularies, where each word includes its leading space.
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}

# Characters whose class, case and composition are stable across Unicode versions and regex engines:
# Latin, Cyrillic, dashes and quotes, and the common Han ideographs. The apostrophe, which starts
# contractions, and the dotted capital I, which lowercases to two characters, are excluded.
NORMALIZATION_SAFE_CHARACTERS = "!-&(-~¡-įı-ſЀ-џ‐-‧一-龥"

# This byte never occurs in valid UTF-8, so it can mark a word as an added token.
_ADDED_TOKEN_MARKER = b"\xff"
_MAX_SHORT_WORD_LENGTH = 40


class Vocabulary:
    """The BPE model of a ``tokenizer.json``. A word is the bytes that merges may not cross."""

    def __init__(self, tokenizer_json: bytes):
        spec = json.loads(tokenizer_json)
        if not _is_supported(spec):
            raise ValueError("Only plain byte-level BPE tokenizers are supported")
        ids = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        alphabet = [
            chr(codepoint)
            for codepoint in sorted(_CODEPOINT_TO_BYTE, key=_CODEPOINT_TO_BYTE.get)
        ]
        self._inner_ids = np.array([ids[char] for char in alphabet])
        self._last_ids = np.array([ids[char + suffix] for char in alphabet])

        pairs = [
            p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]
        ]
        self._ranks = {
            ids[left] << 32 | ids[right]: n for n, (left, right) in enumerate(pairs)
        }
        self._ranked_pairs = pd.Index(list(self._ranks), dtype=np.int64)
        self._merged_ids = np.array(
            [ids[left + right] for left, right in pairs], np.int64
        )
        if len(self._ranks) < len(pairs):
            raise ValueError("The tokenizer lists a merge twice")

        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._added_ids = {
            _ADDED_TOKEN_MARKER + text.encode(): token_id
            for text, token_id in added.items()
        }
        self._added_initials = [text.encode()[0] for text in added]
        longest_first = map(re.escape, sorted(added, key=len, reverse=True))
        self._added_pattern = re.compile(
            "(" + ("|".join(longest_first) or r"[^\s\S]") + ")"
        )

        tokens = {token_id: token for token, token_id in (ids | added).items()}
        self._spaced = spec["decoder"] is None
        to_bytes = str.encode if self._spaced else _token_to_bytes
        bytes_by_id = [
            to_bytes(tokens[n]) if n in tokens else None for n in range(max(tokens) + 1)
        ]
        self._spellings = pa.array(bytes_by_id, pa.binary())
        self._token_bytes = np.array(
            [len(tokens.get(n, "")) for n in range(len(bytes_by_id))]
        )
        self._token_bytes[list(added.values())] = [len(text.encode()) for text in added]

        self._word_level = (
            _has_spaceless_tokens(spec)
            and (spec["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and spec["pre_tokenizer"].get("pretokenizers") == _WORD_PRE_TOKENIZERS
        )
        self._lossless = is_lossless(spec)
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = Tokenizer.from_str(json.dumps(spec | empty_model))
        self._normalizer = preprocessor.normalizer
        self._splitter = preprocessor.pre_tokenizer

    def chunks(self, texts: pa.Array) -> pa.ListArray:
        """Split texts at guaranteed word boundaries, so repeated chunks are preprocessed once."""
        if self._word_level:
            return pc.ascii_split_whitespace(texts)
        if self._lossless:
            return _split_before_spaces(texts, self._added_initials)
        return ragged.singletons(texts)

    def words(self, chunks: pa.Array) -> pa.ListArray:
        """Normalize and pre-tokenize each chunk into words."""
        if not self._word_level:
            return self._any_words(chunks)
        needs_fallback = ragged.regex_match_mask(
            chunks, f"[^{NORMALIZATION_SAFE_CHARACTERS}]|{self._added_pattern.pattern}"
        )
        return ragged.apply_by_mask(
            chunks, needs_fallback, self._any_words, _split_normalized_words
        )

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as ids by repeatedly merging its best-ranked pair, leftmost first."""
        offsets, data = ragged.get_binary_buffers(words)
        use_fast_path = (np.diff(offsets) <= _MAX_SHORT_WORD_LENGTH) & (
            data[offsets[:-1]] != _ADDED_TOKEN_MARKER[0]
        )

        def merge_individually(fallback_words: pa.Array) -> pa.ListArray:
            return pa.array(
                map(self._merge_long, fallback_words.to_pylist()), pa.list_(pa.uint32())
            )

        return ragged.apply_by_mask(
            words, use_fast_path, self._merge_short, merge_individually
        )

    def texts(self, offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids, skipping out-of-vocabulary ids."""
        tokens = self._spellings.take(pa.array(ids, mask=ids >= len(self._spellings)))
        text_bytes = pc.binary_join(
            ragged.build_lists_without_nulls(offsets, tokens), b" " * self._spaced
        )
        if self._spaced:
            return text_bytes.view(pa.string())
        texts = [text.decode(errors="replace") for text in text_bytes.to_pylist()]
        return pa.array(texts, pa.string())

    def token_spans(
        self, texts: pa.Array, offsets: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return each token's ``(start, end)`` code point offsets within its text.

        The ids must decode to the texts byte for byte. If a character is split across tokens, each
        of their spans includes it.
        """
        if not self._lossless:
            raise ValueError("Only the tokens of a lossless tokenizer spell their text")
        text_starts, data = ragged.get_binary_buffers(texts)
        char_offsets = ragged.lengths_to_offsets(data & 0xC0 != 0x80).astype(np.int32)
        byte_offsets = ragged.lengths_to_offsets(self._token_bytes[ids])
        spans = np.stack(
            [char_offsets[byte_offsets[:-1] + 1] - 1, char_offsets[byte_offsets[1:]]]
        )
        return (spans - np.repeat(char_offsets[text_starts[:-1]], np.diff(offsets))).T

    def _any_words(self, chunks: pa.Array) -> pa.ListArray:
        return pa.array(map(self._words_of, chunks.to_pylist()), pa.list_(pa.binary()))

    def _words_of(self, chunk: str) -> list[bytes]:
        """Split a chunk using the tokenizer's own normalizer, pre-tokenizer and Unicode tables."""
        words = []
        for index, part in enumerate(self._added_pattern.split(chunk)):
            if index % 2:
                words.append(_ADDED_TOKEN_MARKER + part.encode())
            elif part:
                normalized = (
                    part
                    if self._normalizer is None
                    else self._normalizer.normalize_str(part)
                )
                words += [
                    _token_to_bytes(w)
                    for w, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return words

    def _merge_short(self, words: pa.Array) -> pa.ListArray:
        """Apply merges in batches by word length. A merged word joins the next shorter batch."""
        offsets, data = ragged.get_binary_buffers(words)
        lengths = np.diff(offsets)
        result = np.full(len(data), -1)
        counts = np.zeros(len(words), np.int64)
        word_indices = np.empty(0, np.int64)
        rows = np.empty((0, lengths.max(initial=0)), np.int64)
        for length in range(rows.shape[1], 0, -1):
            new_indices = np.flatnonzero(lengths == length)
            columns = np.arange(length)
            word_bytes = data[offsets[new_indices, None] + columns]
            symbols = self._inner_ids[word_bytes]
            symbols[:, -1] = self._last_ids[word_bytes[:, -1]]
            rows, word_indices = np.concatenate([rows, symbols]), np.concatenate(
                [word_indices, new_indices]
            )

            # The last column is a "no merge" sentinel: -1 is the worst rank when read as unsigned.
            ranks = np.full(rows.shape, -1)
            pairs = rows[:, :-1] << 32 | rows[:, 1:]
            ranks[:, :-1] = self._ranked_pairs.get_indexer(pairs.ravel()).reshape(
                pairs.shape
            )
            positions = ranks.view(np.uint64).argmin(axis=1)
            best_ranks = ranks[np.arange(len(rows)), positions]

            done = best_ranks < 0
            result[offsets[word_indices[done], None] + columns] = rows[done]
            counts[word_indices[done]] = length
            rows, word_indices, positions, best_ranks = (
                array[~done] for array in (rows, word_indices, positions, best_ranks)
            )
            rows[np.arange(len(rows)), positions] = self._merged_ids[best_ranks]
            rows = rows[columns != positions[:, None] + 1].reshape(
                len(rows), length - 1
            )
        return ragged.build_list_array(
            ragged.lengths_to_offsets(counts), result[result >= 0].astype(np.uint32)
        )

    def _merge_long(self, word: bytes) -> list[int]:
        """Apply merges to a word of any length in O(n log n), using a heap and a linked list."""
        if word in self._added_ids:
            return [self._added_ids[word]]
        symbols = [
            *self._inner_ids[list(word[:-1])].tolist(),
            int(self._last_ids[word[-1]]),
            -1,
        ]
        next_pos = list(range(1, len(word) + 2))
        prev_pos = list(range(-1, len(word)))

        def get_rank(pos: int) -> int | None:
            return self._ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        queue = [
            (rank, i) for i in range(len(word)) if (rank := get_rank(i)) is not None
        ]
        heapq.heapify(queue)
        while queue:
            rank, pos = heapq.heappop(queue)
            if get_rank(pos) != rank:
                continue
            symbols[pos], symbols[next_pos[pos]] = int(self._merged_ids[rank]), -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos):
                if changed_pos >= 0 and (rank := get_rank(changed_pos)) is not None:
                    heapq.heappush(queue, (rank, changed_pos))
        return [symbol for symbol in symbols if symbol >= 0]


@lru_cache(maxsize=2)
def distributed_vocabulary(name: str) -> Vocabulary:
    """Load a vocabulary from ``SparkFiles``, cached per Python worker."""
    return Vocabulary(Path(SparkFiles.get(name)).read_bytes())


def is_lossless(spec: dict) -> bool:
    """Whether a parsed ``tokenizer.json`` is a ``Vocabulary`` whose tokens spell texts exactly."""
    return (
        _is_supported(spec)
        and _has_spaceless_tokens(spec)
        and spec["pre_tokenizer"] == _BYTE_LEVEL_PRE_TOKENIZER
        and not (spec["normalizer"] or spec["model"].get("end_of_word_suffix"))
    )


def _split_before_spaces(texts: pa.Array, added_first_bytes: list[int]) -> pa.ListArray:
    """Split before each space followed by a byte that cannot start a whitespace character.

    A space before an added token does not start a word, so it stays with any preceding whitespace.
    """
    offsets, data = ragged.get_binary_buffers(texts)
    begins_word = np.zeros(0x100, bool)
    begins_word[0x21:0x7F] = begins_word[0xC3:0xE0] = True
    begins_word[added_first_bytes] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[np.flatnonzero((data[:-1] == 0x20) & begins_word[data[1:]])] = True
    is_boundary[offsets] = True
    chunks = ragged.binary_from(np.flatnonzero(is_boundary), data).view(pa.string())
    return ragged.build_list_array(
        ragged.lengths_to_offsets(is_boundary)[offsets], chunks
    )


def _split_normalized_words(chunks: pa.Array) -> pa.ListArray:
    """Lowercase normalization-safe chunks and split into letter runs, digits and other runs."""
    offsets, data = ragged.get_binary_buffers(pc.utf8_lower(chunks))
    categories = _character_categories()[
        np.frombuffer(data.tobytes().decode().encode("utf-16-le"), "<u2")
    ]
    starts_word = np.zeros(len(data) + 1, bool)
    first_bytes = np.flatnonzero(data & 0xC0 != 0x80)
    starts_word[first_bytes[1:]] = (categories[1:] != categories[:-1]) | (
        categories[1:] == ord("N")
    )
    starts_word[offsets] = True
    words = ragged.binary_from(np.flatnonzero(starts_word), data)
    return ragged.build_list_array(
        ragged.lengths_to_offsets(starts_word)[offsets], words
    )


@cache
def _character_categories() -> np.ndarray:
    """Map each 16-bit code point to ``ord("L")`` for letters, ``ord("N")`` for numbers, else 0."""
    categories = (
        unicodedata.category(chr(codepoint))[0] for codepoint in range(1 << 16)
    )
    return np.array(
        [ord(category) * (category in "LN") for category in categories], np.uint8
    )


def _token_to_bytes(token: str) -> bytes:
    """Convert a token to bytes, using UTF-8 for added tokens outside the byte-level alphabet."""
    if all(ord(char) in _CODEPOINT_TO_BYTE for char in token):
        return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
    return token.encode()


def _has_spaceless_tokens(spec: dict) -> bool:
    return not any(re.search(r"\s", token["content"]) for token in spec["added_tokens"])


def _is_supported(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip")
    return not (
        model.get("type") != "BPE"
        or pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        != "ByteLevel"
        or (spec["decoder"] and spec["decoder"]["type"] != "ByteLevel")
        or any(map(model.get, model_options))
        or any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
        or (
            spec["normalizer"]
            and any(token["normalized"] for token in spec["added_tokens"])
        )
    )
