"""BPE encoding and decoding of a corpus, matching the output of the ``tokenizers`` library.

Token ids are packed into one binary value per text as little-endian unsigned 32-bit integers.
Trainers read this format directly, and Spark can slice, concatenate and hash it without processing
each id.
"""

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.llm import ragged
from railhouse.llm.columns import sanitize_text, with_struct_fields
from railhouse.llm.execution import (
    distribute_file,
    map_columns,
    materialize_with_shuffle_cleanup,
    apply_arrow_udf,
)
from railhouse.llm.lexicon import MAX_WORD_BYTES, compile_lexicon, distributed_lexicon
from railhouse.llm.vocabulary import Vocabulary, distributed_vocabulary

ID_BYTES = 4

# Larger slices contain more repeated words, which saves lookups and BPE merges.
TEXT_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class Codec:
    """A handle to a tokenizer and optional lexicon distributed to every executor.

    It stores only the file names, so it is cheap to serialize with a task.
    """

    vocabulary_name: str
    lexicon_name: str | None = None

    @classmethod
    def load(
        cls, spark: SparkSession, tokenizer_path: str, lexicon: bytes | None = None
    ) -> "Codec":
        """From a local ``tokenizer.json`` and, if there is one, its ``build_lexicon``."""
        tokenizer_json = Path(tokenizer_path).read_bytes()
        lexicon_name = distribute_file(spark, lexicon, ".arrow") if lexicon else None
        return cls(distribute_file(spark, tokenizer_json, ".json"), lexicon_name)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids. Runs on executors."""
        chunks = self.vocabulary.chunks(texts)
        ids = ragged.flat_map(
            chunks, lambda c: ragged.flat_map(self.vocabulary.words(c), self._ids)
        )
        return ragged.binary_from(
            ragged.get_list_offsets(ids), np.asarray(ids.flatten(), "<u4")
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each value's packed token ids to text. Runs on executors."""
        offsets, data = ragged.get_binary_buffers(packed_ids)
        if np.any(offsets % ID_BYTES):
            raise ValueError(f"Token ids must take {ID_BYTES} bytes each")
        return self.vocabulary.texts(offsets // ID_BYTES, data.view("<u4"))

    @property
    def vocabulary(self) -> Vocabulary:
        return distributed_vocabulary(self.vocabulary_name)

    def _ids(self, words: pa.Array) -> pa.ListArray:
        if not self.lexicon_name:
            return self.vocabulary.merge(words)
        in_lexicon, ids = distributed_lexicon(self.lexicon_name).lookup(words)
        return ragged.apply_by_mask(
            words, in_lexicon, lambda _: ids, self.vocabulary.merge
        )


def count_normalised_words(
    documents: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Count corpus-wide ``occurrences`` of each ``word`` after tokenizer normalisation."""
    codec = Codec.load(documents.sparkSession, tokenizer_path)

    def count_words(texts: pa.Array) -> dict:
        chunks, chunk_counts = (
            codec.vocabulary.chunks(texts).flatten().value_counts().flatten()
        )
        words = codec.vocabulary.words(chunks)
        dict_encoded = words.flatten().dictionary_encode()
        weights = np.repeat(
            chunk_counts.to_numpy(), np.diff(ragged.get_list_offsets(words))
        )
        totals = np.bincount(dict_encoded.indices.to_numpy(), weights).astype(np.int64)
        return {"word": dict_encoded.dictionary, "occurrences": totals}

    texts = documents.select(sanitize_text(text_column))
    partial_counts = map_columns(
        texts, count_words, "word binary, occurrences long", TEXT_SLICE_BYTES
    )
    return partial_counts.groupBy("word").agg(F.sum("occurrences").alias("occurrences"))


def build_lexicon(
    documents: DataFrame,
    tokenizer_path: str,
    size: int = 100_000,
    text_column: str = "text",
) -> bytes:
    """Compile the ``size`` most frequent words of the corpus, with their token ids, for ``encode``.

    Words are counted over all documents, and those that occur only once are excluded. The lexicon
    is only an optimisation, so it can be reused on any other corpus with the same tokenizer.
    """
    counts = count_normalised_words(documents, tokenizer_path, text_column)
    counts = materialize_with_shuffle_cleanup(
        counts.filter(f"occurrences > 1 AND length(word) <= {MAX_WORD_BYTES}")
    )

    # Find the frequency cutoff first, so that tasks do not each send their own full top-k list.
    histogram = (
        counts.groupBy("occurrences").count().orderBy(F.desc("occurrences")).take(size)
    )
    min_count, remaining_slots = 0, size
    for min_count, num_words in histogram:
        if (remaining_slots := remaining_slots - num_words) <= 0:
            break
    frequent_words = counts.filter(F.col("occurrences") >= min_count).orderBy(
        F.desc("occurrences"), "word"
    )

    words = frequent_words.limit(size).toArrow()["word"].combine_chunks()
    ids = Vocabulary(Path(tokenizer_path).read_bytes()).merge(words)
    return compile_lexicon(zip(words.to_pylist(), ids.to_pylist()))


def encode(
    documents: DataFrame,
    codec: Codec,
    text_column: str = "text",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Add or replace ``ids_column`` with each text's untruncated token ids, without a shuffle.

    Words in the codec's lexicon are looked up in its automaton, and all others go through exact BPE
    merging. No special tokens are added, but any that appear in a text are encoded to their ids. A
    null or empty text has no ids. All rows and other columns are preserved, so empty input gives
    empty output.
    """
    text = sanitize_text(text_column)
    ids = apply_arrow_udf(
        documents, codec.encode, "binary", text, slice_bytes=TEXT_SLICE_BYTES
    )
    return documents.withColumn(ids_column, ids)


def decode(
    df: DataFrame,
    codec: Codec,
    ids_column: str = "token_ids",
    text_column: str = "text",
) -> DataFrame:
    """Add or replace ``text_column`` with the decoded text, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. Null ids decode to an empty
    string, and unknown ids are skipped.
    """
    ids = F.coalesce(ids_column, F.lit(b""))
    return df.withColumn(text_column, apply_arrow_udf(df, codec.decode, "string", ids))


def round_trip(
    documents: DataFrame, codec: Codec, text_column: str = "text"
) -> DataFrame:
    """``encode`` into ``token_ids`` and ``decode`` those into ``decoded``, in one Python worker.

    Use this to inspect how a corpus is tokenized and what information is lost.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "text"])

    schema = "ids binary, text string"
    text = sanitize_text(text_column)
    result = apply_arrow_udf(
        documents, encode_and_decode, schema, text, slice_bytes=TEXT_SLICE_BYTES
    )
    return with_struct_fields(documents, result, ids="token_ids", text="decoded")


def pack_ids(*ids: int) -> bytes:
    return np.array(ids, "<u4").tobytes()


def count_ids(ids: str | Column) -> Column:
    """Return the number of token ids in a packed value, as a long."""
    return (F.length(ids) / ID_BYTES).cast("long")
