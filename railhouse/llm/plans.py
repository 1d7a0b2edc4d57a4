"""Corpus operators configured with their input tables and default parameters.

Each plan takes a SparkSession and a directory of ``<table>.parquet`` tables. It returns a compact
audit row per input row, with digests replacing long texts and ids so runs can be compared cheaply.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.llm import (
    bpe,
    embeddings,
    packing,
    pii,
    simhash,
    substrings,
    toxicity,
    warc,
)
from railhouse.llm.pii_examples import generate_synthetic_examples
from railhouse.llm.pii_rules import PII_KINDS
from railhouse.scratch import scratch_folder
from railhouse.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1

# Abusive word counts at which a toxic document's grade rises from 1 to 2, then to 3.
ESCALATION_WORDS = (4, 10)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def train_severity_model(spark: SparkSession, data_dir: str) -> toxicity.SeverityModel:
    """Train a four-grade severity model on the labelled documents in ``data_dir``."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.fit_severity_model(documents, labels, escalate_at=ESCALATION_WORDS)


def pack_with_checksums(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2048 word-level tokens, with a checksum per chunk."""
    codec = bpe.Codec.load(documents.sparkSession, get_tokenizer_path(WORD_TOKENIZER))
    chunks = packing.pack(documents, END_OF_DOCUMENT_ID, codec=codec)
    return chunks.withColumn("ids_crc32", F.crc32("token_ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences."""
    columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    return pack_with_checksums(_read_documents(spark, data_dir)).select(*columns)


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, grade and ``toxic`` rejection flag."""
    scored = toxicity.with_severity(
        _read_documents(spark, data_dir), train_severity_model(spark, data_dir)
    )
    return scored.drop("text").withColumn(
        "toxic", F.col("severity") > toxicity.MAX_SEVERITY
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = _read_documents(spark, data_dir)
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    codec = bpe.Codec.load(
        spark, tokenizer_path, bpe.build_lexicon(documents, tokenizer_path)
    )
    return bpe.round_trip(documents, codec).select(
        "doc_id",
        bpe.count_ids("token_ids").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches and group within its label, at cosine similarity 0.98."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts by kind and a digest of the rule-based spans."""

    def serialize_spans(spans: str | Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_rule_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    documents = _read_documents(spark, data_dir)
    rule_spans = F.filter("spans", lambda span: span["by_rule"])
    return pii.with_pii_spans(
        documents, pii.train_tagger(generate_synthetic_examples(documents))
    ).select(
        "doc_id",
        *map(count_rule_spans, PII_KINDS),
        F.sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and duplicate group (Hamming distance <= 2)."""
    return simhash.near_duplicate_groups(_read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return word counts and a digest of each remaining text."""
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    deduplicated = substrings.remove_repeated_passages(_read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS document, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (
    SELECT document, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 35 AS whole
    FROM words
    WINDOW ahead AS (
        PARTITION BY document ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
judged AS (SELECT *, whole AND count(*) OVER (PARTITION BY passage) > 1 AS repeated FROM windows),
marked AS (
    SELECT *,
           bool_or(repeated) OVER (PARTITION BY document ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM split LEFT JOIN marked USING (document)
GROUP BY document, doc_id
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each page's record metadata."""
    archive_dir = scratch_folder(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, with_payloads=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
