"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the columns of ``docs``, so
stages can be run, inspected or skipped independently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.llm import pii, plans, simhash, substrings, toxicity
from railhouse.llm.columns import unique_column_name
from railhouse.llm.execution import materialize_with_shuffle_cleanup
from railhouse.llm.pii_examples import generate_synthetic_examples
from railhouse.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return toxicity.drop_toxic(docs, plans.train_severity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash cluster. Null and blank texts form a single cluster."""
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages and drop any documents emptied as a result."""
    words_col, removed_col = (
        unique_column_name(docs, name) for name in ("n_words", "n_removed")
    )
    deduped_df = substrings.remove_repeated_passages(
        docs, count_columns=(words_col, removed_col)
    )
    should_keep = (F.col(removed_col) == 0) | (F.col(removed_col) < F.col(words_col))
    return _refresh_char_count(
        deduped_df.filter(should_keep).drop(words_col, removed_col)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII (email and IP addresses, card and phone numbers) with placeholders."""
    return _refresh_char_count(
        pii.redact(docs, pii.train_tagger(generate_synthetic_examples(docs)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per document chunk with its token ids."""
    return plans.pack_with_checksums(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_shuffle_cleanup(stage(spark, docs, sf_dir))
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the edited text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(length, "n_chars"))
