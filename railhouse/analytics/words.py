"""Word counts.

Text is tokenized on single spaces. Case, punctuation and line breaks are preserved, and
consecutive spaces produce empty tokens, which are also counted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.operators.rows import repartition_small_input


def count_words(texts: DataFrame, column: str = "text") -> DataFrame:
    """Return each distinct ``word`` with its ``word_count``."""
    words = repartition_small_input(texts.select(column)).select(
        F.explode(F.split(column, " ")).alias("word")
    )
    return words.groupBy("word").agg(F.count("*").alias("word_count"))


def order_by_frequency_desc() -> list[Column]:
    """Return the sort order for word reports: count descending, then word ascending."""
    return [F.desc("word_count"), F.asc("word")]


def summarize_corpus(
    counts: DataFrame, search_terms: Sequence[str] = ("station",)
) -> DataFrame:
    """Count word occurrences containing each search term, with corpus totals and the top word.

    Takes the output of ``count_words``, so each distinct word is searched only once.
    """

    def count_occurrences(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("word_count"))), F.lit(0))

    term_counts = [
        F.struct(
            F.lit(term).alias("needle"),
            count_occurrences(F.col("word").contains(term)).alias("mentions"),
        )
        for term in search_terms
    ]
    summary = counts.agg(
        F.array(*term_counts).alias("searches"),
        count_occurrences(F.lit(True)).alias("total_words"),
        F.count("*").alias("unique_words"),
        F.expr("min_by(word, struct(-word_count, word)) AS top_word"),
        F.max("word_count").alias("top_count"),
    )
    return summary.select(F.inline("searches"), *summary.columns[1:])
