"""Synthetic documents and naive reference implementations for testing the corpus operators."""

from collections.abc import Callable, Iterable, Sequence
from random import Random

from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.operators.rows import report_frame

# Generate the same examples on every run, regardless of machine load.
deterministic_settings = settings(
    max_examples=200,
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)

# Names the operators use for output or intermediate columns.
CLASHING_NAMES = (
    "key_id",
    "KEY_HASH",
    "_key_id",
    "_result",
    "node",
    "component",
    "count",
    "anchors",
    "lone_windows",
    "rating",
    "part",
    "first",
    "start",
    "a.b",
)


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    return report_frame(spark, rows, "doc_id long, text string").repartition(partitions)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents(spark, enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CLASHING_NAMES})


def assert_clashing_columns_preserved(df: DataFrame) -> None:
    rows = df.select(*(f"`{name}`" for name in CLASHING_NAMES)).distinct().collect()
    assert [tuple(row) for row in rows] == [("mine",) * len(CLASHING_NAMES)]


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words, varied enough to avoid accidental long repeats."""
    rng = Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeioué"
    ]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def find_connected_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[set[int]]:
    """Return each node's connected component, using brute-force pairwise comparison."""
    components = [{node} for node in range(num_nodes)]
    for i in range(num_nodes):
        for j in range(i):
            if components[i] is not components[j] and has_edge(i, j):
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
    return components


def get_min_id(ids: Sequence[int | None], component: set[int]) -> int | None:
    return min((ids[node] for node in component if ids[node] is not None), default=None)
