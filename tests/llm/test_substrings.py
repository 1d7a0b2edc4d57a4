"""Tests that anchor-based passage deduplication matches a brute-force sliding window count."""

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from railhouse.llm import plans
from railhouse.llm.substrings import DIFFERENCE_COVERS, Cover, remove_repeated_passages
from tests.llm import support
from tests.support import assert_matches_sql, assert_same_rows


def _split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _assert_matches_brute_force(spark, rows, window):
    tokenized = [_split_words(text) for _, text in rows]
    ngrams = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    expected = []
    for (doc_id, _), words, doc_ngrams in zip(rows, tokenized, ngrams):
        starts = [start for start, ngram in enumerate(doc_ngrams) if counts[ngram] > 1]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        remaining_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        expected.append((doc_id, len(words), len(removed_indices), remaining_text))

    results = remove_repeated_passages(
        support.make_documents(spark, rows), window
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(_split_words(r.text)))
        for r in results
    ]
    assert_same_rows(actual, expected)
    assert (
        0 < sum(row.n_removed for row in results) < sum(row.n_words for row in results)
    )


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_detects_window_length_passage_at_all_offset_pairs(spark):
    rows = []
    for pair_id, offsets in enumerate((a, b) for a in range(21) for b in range(21)):
        for length in (34, 35):
            passage = [f"p{pair_id}.{length}.{i}" for i in range(length)]
            for offset in offsets:
                filler = [f"f{len(rows)}.{i}" for i in range(offset)]
                rows.append((len(rows), " ".join(filler + passage + filler[:3])))
    _assert_matches_brute_force(spark, rows, 35)


@pytest.mark.parametrize("window", [1, 5, 12])
def test_small_vocabulary_texts_match_brute_force(spark, window):
    rng = Random(window)
    vocabulary = "abcde" if window == 5 else "ab"
    texts = (" ".join(rng.choices(vocabulary, k=rng.randrange(70))) for _ in range(40))
    rows = [(doc_id, f"{text} u{doc_id}") for doc_id, text in enumerate(texts)]
    _assert_matches_brute_force(spark, rows, window)


def test_edge_case_rows_match_brute_force(spark):
    passage, duplicate_text, intra_doc_repeat = (
        support.generate_text(seed, 60) for seed in range(3)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, duplicate_text),
        (4, duplicate_text),
        (4, support.generate_text(4, 60)),
        (None, f"{intra_doc_repeat} between {intra_doc_repeat}"),
        (None, support.generate_text(5, 130)),
        (5, passage.replace(" ", "\t\r\n")),
        (6, passage.upper()),
        (7, passage.replace(" ", "\xa0")),
        (8, "again " * 36),
        (9, "once " * 35),
        (
            10,
            f"{support.generate_text(6, 40_000)} {passage} {support.generate_text(7, 20_000)}",
        ),
        *(
            (100 + n, f"{support.generate_text(100 + n, n % 30)} {passage}")
            for n in range(200)
        ),
    ]
    _assert_matches_brute_force(spark, rows, 35)


def test_preserves_whitespace_and_other_columns(spark):
    texts = ["  Title\n\na b c d\tend\n", "x\na b\tc d \n", " left  alone\n", None]
    documents = support.with_clashing_columns(
        support.make_numbered_documents(spark, texts)
    )
    deduped_df = remove_repeated_passages(documents, 4)

    assert deduped_df.columns == [*documents.columns, "n_words", "n_removed"]
    assert support.collect_by_doc_id(deduped_df, "text") == [
        "  Title\n\nend\n",
        "x",
        " left  alone\n",
        None,
    ]
    support.assert_clashing_columns_preserved(deduped_df)


def test_only_cover_positions_are_hashed_and_duplicates_get_distinct_shuffle_keys():
    keys = pa.array([1] * 50)
    texts = pa.array([support.generate_text(1, 224).encode()] * 50)
    anchors = Cover.for_window(35).anchors(keys, keys, texts)

    assert len(anchors["hash"]) == 50 * 10 * 5 and anchors["repeated"].all()
    assert np.unique_counts(anchors["hash"]).counts.max() == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(support.make_documents(spark, [])).isEmpty()


def test_plan_matches_reference_sql(spark, sample_dir):
    result = plans.repeated_passages(spark, sample_dir)
    assert_matches_sql(result, plans.REPEATED_PASSAGES_SQL, sample_dir)
