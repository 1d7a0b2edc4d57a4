"""Test that Order MinHash matches its definition and its similarity tracks edit distance."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from railhouse.llm import fingerprints
from railhouse.llm.fingerprints import (
    OrderMinHash,
    signature_to_hex,
    signature_similarity,
    with_signatures,
)
from tests.llm import support

HIGH_PRECISION_MINHASH = OrderMinHash(permutations=1024)


def _estimate_similarity(left: str, right: str) -> float:
    return np.mean(
        HIGH_PRECISION_MINHASH.signature(left)
        == HIGH_PRECISION_MINHASH.signature(right)
    )


@support.deterministic_settings
@given(st.lists(st.sampled_from([0, 1, 2, 2**40, 2**64 - 1]), min_size=1, max_size=40))
def test_counts_prior_kmer_occurrences(kmers):
    expected = [Counter(kmers[:i])[kmer] for i, kmer in enumerate(kmers)]
    assert (
        fingerprints.count_prior_occurrences(np.array(kmers, np.uint64)).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "text", ["", "ab", "abcabcabcabc", support.generate_text(1, 4_000)], ids=len
)
def test_selects_lowest_hash_kmers_in_text_order(text):
    sketch = OrderMinHash(kmer_chars=3, tuple_size=3, permutations=12)
    kmers = sketch.kmers(text)
    assert len(set(kmers)) == len({text[i : i + 3] for i in range(len(kmers))})

    hashes = fingerprints.hash_kmer_occurrences(kmers).tolist()
    for multiplier, selected in zip(
        sketch.multipliers.tolist(), sketch.selected(kmers).tolist()
    ):
        ranked = sorted(
            range(len(hashes)), key=lambda i: hashes[i] * multiplier % 2**32
        )
        assert selected == sorted(ranked[:3])


def test_similarity_decreases_with_edit_rate():
    rng = Random(1)
    text = support.generate_text(1, 600)
    scores = [
        _estimate_similarity(
            text, "".join("#" if rng.random() < rate else char for char in text)
        )
        for rate in (0, 0.002, 0.01, 0.04, 0.3)
    ]
    assert scores == sorted(set(scores), reverse=True)
    assert scores[0] == 1 and scores[1] > 0.85 and scores[-1] < 0.02


def test_similarity_is_sensitive_to_order_repetition_and_suffix():
    first = support.generate_text(1, 20_000)
    second = support.generate_text(2, 20_000)
    # Half of all k-mer pairs have one k-mer in each part, so swapping the parts reverses them.
    assert _estimate_similarity(first + second, second + first) == pytest.approx(
        0.5, abs=0.08
    )
    assert _estimate_similarity(first, first * 2) == pytest.approx(0.25, abs=0.06)
    with_other_suffix = first + support.generate_text(3, 20_000)
    assert _estimate_similarity(first + second, with_other_suffix) == pytest.approx(
        1 / 9, abs=0.05
    )


def test_edge_case_signatures_match_local_computation(spark):
    texts = [
        None,
        "",
        "a",
        "\0a",
        "same 👩 text",
        "same 👩 text",
        support.generate_text(1, 100_000),
    ]
    signatures_df = with_signatures(
        support.with_clashing_columns(support.make_numbered_documents(spark, texts))
    )
    empty_signature = F.lit(OrderMinHash().signature("").view(np.int32))
    result_df = signatures_df.select(
        "doc_id",
        signature_to_hex("signature"),
        signature_similarity("signature", empty_signature),
    )

    expected_hex = [
        OrderMinHash().signature(text or "").astype(">u4").tobytes().hex()
        for text in texts
    ]
    assert sorted(result_df.collect()) == [
        (n, h, float(n < 2)) for n, h in enumerate(expected_hex)
    ]
    assert len(set(expected_hex)) == 5
    support.assert_clashing_columns_preserved(signatures_df)


def test_empty_input_returns_no_rows(spark):
    assert with_signatures(support.make_documents(spark, [])).collect() == []
