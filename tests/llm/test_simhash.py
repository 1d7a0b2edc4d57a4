"""Tests that SimHash near-duplicate groups match a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from railhouse.llm import plans, simhash
from railhouse.llm.components import compute_spanning_edges
from railhouse.operators.rows import report_frame
from railhouse.sources.tables import read_table
from tests.llm import support
from tests.support import assert_same_rows

LONG_TEXT = support.generate_text(1, 3_000)
EDGE_CASE_ROWS = [
    (9, LONG_TEXT),
    (9, LONG_TEXT),
    (4, LONG_TEXT + " more"),
    (None, LONG_TEXT.replace("k", "K").replace(" ", "\t\n")),
    (5, None),
    (6, ""),
    (7, " \x0b\x0c"),
    (8, "one"),
    (8, "one two"),
    (10, "É a\xa0b"),
    (11, "é a\xa0b"),
    (None, "only without an id"),
    (None, "only without an id"),
    (12, "echo " * 70_000 + support.generate_text(2, 60_000)),
]


def _compute_reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def _compute_reference_groups(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [_compute_reference_fingerprint(text) for _, text in rows]
    groups = support.find_connected_components(
        len(rows), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    return [
        (doc_id, f"{fp:016x}", support.get_min_id(ids, group))
        for doc_id, fp, group in zip(ids, fingerprints, groups)
    ]


def test_edge_case_groups_match_brute_force(spark):
    documents = support.with_clashing_columns(
        support.make_documents(spark, EDGE_CASE_ROWS)
    )
    assert_same_rows(
        simhash.near_duplicate_groups(documents),
        _compute_reference_groups(EDGE_CASE_ROWS),
    )


def test_plan_matches_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert_same_rows(
        plans.simhash_duplicates(spark, sample_dir), _compute_reference_groups(rows)
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    expected = spark.range(1).select(F.xxhash64(F.lit("a b é"))).first()[0]
    assert simhash.fingerprint("A  b\né".encode()) == expected % 2**64


def test_deduplication_keeps_one_row_per_group(spark):
    documents = support.with_clashing_columns(
        support.make_documents(spark, EDGE_CASE_ROWS)
    )
    deduped_df = simhash.drop_near_duplicates(documents)

    assert deduped_df.columns == documents.columns
    assert_same_rows(
        deduped_df.select("doc_id"), [(n,) for n in (None, 4, 5, 8, 8, 10, 11, 12)]
    )
    support.assert_clashing_columns_preserved(deduped_df)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_ring_chains_cover_all_pairs_at_hamming_distance(distance):
    single_bits = [1 << bit for bit in range(64)]
    xor_masks = np.array(list(map(sum, combinations(single_bits, distance))), np.uint64)
    covered = np.zeros(len(xor_masks), bool)
    for chain in simhash.ring_chains(0, distance, distance + 3):
        prefix_distances = np.bitwise_count(
            xor_masks[:, None] & np.array(chain.prefixes, np.uint64)
        )
        covered |= (xor_masks & np.uint64(chain.key) == 0) & (
            prefix_distances <= chain.budgets
        ).all(axis=1)
    assert covered.all()


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = Random(3)
    values = sorted({rng.getrandbits(15) - 2**63 for _ in range(400)})
    nodes = report_frame(spark, [(value,) for value in values], "node long")
    edges = {
        frozenset(edge)
        for edge in simhash.hamming_links(nodes, 2, bucket_size=16).collect()
    }

    actual = support.find_connected_components(
        len(values), lambda a, b: {values[a], values[b]} in edges
    )
    expected = support.find_connected_components(
        len(values), lambda a, b: (values[a] ^ values[b]).bit_count() <= 2
    )
    assert actual == expected
    assert 1 < len(set(map(frozenset, expected))) < len(values)


def test_dense_component_is_reduced_to_spanning_edges():
    pairs = np.array([*combinations(range(10, 60), 2), (3, 2), (4, 3), (5, 4)])
    source, target = compute_spanning_edges(*pairs.T)
    assert dict(zip(source, target)) == dict.fromkeys(range(11, 60), 10) | {
        3: 2,
        4: 2,
        5: 2,
    }


def test_empty_input_returns_no_rows(spark):
    empty_df = support.make_documents(spark, [])
    assert simhash.near_duplicate_groups(empty_df).isEmpty()
    assert simhash.drop_near_duplicates(empty_df).isEmpty()
