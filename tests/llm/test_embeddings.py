"""Test that quantised search finds the same near-duplicate pairs as brute-force comparison."""

import math

import numpy as np
import pytest

from railhouse.llm import plans
from railhouse.llm.embeddings import find_near_duplicate_vectors
from railhouse.llm.quantiser import Quantiser
from railhouse.operators.rows import report_frame
from railhouse.sources.tables import read_table
from tests.llm import support
from tests.support import assert_same_rows


def _make_embeddings(spark, rows):
    schema = "vec_id long, embedding array<double>, label int"
    return report_frame(spark, rows, schema).repartition(3)


def _deduplicate_brute_force(rows):
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    min_ids = [
        min(ids[list(component)])
        for component in support.find_connected_components(len(rows), adjacency.item)
    ]
    return list(zip(ids, adjacency.sum(axis=1) - 1, min_ids, ids == min_ids))


def _generate_clustered_vectors(rng, num_clusters, cluster_size, dimension):
    """Generate clusters with pairwise cosine similarities both above and below the threshold."""
    points = np.repeat(rng.normal(size=(num_clusters, dimension)), cluster_size, axis=0)
    return points + rng.normal(scale=0.14, size=points.shape)


def test_full_recall_across_inverted_lists_and_tiles(spark):
    rng = np.random.default_rng(0)
    vectors = np.concatenate(
        [
            _generate_clustered_vectors(rng, 300, 4, 20),
            _generate_clustered_vectors(rng, 1, 500, 20),
        ]
    )
    vectors = np.concatenate([vectors, vectors[:60], vectors[60:90] * 3])
    rows = [
        (key, vector, int(key % 9 == 0)) for key, vector in enumerate(vectors.tolist())
    ]

    result_df = find_near_duplicate_vectors(
        _make_embeddings(spark, rows), max_sample=400, tile_size=200
    )
    assert_same_rows(result_df, _deduplicate_brute_force(rows))


def test_distance_bounds_keep_all_neighbours_and_prune_most_other_pairs():
    points = _generate_clustered_vectors(np.random.default_rng(1), 1_000, 3, 64).astype(
        np.float32
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    is_neighbour = points @ points.T >= 0.98
    quantiser = Quantiser.fit(points[::3], lists=64, subspaces=8)
    list_ids, codes, errors = quantiser.encode(points)
    probes = quantiser.probes(points, list_ids, radius=0.2)

    candidates = np.zeros_like(is_neighbour)
    for list_id in np.unique(list_ids):
        member_mask = list_ids == list_id
        query_mask = probes[:, list_id]
        encoded = codes[member_mask], errors[member_mask]
        is_candidate = quantiser.may_be_within(
            points[query_mask], list_id, *encoded, radius=0.2
        )
        candidates[np.ix_(member_mask, query_mask)] = is_candidate

    assert (is_neighbour & (list_ids[:, None] != list_ids)).any()
    assert (candidates | candidates.T)[is_neighbour].all()
    assert probes.mean() < 0.2 and candidates.mean() < 0.005


def test_handles_edge_case_embeddings(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(key, vector, 1) for key, vector in enumerate(invalid_vectors * 2, 100)]
    expected = [(key, 0, key, True) for key, _, _ in rows]
    for row, expected_values in [
        ((1, [1.0, 0.0], 1), (5, 1, True)),
        ((1, [1.0, 0.0], 1), (5, 1, True)),
        ((2, [1e300, 1e298], 1), (5, 1, False)),
        ((3, [1e-300, 0.0], 1), (5, 1, False)),
        ((None, [1.0, -0.0], 1), (5, 1, False)),
        ((4, [1.0, 0.15], 1), (6, 1, False)),
        ((5, [1.0, 0.3], 1), (1, 1, False)),
        ((5, [-1.0, 0.0], 1), (0, 5, True)),
        ((6, [1.0, 0.0], 2), (0, 6, True)),
        ((7, [1.0, 0.0], None), (0, 7, True)),
        ((8, [1.0, 0.0], None), (0, 8, True)),
        ((9, [0.0] * 3_000 + [1.0], 1), (1, 9, True)),
        ((10, [0.0] * 3_000 + [2.0], 1), (1, 9, False)),
        ((None, [0.0, 1.0], 3), (0, None, False)),
    ]:
        rows.append(row)
        expected.append((row[0], *expected_values))
    result_df = find_near_duplicate_vectors(
        support.with_clashing_columns(_make_embeddings(spark, rows))
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("rows", [[], [(3, [2.0], 0)]], ids=["empty", "one"])
def test_handles_empty_and_single_row_input(spark, rows):
    assert_same_rows(
        find_near_duplicate_vectors(_make_embeddings(spark, rows)),
        [(3, 0, 3, True)] * len(rows),
    )


def test_embedding_duplicates_plan_matches_brute_force(spark, sample_dir):
    embeddings_df = read_table(spark, sample_dir, "embeddings")
    rows = embeddings_df.select("vec_id", "embedding", "label").collect()
    assert_same_rows(
        plans.embedding_duplicates(spark, sample_dir), _deduplicate_brute_force(rows)
    )
