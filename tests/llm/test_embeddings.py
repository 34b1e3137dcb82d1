"""Test the metric range join against a brute-force all-pairs comparison."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from meritatlas.llm import embeddings
from meritatlas.llm.embeddings import group_vectors
from tests.llm.support import (
    connected_component_labels,
    make_dataframe,
    with_clashing_columns,
)


def make_clustered_vectors(seed, num_vectors, dimensions, num_clusters, stddev):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(num_clusters, dimensions))
    return centroids[rng.integers(num_clusters, size=num_vectors)] + rng.normal(
        scale=stddev, size=(num_vectors, dimensions)
    )


@pytest.mark.parametrize(
    ("min_cosine", "shard_values"), [(0.9, 1_000), (0.99, embeddings.SHARD_VALUES)]
)
def test_neighbor_counts_and_groups_match_brute_force(
    cluster, monkeypatch, min_cosine, shard_values
):
    monkeypatch.setattr(embeddings, "TILE", 50)
    near_duplicates = make_clustered_vectors(1, 800, 8, 1, 0.01)
    scattered = make_clustered_vectors(2, 1_500, 8, 300, 0.15)
    vectors = np.vstack(
        [near_duplicates, scattered, scattered[:50], 3 * scattered[:20]]
    ).astype(np.float32)
    np.random.default_rng(3).shuffle(vectors)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, group_id, vec_id == group_id)
        for vec_id, group_id in enumerate(connected_component_labels(adjacency))
    ]

    vectors_df = make_dataframe(
        cluster, enumerate(vectors.tolist()), "vec_id bigint, embedding array<float>"
    )
    assert (
        sorted(group_vectors(vectors_df, min_cosine, shard_values).collect())
        == expected
    )


def test_triangle_inequality_prunes_distant_cells():
    vectors = np.eye(6)[np.arange(60) % 6] + 0.01
    batch = {
        "node": range(60),
        "copies": [1] * 60,
        "vector": vectors.tolist(),
        "pivot": np.arange(60) % 6,
    }
    cells = [embeddings._Cell(6, pivot, pivot, 1) for pivot in range(6)]
    routed_batches = embeddings._route_to_shards(
        np.eye(6), cells, math.acos(0.9), [pa.record_batch({**batch, "lot": range(60)})]
    )
    assert pa.Table.from_batches(routed_batches)["visiting"].to_pylist() == [False] * 60


@pytest.mark.parametrize(
    ("length", "min_cosine"), [(2, 0.9), (3, 0.99), (8, 0.9), (3, 0.2), (3, -0.5)]
)
def test_candidate_cells_cover_all_neighbors(length, min_cosine):
    unit_vectors = embeddings._normalize_vectors(
        pa.array(make_clustered_vectors(4, 1_500, length, 100, 0.3).tolist())
    )
    angles = embeddings._compute_pivot_angles(unit_vectors, unit_vectors[:20])
    assigned_pivots = angles.argmin(axis=1)
    candidate_mask = embeddings._find_candidate_cells(
        angles, unit_vectors[:20], assigned_pivots, math.acos(min_cosine)
    )
    query_indices, neighbor_indices = np.nonzero(
        unit_vectors @ unit_vectors.T >= min_cosine
    )
    assert candidate_mask[query_indices, assigned_pivots[neighbor_indices]].all()


def test_cell_boundary_prunes_loose_clusters_better_than_pivot_distance():
    assigned_pivots = np.arange(2_000) % 32
    pivots = np.eye(64)[:32]
    max_angle = math.acos(0.9)
    noisy_vectors = pivots[assigned_pivots] + np.random.default_rng(5).normal(
        scale=0.11, size=(2_000, 64)
    )
    angles = embeddings._compute_pivot_angles(
        embeddings._normalize_vectors(pa.array(noisy_vectors.tolist())), pivots
    )
    assert (angles <= angles.min(axis=1, keepdims=True) + 2 * max_angle).mean() > 0.6
    assert (
        embeddings._find_candidate_cells(
            angles, pivots, assigned_pivots, max_angle
        ).mean()
        < 0.15
    )


def test_handles_edge_case_vectors(spark):
    above_threshold, below_threshold = (
        [cosine, sign * math.sqrt(1 - cosine**2)]
        for cosine, sign in ((0.9 + 1e-12, 1), (0.9 - 1e-12, -1))
    )
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
    ]
    rows = [
        (1, [1e300, 0.0]),
        (2, above_threshold),
        (3, below_threshold),
        (None, [1e-320, 0.0]),
        (4, [1.0, 0.0, 0.0]),
        (None, [-1.0, 0.0]),
    ]
    rows += [
        (5, [0.0, 0.0, 2.0]),
        (5, [0.0, 0.0, 2.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    vectors_df = with_clashing_columns(
        make_dataframe(spark, rows, "vec_id bigint, embedding array<double>")
    )
    expected_grouped = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (None, 2, 1, False),
        (5, 1, 5, True),
        (5, 1, 5, True),
    ]
    expected_singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (3, 4, None, *range(10, 18))
    ]
    assert Counter(map(tuple, group_vectors(vectors_df).collect())) == Counter(
        expected_grouped + expected_singletons
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_valid_vectors(spark, rows):
    result_df = group_vectors(
        make_dataframe(spark, rows, "vec_id bigint, embedding array<float>")
    )
    assert result_df.collect() == [(vec_id, 0, vec_id, True) for vec_id, _ in rows]
