"""Compare spatial jobs with brute-force results on point distributions that break a simple grid index."""

import numpy as np
import pytest

from meritatlas.definitions import load_sql_definition
from meritatlas.operators import geomedian, linkage, thinning
from meritatlas.operators.graphs import connected_components, resolve_chains
from meritatlas.operators.linkage import with_cluster
from meritatlas.operators.nearest import nearest_neighbors
from meritatlas.plans import places
from tests.support import (
    assert_same_rows,
    index_by_key,
    pairwise_distances_m,
    collect_rows,
    run_sql,
    rounded_distances_m,
    write_schools,
)

DEGREES_PER_METRE = 180 / np.pi / 6_371_000


def generate_point_cluster(rng, centre, spread_m, size):
    points = centre + rng.normal(0, spread_m * DEGREES_PER_METRE, (size, 2))
    return np.column_stack(
        [points[:, 0].clip(-90, 90), (points[:, 1] + 180) % 360 - 180]
    )


def generate_edge_case_points(seed=0):
    """Generate duplicate points, sub-metre, dense and sparse clusters, polar and antimeridian points, and outliers."""
    rng = np.random.default_rng(seed)
    points = np.vstack(
        [
            generate_point_cluster(rng, (59.3, 18.0), 0, 120),
            generate_point_cluster(rng, (59.301, 18.0), 0.3, 60),
            generate_point_cluster(rng, (59.3, 18.0), 120, 250),
            generate_point_cluster(rng, (59.3, 18.0), 1_500, 300),
            generate_point_cluster(rng, (12.0, 180.0), 200, 60),
            np.column_stack(
                [90 - rng.uniform(0, 0.004, 40), rng.uniform(-180, 180, 40)]
            ),
            np.column_stack([rng.uniform(-90, 90, 20), rng.uniform(-180, 180, 20)]),
            generate_point_cluster(rng, (0.0, 0.0), 100, 20),
            [
                [0.0, 0.0],
                [-0.0, 0.0],
                [0.0, 180.0],
                [0.0, -180.0],
                [90.0, 5.0],
                [90.0, 77.0],
            ],
        ]
    )
    return rng.permutation(points)


def generate_meridian_points(step_m, size):
    return np.column_stack(
        [57 + np.arange(size) * step_m * DEGREES_PER_METRE, np.full(size, 14.0)]
    )


def create_points_df(spark, points, groups=None, first_id=0):
    groups = range(first_id, first_id + len(points)) if groups is None else groups
    rows = [
        (first_id + n, int(group), *point)
        for n, (group, point) in enumerate(zip(groups, points.tolist()))
    ]
    return spark.createDataFrame(
        rows, "id bigint, group bigint, latitude double, longitude double"
    )


def mapped(data_dir):
    rows = sorted(
        collect_rows(run_sql(data_dir, load_sql_definition("cache_only_run"))),
        key=lambda row: row["merit_rank"],
    )
    return rows, np.array([[row["latitude"], row["longitude"]] for row in rows])


def find_connected_components(adjacency):
    """Label each node of an adjacency matrix with the lowest node index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    rng = np.random.default_rng(5)
    schools = [
        {"point": point, "merit_raw": str(rng.integers(150, 300))}
        for point in generate_edge_case_points().tolist()
    ]
    return write_schools(tmp_path_factory.mktemp("awkward"), schools)


@pytest.fixture(scope="module")
def chain_dir(tmp_path_factory):
    """Write schools about 100 m apart in descending merit order, so each result depends on the previous school."""
    schools = [
        {"point": point, "merit_raw": str(3000 - n)}
        for n, point in enumerate(generate_meridian_points(100.4, 1_500).tolist())
    ]
    return write_schools(tmp_path_factory.mktemp("chain"), schools)


@pytest.fixture(params=["sample_dir", "odd_dir", "awkward_dir", "chain_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_nearest_neighbours(
    result, query_points, query_groups, targets, target_groups, k, max_distance_m
):
    distances = rounded_distances_m(query_points, targets)
    actual = index_by_key(result, "id")
    assert len(actual) == len(query_points)
    for n, row in enumerate(distances):
        eligible = np.flatnonzero(
            (target_groups != query_groups[n]) & (row <= max_distance_m)
        )
        expected = sorted(zip(row[eligible], eligible))[:k]
        assert [
            (neighbor["distance_m"], neighbor["id"])
            for neighbor in actual[n]["neighbors"]
        ] == expected


@pytest.mark.parametrize(
    ("count", "limit", "budget"), [(3, 10_000, 10**6), (3, 300, 1), (1, 20_015_087, 1)]
)
def test_nearest_neighbors_self_join(cluster, count, limit, budget):
    points = generate_edge_case_points()
    groups = np.where(np.arange(len(points)) % 3 == 0, 0, np.arange(len(points)) // 2)
    df = create_points_df(cluster, points, groups)
    assert_nearest_neighbours(
        nearest_neighbors(df, df, count, limit, budget),
        points,
        groups,
        points,
        groups,
        count,
        limit,
    )


def test_nearest_neighbors_between_distant_dense_clusters(cluster):
    rng = np.random.default_rng(1)
    query_points = generate_point_cluster(rng, (56.0, 13.0), 300, 400)
    targets = generate_point_cluster(rng, (66.0, 22.0), 300, 400)
    result = nearest_neighbors(
        create_points_df(cluster, query_points, [-1] * 400),
        create_points_df(cluster, targets),
        2,
        pair_budget=100,
    )
    assert_nearest_neighbours(
        result, query_points, [-1] * 400, targets, np.arange(400), 2, np.inf
    )


def test_distance_limit_applies_after_rounding_to_metres(spark, tmp_path):
    north_offsets_m = [0, 10_000.4, -10_000.6]
    write_schools(
        tmp_path,
        [
            {"point": (60 + offset * DEGREES_PER_METRE, 15.0)}
            for offset in north_offsets_m
        ],
    )
    pairs = (
        places.nearest_schools(spark, str(tmp_path))
        .select("row_id", "neighbor_row_id", "distance_m")
        .collect()
    )
    assert sorted(pairs) == [(1, 2, 10_000), (2, 1, 10_000)]


def test_unmatched_private_school_is_retained(spark, tmp_path):
    school = {"school_id": "1", "point": (60.0, 15.0)}
    write_schools(
        tmp_path,
        [{**school, "owner_type": "Enskild"}, {**school, "owner_type": "Kommunal"}],
    )
    assert places.private_vs_nearest_municipal(spark, str(tmp_path)).collect() == [
        (1, "1", None, None, None)
    ]


def test_register_too_large_to_broadcast_falls_back_to_spatial_search(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("meritatlas.steps.centres.LISTED_CENTRES", 1)
    assert_same_rows(
        places.misplaced_schools(spark, odd_dir),
        run_sql(odd_dir, load_sql_definition("misplaced_schools")),
    )


def test_marker_clusters(spark, data_dir):
    rows, points = mapped(data_dir)
    labels = find_connected_components(rounded_distances_m(points, points) <= 100)
    actual = index_by_key(places.marker_clusters(spark, data_dir), "row_id")
    assert len(actual) == len(rows)
    for label in set(labels):
        members = [rows[n] for n in np.flatnonzero(labels == label)]
        expected_cluster = {
            "cluster_id": min(member["row_id"] for member in members),
            "cluster_size": len(members),
            "cluster_merit": pytest.approx(
                np.mean([member["merit_value"] for member in members])
            ),
        }
        for member in members:
            assert actual[member["row_id"]] == {
                "row_id": member["row_id"],
                "school_id": member["school_id"],
                **expected_cluster,
            }


@pytest.mark.parametrize("finest_side_m", [linkage.FINEST_SIDE_M, 1_000])
def test_clusters_near_distance_threshold_are_linked_with_or_without_subdivision(
    cluster, monkeypatch, finest_side_m
):
    monkeypatch.setattr(linkage, "FINEST_SIDE_M", finest_side_m)
    rng = np.random.default_rng(2)
    points = np.vstack(
        [
            generate_point_cluster(rng, centre, 4, 40)
            for centre in generate_meridian_points(117, 30)
        ]
    )
    expected = find_connected_components(rounded_distances_m(points, points) <= 100)
    assert 5 < len(set(expected)) < 25
    actual = sorted(
        with_cluster(create_points_df(cluster, points), 100, samples=1)
        .select("id", "cluster")
        .collect()
    )
    min_id_by_label = {}
    assert [
        min_id_by_label.setdefault(label, row_id) for row_id, label in actual
    ] == expected.tolist()


def assert_greedy_label_placement(spark, data_dir):
    rows, points = mapped(data_dir)
    is_nearby = rounded_distances_m(points, points) <= 250
    is_visible = np.zeros(len(rows), dtype=bool)
    actual = index_by_key(places.declutter_rank_labels(spark, data_dir), "row_id")
    assert len(actual) == len(rows)
    for n, row in enumerate(rows):
        collisions = np.flatnonzero(is_nearby[n] & is_visible)
        is_visible[n] = not len(collisions)
        hidden_by = rows[collisions[0]]["row_id"] if len(collisions) else None
        assert tuple(actual[row["row_id"]].values()) == (
            row["row_id"],
            n + 1,
            is_visible[n],
            hidden_by,
        )


def test_declutter_rank_labels(spark, data_dir):
    assert_greedy_label_placement(spark, data_dir)


def test_declutter_with_small_tiles_and_narrow_margins(
    cluster, awkward_dir, monkeypatch
):
    monkeypatch.setattr(thinning, "TILE_SPACINGS", 6)
    monkeypatch.setattr(thinning, "MARGIN_SPACINGS", 3)
    monkeypatch.setattr(thinning, "TILE_POINTS", 0)
    monkeypatch.setattr(thinning, "POINTS_PER_CUBE", 2)
    assert_greedy_label_placement(cluster, awkward_dir)


def estimate_min_mean_distance(points):
    """Estimate the minimum mean distance to the points using pattern search.

    The search starts from the three best candidates among the input points and a coarse global grid.
    """
    starts = np.vstack(
        [
            points,
            [(lat, lon) for lat in range(-80, 90, 20) for lon in range(-180, 180, 20)],
        ]
    )
    angles = np.linspace(0, 2 * np.pi, 24, endpoint=False)
    best_cost = np.inf
    for current in starts[
        pairwise_distances_m(starts, points).mean(axis=1).argsort()[:3]
    ]:
        cost = pairwise_distances_m(current, points).mean()
        step = 8.0
        for _ in range(120):
            candidates = current + step * np.column_stack(
                [np.sin(angles), np.cos(angles)]
            )
            candidates[:, 0] = candidates[:, 0].clip(-90, 90)
            costs = pairwise_distances_m(candidates, points).mean(axis=1)
            current, cost, step = (
                (candidates[costs.argmin()], costs.min(), step)
                if costs.min() < cost
                else (current, cost, step / 2)
            )
        best_cost = min(best_cost, cost)
    return best_cost


def assert_geometric_medians_near_optimal(spark, data_dir):
    rows, points = mapped(data_dir)
    actual = index_by_key(
        places.municipality_median_points(spark, data_dir), "municipality"
    )
    assert actual.keys() == {row["municipality"] for row in rows} - {None}
    for name, median in actual.items():
        municipality_points = points[[row["municipality"] == name for row in rows]]
        mean_distance = pairwise_distances_m(
            (median["latitude"], median["longitude"]), municipality_points
        ).mean()
        assert median["schools"] == len(municipality_points)
        assert median["mean_distance_m"] == pytest.approx(
            mean_distance, rel=1e-7, abs=1e-6
        )
        assert (
            mean_distance <= estimate_min_mean_distance(municipality_points) * 1.001 + 1
        ), name


def test_municipality_median_points(spark, data_dir):
    assert_geometric_medians_near_optimal(spark, data_dir)


def test_geometric_median_raises_when_error_bound_is_not_met(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(geomedian, "ABSOLUTE_SLACK_M", -1)
    with pytest.raises(ArithmeticError, match="Ort"):
        places.municipality_median_points(
            spark, write_schools(tmp_path, [{"point": (60.0, 15.0)}])
        )


def test_geometric_median_edge_cases(cluster, tmp_path):
    rng = np.random.default_rng(3)
    groups = [
        generate_point_cluster(rng, (60.0, 15.0), 0, 1),
        np.array([[60.0, 15.0], [-60.0, -165.0]]),
        np.vstack(
            [
                generate_point_cluster(rng, (56.0, 13.0), 0, 100),
                generate_point_cluster(rng, (66.0, 22.0), 0, 101),
            ]
        ),
        np.vstack(
            [
                generate_point_cluster(rng, (56.0, 13.0), 2, 101),
                generate_point_cluster(rng, (66.0, 22.0), 2, 100),
            ]
        ),
        np.vstack(
            [
                generate_point_cluster(rng, (59.0, 18.0), 2_000, 30),
                [[0.0, 0.0], [18.0, 59.0]],
            ]
        ),
    ]
    for _ in range(25):
        centres = rng.uniform(
            (-80, -180), (80, 180), (rng.integers(2, 7), 2)
        ) * rng.choice([1, 0.01])
        spreads = rng.choice([0, 5, 3_000, 100_000], len(centres))
        groups.append(
            np.vstack(
                [
                    generate_point_cluster(rng, *cluster_params, rng.integers(1, 25))
                    for cluster_params in zip(centres, spreads)
                ]
            )
        )
    schools = [
        {"municipality": f"Ort {n}", "point": point}
        for n, group in enumerate(groups)
        for point in group.tolist()
    ]
    assert_geometric_medians_near_optimal(cluster, write_schools(tmp_path, schools))


def assert_valid_regions(spark, data_dir):
    rows, _ = mapped(data_dir)
    actual = (
        places.school_map_regions(spark, data_dir)
        .toPandas()
        .sort_values("row_id", ignore_index=True)
    )
    assert list(actual.row_id) == sorted(row["row_id"] for row in rows)
    scale = [1, np.cos(np.radians(62))]
    points = actual[["latitude", "longitude"]].to_numpy() * scale
    centroids = actual[["centre_lat", "centre_lon"]].to_numpy() * scale
    assert actual.region_id.nunique() == min(20, len(set(map(tuple, points))))
    for region_id, region in actual.groupby("region_id"):
        assert region_id == region.row_id.min()
        assert region.centre_lat.nunique() == region.centre_lon.nunique() == 1
        assert abs(region.latitude.mean() - region.centre_lat.iloc[0]) <= 0.01
        assert abs(region.longitude.mean() - region.centre_lon.iloc[0]) <= 0.01
    squared_distances = ((points - centroids) ** 2).sum(axis=1)
    assert (
        squared_distances
        <= ((points[:, None] - np.unique(centroids, axis=0)) ** 2)
        .sum(axis=2)
        .min(axis=1)
        * (1 + 1e-9)
    ).all()
    return actual, squared_distances.sum(), points


def test_school_map_regions(spark, data_dir):
    actual, cost, points = assert_valid_regions(spark, data_dir)
    latitude_bands = np.array_split(points[points[:, 0].argsort()], 20)
    if len(actual) >= 1_000:
        assert cost <= sum(
            ((band - band.mean(axis=0)) ** 2).sum() for band in latitude_bands
        ) * (1 + 1e-9)


@pytest.mark.parametrize(
    ("distinct", "step_m"), [(1, 0), (7, 5_000), (20, 5_000), (21, 1e-4), (60, 1e-4)]
)
def test_regions_with_few_or_near_duplicate_points(spark, tmp_path, distinct, step_m):
    assert_valid_regions(
        spark,
        write_schools(
            tmp_path,
            [
                {"point": point}
                for point in generate_meridian_points(step_m, distinct).tolist() * 2
            ],
        ),
    )


def test_regions_do_not_depend_on_partitioning(spark, request, sample_dir):
    expected = index_by_key(places.school_map_regions(spark, sample_dir), "row_id")
    assert (
        index_by_key(
            places.school_map_regions(request.getfixturevalue("cluster"), sample_dir),
            "row_id",
        )
        == expected
    )


@pytest.mark.parametrize("task_edges", [40, 10_000])
def test_connected_components_of_path_star_and_cycle(cluster, task_edges):
    path = [(n, n + 1) for n in range(500)]
    star = [(1_000, n) for n in range(1_001, 1_300)]
    edges = cluster.createDataFrame(
        [*path, *star, (2_000, 2_001), (2_001, 2_000), (5, 5)], "a bigint, b bigint"
    )
    members = {}
    for node, component in connected_components(edges, task_edges).collect():
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        list(range(501)),
        list(range(1_000, 1_300)),
        [2_000, 2_001],
    ]


def test_connected_components_of_random_graph(cluster):
    edges = np.random.default_rng(3).integers(0, 700, (500, 2))
    adjacency = np.zeros((700, 700), dtype=bool)
    adjacency[edges[:, 0], edges[:, 1]] = adjacency[edges[:, 1], edges[:, 0]] = True
    expected = find_connected_components(adjacency)
    actual = dict(
        connected_components(
            cluster.createDataFrame(edges.tolist(), "a bigint, b bigint"), 40
        ).collect()
    )
    assert actual.keys() == set(edges[edges[:, 0] != edges[:, 1]].flat)
    assert all(
        expected[node] == expected[component] for node, component in actual.items()
    )
    assert len(set(actual.values())) == len(set(expected[list(actual)]))


def test_resolves_long_chains_and_detects_cycles(cluster):
    acyclic_edges = [(n, n + 1) for n in range(300)]
    cyclic_edges = [(1_000 + n, 1_000 + (n + 1) % 64) for n in range(64)] + [
        (2_000, 1_000),
        (3_000, 3_000),
        (3_001, 3_000),
    ]
    actual = resolve_chains(
        cluster.createDataFrame(
            acyclic_edges + cyclic_edges, "node bigint, target bigint"
        )
    ).collect()
    expected = [(node, 300, 300 - node, True) for node, _ in acyclic_edges] + [
        (node, None, None, False) for node, _ in cyclic_edges
    ]
    assert sorted(actual) == expected
