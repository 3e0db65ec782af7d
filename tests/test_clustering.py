"""Test k-means and cluster quality metrics against reference computations on the full dataset."""

import math

import numpy as np
import pytest
from tallyloom.operators.learning.kmeans import (
    _RestartBatch,
    _RestartState,
    compute_elbow_curve,
    fit_kmeans,
    seed_centroids,
)
from tallyloom.plans.banks import clusters as banks
from tallyloom.plans.cities import clusters as cities
from tallyloom.sources.tables import read_table
from tests.helpers import assert_rows_equal, query_pandas


def make_points_df(spark, matrix):
    return spark.createDataFrame(
        list(enumerate(np.array(matrix, float).tolist())),
        "id int, features array<double>",
    )


def squared_distances(points, centroids):
    return np.column_stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )


def assert_clusters_converged(points, labels, k) -> np.ndarray:
    """Assert that cluster assignments have converged and return each point's squared distance to its centroid."""
    assert set(labels) == set(range(k))
    distances = squared_distances(
        points, [points[labels == c].mean(axis=0) for c in range(k)]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    return distances[np.arange(len(points)), labels]


def reference_silhouettes(points, labels) -> np.ndarray:
    membership = np.eye(labels.max() + 1)[labels]
    sums = np.sqrt(squared_distances(points, points)) @ membership
    sizes = membership.sum(axis=0)
    a = (sums * membership).sum(axis=1) / (sizes[labels] - 1)
    b = np.where(membership, np.inf, sums / sizes).min(axis=1)
    return (b - a) / np.maximum(a, b)


@pytest.fixture(scope="module")
def filings(large):
    features = query_pandas(large, "FROM bank_quarters ORDER BY filing_id").set_index(
        "filing_id"
    )[list(banks.FEATURES)]
    return features[np.isfinite(features).all(axis=1)]


@pytest.fixture(scope="module")
def city_matrix(spark, large):
    points_df = cities.build_city_features(
        spark, read_table(spark, large, "stored_files")
    ).orderBy("region", "city")
    return np.stack(points_df.toPandas().features)


def test_bank_clusters_converge(spark, large, filings):
    rows = banks.bank_clustering(spark, large).orderBy("filing_id").toPandas()
    assert rows.filing_id.tolist() == filings.index.tolist()
    assert rows.distance_sq.to_numpy() == pytest.approx(
        assert_clusters_converged(filings.to_numpy(), rows.cluster.to_numpy(), 4)
    )
    assert rows.distance_sq.mean() < 0.3 * filings.var(ddof=0).sum()
    assert rows.cluster.equals(
        banks.bank_clustering(spark, large).orderBy("filing_id").toPandas().cluster
    )


def test_elbow_curve_decreases_monotonically(spark, large, filings):
    curve = banks.bank_elbow_curve(spark, large).orderBy("k").toPandas().set_index("k")
    assert curve.total_ss.tolist() == pytest.approx(
        [filings.var(ddof=0).sum() * len(filings)] * 15
    )
    ss_ratio = curve.within_ss / curve.total_ss
    assert (
        ss_ratio[1] == 1
        and ss_ratio.is_monotonic_decreasing
        and ss_ratio[4] < 0.3
        and ss_ratio[15] < 0.06
    )


def test_seed_costs_match_sampled_rows(spark, large, filings):
    seeds = banks.bank_centroid_seeds(spark, large).orderBy("seed_no").toPandas()
    seed_points = filings.loc[seeds.filing_id].to_numpy()
    costs = np.minimum.accumulate(
        squared_distances(filings.to_numpy(), seed_points), axis=1
    ).sum(axis=0)
    assert seeds.cost_after.tolist() == pytest.approx(costs) and len(seeds) == 5
    seed_distances = squared_distances(seed_points, seed_points)
    assert seeds.distance_sq[1:].tolist() == pytest.approx(
        [seed_distances[i, :i].min() for i in range(1, 5)]
    )


def test_duplicate_points_limit_cluster_and_seed_counts(spark):
    points_df = make_points_df(spark, [[0.1, 0.7]] * 40 + [[5.3, 1.1]] * 9)
    assert_rows_equal(
        compute_elbow_curve(
            spark, fit_kmeans(points_df, ["id"], 2, range(1, 5))
        ).select("k"),
        [(1,), (2,)],
    )
    assert_rows_equal(
        seed_centroids(points_df, "id", 5).select("seed_no"), [(1,), (2,)]
    )


def test_unsampled_point_gets_own_cluster(spark):
    points_df = make_points_df(spark, [[-10]] * 500 + [[10]] * 500 + [[0.5]])
    assert sorted(fit_kmeans(points_df, ["id"], 1, [3], sample_size=10)[3].sizes) == [
        1,
        500,
        500,
    ]


def test_city_clustering_cost_is_close_to_best_random_restart(
    spark, large, city_matrix
):
    def compute_restart_cost(rng) -> float:
        centroids = rng.choice(city_matrix, 3, replace=False)
        for _ in range(50):
            labels = squared_distances(city_matrix, centroids).argmin(axis=1)
            centroids = [city_matrix[labels == c].mean(axis=0) for c in set(labels)]
        return squared_distances(city_matrix, centroids).min(axis=1).sum()

    rows = cities.city_clustering(spark, large).orderBy("region", "city").toPandas()
    assert rows.distance_sq.to_numpy() == pytest.approx(
        assert_clusters_converged(city_matrix, rows.cluster.to_numpy(), 3)
    )
    assert rows.distance_sq.sum() <= 1.01 * min(
        compute_restart_cost(np.random.default_rng(seed)) for seed in range(36)
    )


def test_city_silhouettes_approximate_exact_scores(spark, large, city_matrix):
    rows = cities.city_silhouette(spark, large).orderBy("region", "city").toPandas()
    assert (
        np.abs(
            rows.silhouette
            - reference_silhouettes(city_matrix, rows.cluster.to_numpy())
        ).max()
        < 0.02
    )


def test_city_dispersion_approximates_exact_pairwise_value(spark, large, city_matrix):
    curve = cities.city_gap_statistic(spark, large).orderBy("k").toPandas()
    dispersion = np.sqrt(squared_distances(city_matrix, city_matrix)).sum() / (
        4 * len(city_matrix)
    )
    assert curve.k.tolist() == list(range(1, 11)) and curve.chosen.sum() == 1
    assert curve.log_w[0] == pytest.approx(math.log(dispersion), abs=0.005)


def test_nearest_peers_match_brute_force_within_region(spark, medium):
    points = cities.build_city_features(
        spark, read_table(spark, medium, "stored_files")
    ).collect()
    expected = []
    for region, city, features in points:
        neighbors = sorted(
            (math.dist(features, row.features), row.city)
            for row in points
            if row.region == region and row.city != city
        )
        expected += [
            (region, city, rank, peer, distance)
            for rank, (distance, peer) in enumerate(neighbors[:5], start=1)
        ]
    assert_rows_equal(
        cities.city_nearest_peers(spark, medium), expected, tolerance=1e-6
    )


@pytest.mark.parametrize("outlier", [-1e15, 1e15])
def test_extreme_outlier_does_not_affect_other_clusters(spark, outlier):
    points_df = make_points_df(spark, [[0], [1], [100], [101], [102], [outlier]])
    assert sorted(fit_kmeans(points_df, ["id"], 1, [3])[3].sizes) == [1, 2, 3]


def test_restarts_are_ranked_on_full_dataset_not_sample(spark):
    # Four corners, where the left/right split has only a slightly lower cost than the top/bottom split.
    corners = np.repeat([[-1.02, -1], [-1.02, 1], [1.02, -1], [1.02, 1]], 1_500, axis=0)
    points_df = make_points_df(spark, corners)
    for seed in range(4):
        model = fit_kmeans(
            points_df, ["id"], 2, [2], restarts=30, sample_size=30, seed=seed
        )[2]
        assert model.converged and model.centres == pytest.approx(
            np.array([[-1.02, 0], [1.02, 0]])
        )


def test_fit_reports_non_convergence_at_max_passes(spark):
    points_df = make_points_df(spark, np.random.default_rng(3).random((2_000, 2)))
    assert not fit_kmeans(
        points_df, ["id"], 2, [6], restarts=1, sample_size=12, max_passes=2
    )[6].converged


@pytest.mark.parametrize("distance", [3, 1e6])
def test_batched_restarts_compute_independent_cluster_sums(distance):
    points = (
        np.random.default_rng(5).normal(0, 1, (1_500, 4))
        + np.arange(1_500)[:, None] % 2 * distance
    )
    runs = {
        4: _RestartState(0, 1, points[:1]),
        7: _RestartState(0, 5, points[:5], points[5:10]),
        8: _RestartState(0, 2, points[2:4], points[:2]),
        9: _RestartState(0, 3, points[:2]),
        11: _RestartState(0, 3, np.vstack([points[:2], np.full(4, -100)])),
    }
    sums = _RestartBatch(runs).cluster_sums(points).to_pandas()
    for run_id, run in runs.items():
        run_sums = sums[(sums.run == run_id) & (sums.n > 0)]
        distances = squared_distances(points, run.anchors)
        labels = distances.argmin(axis=1)
        costs = distances.min(axis=1)
        previous_labels = (
            -1
            if run.earlier is None
            else squared_distances(points, run.earlier).argmin(axis=1)
        )
        assert (
            run_sums.n.sum() == len(points)
            and run_sums.moved.sum() == (labels != previous_labels).sum()
        )
        for row in run_sums.itertuples():
            in_cluster = labels == row.cluster
            assert row.n == in_cluster.sum() and row.cost == pytest.approx(
                costs[in_cluster].sum(), rel=1e-10
            )
            assert row.pull == pytest.approx(
                (points[in_cluster] - run.anchors[row.cluster]).sum(axis=0), rel=1e-10
            )
            assert len(run_sums) == run.k or row.remotest == pytest.approx(
                [costs.max(), *points[costs.argmax()]]
            )
