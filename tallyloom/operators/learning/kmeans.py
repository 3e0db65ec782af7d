"""Batched k-means over multiple values of k, restarts and datasets.

MLlib fits one model at a time, so an elbow curve or gap statistic would take thousands of passes over the data.
Here a small weighted sample is used only to initialize each restart's centroids. Lloyd's algorithm then runs on all
rows, each pass updates every restart that has not yet converged, and the restart with the lowest total cost is kept.

Points are rows with a `features` array of finite values, and optionally an integer `dataset` ID.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache, partial
from itertools import count, groupby, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    array_prepend,
    col,
    explode,
    least,
    lit,
    log1p,
    min_by,
    struct,
    try_divide,
    when,
)

from tallyloom.functions.arrays import (
    array_sum,
    double_array_literal,
    aggregate_elementwise,
    collect_list_ordered,
    squared_distance,
)
from tallyloom.functions.batches import (
    matrices_by,
    apply_matrix_udf,
    to_matrix,
    to_list_array,
)
from tallyloom.functions.draws import DEFAULT_SEED, uniform
from tallyloom.functions.numbers import safe_ratio
from tallyloom.operators.joins import join_group_summary
from tallyloom.runtime import (
    cached,
    repartition_across_cores,
    create_local_df,
    materialize,
)

_MAX_SAMPLE_ITERATIONS = 100
_ROUNDING_TOLERANCE = 1e-12
# A difference below this fraction of its operands is unreliable because of catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4
# Maximum number of points scored against the centroids of all runs at a time.
_TILE_SIZE = 1_024
# `pull` is the sum of offsets from the anchor; `remotest` is the farthest point, prefixed by its squared distance.
_CLUSTER_STATS_SCHEMA = """
    run long, cluster long, n double, moved double, cost double, pull array<double>, remotest array<double>
"""

# Maps dataset IDs to the DataFrame to scan and a function that converts Arrow batches to (dataset, matrix) pairs.
PointReader = Callable[
    [Sequence[int]], tuple[DataFrame, Callable[..., Iterator[tuple[int, np.ndarray]]]]
]


class ClusteringModel(NamedTuple):
    """A fitted k-means model. `anchors` are the centroids used for assignment; `centres` are the cluster means.

    `converged` is False if the fit reached the iteration limit first.
    """

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray
    within: np.ndarray
    converged: bool = True

    @property
    def between(self) -> float:
        """The between-cluster sum of squares."""
        mean = self.sizes / self.sizes.sum() @ self.centres
        return float(self.sizes @ ((self.centres - mean) ** 2).sum(axis=1))


class _RestartState(NamedTuple):
    """The state of one restart: its current centroids, and the previous iteration's if they are comparable."""

    dataset: int
    k: int
    anchors: np.ndarray
    earlier: np.ndarray | None = None


class _IterationResult(NamedTuple):
    """The result of one iteration: the model, the reassigned row count, and the point farthest from its centroid."""

    model: ClusteringModel
    moved: int
    outlier: Sequence[float] | None


def _compute_hyperplanes(centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each centroid's offset and bias. A point's nearest centroid minimizes `bias - point @ offset`."""
    # Compare distances relative to the median centroid, so that one outlying centroid does not reduce the
    # precision of the others.
    median = np.sort(centres, axis=0)[len(centres) // 2]
    offsets = centres - median
    return offsets, (offsets * (centres + median)).sum(axis=1) / 2


def find_nearest_centroid(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid."""
    offsets, biases = _compute_hyperplanes(centres)
    return (biases - points @ offsets.T).argmin(axis=1)


class _StackedCentroids:
    """The stacked centroids of several models, largest model first, each with its model index and cluster index."""

    def __init__(self, models: Sequence[np.ndarray]):
        sizes = [len(centroids) for centroids in models]
        self.centres = np.vstack(models)
        self.owners = np.repeat(np.arange(len(models)), sizes)
        self.clusters = np.concatenate(
            [np.arange(size, dtype=np.min_scalar_type(sizes[0])) for size in sizes]
        )
        offsets, biases = map(np.concatenate, zip(*map(_compute_hyperplanes, models)))
        self.planes = np.column_stack([-offsets, biases])[
            np.argsort(self.clusters, kind="stable")
        ]
        self.cuts = np.bincount(self.clusters).cumsum()[:-1]

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """Return the `find_nearest_centroid` labels with one row per model.

        A single matrix product scores all centroids, grouped by cluster index.
        """
        min_scores, *other_scores = np.split(
            self.planes @ np.column_stack([points, np.ones(len(points))]).T, self.cuts
        )
        labels = np.zeros(min_scores.shape, self.clusters.dtype)
        for cluster, scores in zip(self.clusters[1:], other_scores):
            model_rows = slice(len(scores))
            np.maximum(
                labels[model_rows],
                (scores < min_scores[model_rows]) * cluster,
                out=labels[model_rows],
            )
            np.minimum(min_scores[model_rows], scores, out=min_scores[model_rows])
        return labels


class _RestartBatch:
    """All runs on one dataset, batched into shared matrix products, which is much cheaper than one per run."""

    def __init__(self, runs: Mapping[int, _RestartState]):
        self.numbers = sorted(runs, key=lambda run_id: -len(runs[run_id].anchors))
        self.runs = [runs[run_id] for run_id in self.numbers]
        self.compared = [
            i for i, run in enumerate(self.runs) if run.earlier is not None
        ]
        self.incomplete = {
            i for i, run in enumerate(self.runs) if len(run.anchors) < run.k
        }
        self.now = _StackedCentroids([run.anchors for run in self.runs])
        self.before = (
            _StackedCentroids([self.runs[i].earlier for i in self.compared])
            if self.compared
            else None
        )
        self.origin = np.round(np.median(self.now.centres, axis=0))

    def cluster_sums(self, points: np.ndarray) -> pa.RecordBatch:
        """Return one `_CLUSTER_STATS_SCHEMA` row per centroid. One row per run holds its total `moved` count."""
        run_indices = self.now.owners
        clusters = self.now.clusters
        anchors = self.now.centres - self.origin
        labels = []
        totals = 0
        n_reassigned = np.full(len(self.runs), float(len(points)))
        for tile in np.array_split(points, len(points) // _TILE_SIZE + 1):
            labels.append(tile_labels := self.now.nearest(tile))
            if self.before:
                n_reassigned[self.compared] -= (
                    tile_labels[self.compared] == self.before.nearest(tile)
                ).sum(axis=1)
            shifted = tile - self.origin
            moments = np.column_stack(
                [np.ones(len(tile)), np.einsum("ij,ij->i", shifted, shifted), shifted]
            )
            totals += (tile_labels[run_indices] == clusters[:, None]).astype(
                float
            ) @ moments
        n = totals[:, 0]
        sum_squares = totals[:, 1]
        sums = totals[:, 2:]
        offset_sums = sums - n[:, None] * anchors
        cost = sum_squares - ((sums + offset_sums) * anchors).sum(axis=1)

        # Recompute a run from per-point distances if cancellation makes a cluster's cost unreliable, or if the
        # run may need another centroid.
        labels = np.hstack(labels)
        farthest = np.zeros((len(anchors), points.shape[1] + 1))
        for i in self.incomplete.union(
            run_indices[~(cost > _CANCELLATION_THRESHOLD * sum_squares)]
        ):
            run_mask = run_indices == i
            offsets = points - self.runs[i].anchors[labels[i]]
            costs = np.einsum("ij,ij->i", offsets, offsets)
            membership = (labels[i] == clusters[run_mask, None]) * 1.0
            cost[run_mask], offset_sums[run_mask] = (
                membership @ costs,
                membership @ offsets,
            )
            farthest[run_mask] = np.append(costs.max(), points[costs.argmax()])
        columns = {
            "run": np.take(self.numbers, run_indices),
            "cluster": clusters.astype(np.int64),
            "n": n,
            "moved": n_reassigned[run_indices] * (clusters == labels[run_indices, 0]),
            "cost": cost,
            "pull": to_list_array(offset_sums),
            "remotest": to_list_array(farthest),
        }
        return pa.record_batch(columns)


def sample_coreset(
    points: DataFrame,
    group_col: str,
    id_cols: Sequence[str],
    width: int,
    size: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample about `size` points per group, with an inverse-probability `weight`; small groups are kept in full.

    The sampling probability is half uniform and half proportional to the squared distance from the mean, so that
    small, distant clusters are not missed (the lightweight coreset of Bachem, Lucic and Krause, 2018).
    """
    group_stats = points.groupBy(group_col).agg(
        F.count("*").alias("n"),
        aggregate_elementwise("avg", "features", width).alias("mean"),
        array_sum(aggregate_elementwise("var_pop", "features", width)).alias(
            "variance"
        ),
    )
    relative_distance_sq = safe_ratio(
        squared_distance("features", "mean"), "variance", default=1
    )
    probability = when(col("n") <= size, 1.0).otherwise(
        size * (1 + relative_distance_sq) / (2 * col("n"))
    )
    return (
        join_group_summary(points, materialize(group_stats), [group_col])
        .withColumns(
            {
                "draw": uniform(group_col, *id_cols, purpose="coreset", seed=seed),
                "chance": probability,
            }
        )
        .filter(col("draw") < col("chance"))
        .withColumn("weight", 1 / least("chance", lit(1.0)))
    )


def _fit_local_kmeans(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    tolerance: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Compute initial centroids by running weighted k-means++ and Lloyd iterations on an in-memory sample."""
    seeds, min_distances = [], np.ones(len(points))
    while len(seeds) < k and min_distances.any():
        seeds.append(
            points[
                rng.choice(
                    len(points), p=weights * min_distances / (weights @ min_distances)
                )
            ]
        )
        distances = ((points - seeds[-1]) ** 2).sum(axis=1)
        min_distances = (
            np.minimum(min_distances, distances) if len(seeds) > 1 else distances
        )
    centroids, labels = np.array(seeds), -1
    for _ in range(_MAX_SAMPLE_ITERATIONS):
        previous_labels = labels
        labels = find_nearest_centroid(points, centroids)
        if np.mean(labels != previous_labels) <= tolerance:
            break
        membership = (labels == np.arange(len(centroids))[:, None]) * weights
        membership = membership[membership.any(axis=1)]
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)
    return centroids[np.lexsort(centroids.T[::-1])]


def _initialize_restarts(
    sample: DataFrame,
    k_values: Sequence[int],
    restarts: int,
    tolerance: float,
    seed: int,
) -> list[_RestartState]:
    """Initialize the restarts for every dataset and k, deduplicating those with identical initial centroids."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                weighted_points, k = (
                    to_matrix(batch["sample"][i].values),
                    batch["k"][i].as_py(),
                )
                points, weights = (
                    weighted_points[:, 1:].copy(),
                    weighted_points[:, 0].copy(),
                )
                rng, key_batch = np.random.default_rng([seed, k]), batch.slice(
                    i, 1
                ).select(["dataset", "k"])
                candidates = [
                    _fit_local_kmeans(points, weights, k, tolerance, rng)
                    for _ in range(restarts if k > 1 else 1)
                ]
                for centroids in {
                    centroids.tobytes(): centroids for centroids in candidates
                }.values():
                    yield key_batch.append_column(
                        "centres", pa.array([centroids.tolist()])
                    )

    weighted_features = array_prepend("features", col("weight"))
    tasks_df = sample.groupBy("dataset").agg(
        collect_list_ordered(weighted_features, "draw").alias("sample")
    )
    tasks_df = repartition_across_cores(
        tasks_df.withColumn("k", explode(lit(list(k_values))))
    )
    rows = tasks_df.mapInArrow(
        fit_partition, "dataset int, k int, centres array<array<double>>"
    ).collect()
    return [
        _RestartState(dataset, k, np.array(centroids))
        for dataset, k, centroids in sorted(rows)
    ]


def _read_materialized_points(
    points: DataFrame, datasets: Sequence[int]
) -> tuple[DataFrame, Callable]:
    df = points.filter(
        array_contains(double_array_literal(datasets), col("dataset"))
    ).select("dataset", "features")
    return df, partial(matrices_by, key="dataset", vector="features")


def _run_lloyd_iteration(
    reader: PointReader, width: int, runs: Mapping[int, _RestartState]
) -> dict[int, _IterationResult]:
    """Assign all rows to each run's centroids, update the cluster means, and count the reassigned rows."""
    df, iter_matrices = reader(sorted({run.dataset for run in runs.values()}))
    broadcast_runs = df.sparkSession.sparkContext.broadcast(runs)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        @cache
        def get_restart_batch(dataset: int) -> _RestartBatch:
            return _RestartBatch(
                {
                    run_id: run
                    for run_id, run in broadcast_runs.value.items()
                    if run.dataset == dataset
                }
            )

        for dataset, features in iter_matrices(batches):
            yield get_restart_batch(dataset).cluster_sums(features)

    partial_sums = df.mapInArrow(compute_partial_sums, _CLUSTER_STATS_SCHEMA)
    cluster_stats = (
        partial_sums.filter(col("n") > 0)
        .groupBy("run", "cluster")
        .agg(
            *[F.sum(name).cast("bigint").alias(name) for name in ("n", "moved")],
            F.sum("cost").alias("cost"),
            aggregate_elementwise("sum", "pull", width).alias("pull"),
            F.max("remotest").alias("remotest"),
        )
    )
    results = {}
    for run_id, run_rows in groupby(
        sorted(cluster_stats.collect()), lambda row: row.run
    ):
        _, cluster_ids, sizes, n_reassigned, cost, offset_sums, farthest = map(
            np.array, zip(*run_rows)
        )
        anchors = runs[run_id].anchors[cluster_ids]
        shift = offset_sums / sizes[:, None]
        within_ss = np.maximum(cost - sizes * (shift**2).sum(axis=1), 0)
        distance_sq, *point = farthest[farthest[:, 0].argmax()]
        outlier = (
            point
            if distance_sq**0.5 > _ROUNDING_TOLERANCE * np.linalg.norm(point)
            else None
        )
        results[run_id] = _IterationResult(
            ClusteringModel(anchors, anchors + shift, sizes, within_ss),
            n_reassigned.sum(),
            outlier,
        )
    broadcast_runs.destroy()
    return results


def fit_kmeans_per_dataset(
    points: DataFrame,
    id_cols: Sequence[str],
    width: int,
    k_values: Sequence[int],
    restarts: int = 10,
    sample_size: int = 4_000,
    tolerance: float = 0.005,
    max_passes: int = 100,
    seed: int = DEFAULT_SEED,
    reader: PointReader | None = None,
) -> dict[tuple[int, int], ClusteringModel]:
    """Fit one model per `dataset` and k on materialized points.

    A restart has converged when the fraction of rows that would change cluster is at most `tolerance`. The restart
    with the lowest sum of squares over all rows is kept. A model has fewer than k clusters only if there are too few
    distinct points. `reader` can provide a cheaper way to read exactly the same points on each pass.
    """
    sample = sample_coreset(points, "dataset", id_cols, width, sample_size, seed)
    # Iterations on the sample are cheap, so use a tighter tolerance than for the full data.
    initial_runs = _initialize_restarts(sample, k_values, restarts, tolerance / 5, seed)
    active_runs = dict(enumerate(initial_runs))
    models = {}
    best_models = {}
    for _ in range(max_passes):
        if not active_runs:
            break
        results = _run_lloyd_iteration(
            reader or partial(_read_materialized_points, points), width, active_runs
        )
        active_runs = {}
        for run_id, result in results.items():
            # Converged: few rows were reassigned under the new centroids, so keep the previous iteration's model.
            if result.moved <= tolerance * result.model.sizes.sum():
                continue
            models[run_id] = model = result.model
            if (
                len(model.centres) < initial_runs[run_id].k
                and result.outlier is not None
            ):
                active_runs[run_id] = initial_runs[run_id]._replace(
                    anchors=np.vstack([model.centres, result.outlier])
                )
            elif (
                np.abs(model.centres - model.anchors).max()
                > _ROUNDING_TOLERANCE * np.abs(model.centres).max()
            ):
                active_runs[run_id] = initial_runs[run_id]._replace(
                    anchors=model.centres, earlier=model.anchors
                )
    # Compare costs to seven significant digits, so that summation order across tasks does not affect the result.
    for run_id in sorted(
        models, key=lambda run_id: (float(f"{models[run_id].within.sum():.7g}"), run_id)
    ):
        best_models.setdefault(
            initial_runs[run_id][:2],
            models[run_id]._replace(converged=run_id not in active_runs),
        )
    return best_models


def fit_kmeans(
    points: DataFrame,
    id_cols: Sequence[str],
    width: int,
    k_values: Sequence[int],
    **options: float,
) -> dict[int, ClusteringModel]:
    """Fit one model per k on a single dataset of materialized points. Empty input returns no models.

    `options` are passed to `fit_kmeans_per_dataset`.
    """
    with cached(
        points.select(*id_cols, "features", lit(0).alias("dataset"))
    ) as cached_points:
        models = fit_kmeans_per_dataset(
            cached_points, id_cols, width, k_values, **options
        )
    return {k: model for (_, k), model in sorted(models.items())}


def assign_clusters(points: DataFrame, model: ClusteringModel | None) -> DataFrame:
    """Add each point's `cluster` and `distance_sq`, its squared distance to that cluster's centroid."""

    def assign_batch(features: np.ndarray) -> np.ndarray:
        labels = find_nearest_centroid(features, model.anchors)
        return np.column_stack(
            [labels, ((features - model.centres[labels]) ** 2).sum(axis=1)]
        )

    assigned_df = points.withColumn(
        "_place", apply_matrix_udf(assign_batch, "array<double>", "features")
    )
    assignment = col("_place")
    return assigned_df.withColumns(
        {"cluster": assignment[0].cast("int"), "distance_sq": assignment[1]}
    ).drop("_place")


def centroids_to_df(spark: SparkSession, model: ClusteringModel | None) -> DataFrame:
    """Return one row per `cluster` with its `cluster_size`, `centre`, `within_ss` and the model's `converged` flag."""
    rows = (
        zip(
            count(),
            model.sizes,
            model.centres.tolist(),
            model.within,
            repeat(model.converged),
        )
        if model
        else []
    )
    schema = "cluster int, cluster_size bigint, centre array<double>, within_ss double, converged boolean"
    return create_local_df(spark, rows, schema)


def compute_elbow_curve(
    spark: SparkSession, models: Mapping[int, ClusteringModel]
) -> DataFrame:
    """Return the total, within- and between-cluster sums of squares per k. Skips models with fewer than k clusters."""
    rows = []
    if models:
        min_k_model = models[min(models)]
        n_rows = min_k_model.sizes.sum()
        total_ss = min_k_model.within.sum() + min_k_model.between
        within_ss_by_k = {
            k: model.within.sum()
            for k, model in models.items()
            if len(model.centres) == k
        }
        rows = [
            (k, n_rows, total_ss, within_ss, total_ss - within_ss)
            for k, within_ss in within_ss_by_k.items()
        ]
    return create_local_df(
        spark,
        rows,
        "k int, n_rows bigint, total_ss double, within_ss double, between_ss double",
    )


def seed_centroids(
    points: DataFrame, id_col: str, k: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run k-means++ on all rows, returning each seed's `seed_no`, row ID, `distance_sq` and `cost_after` adding it.

    Each seed takes one pass of weighted sampling: every row draws an exponential key with its weight as the rate,
    and taking the smallest key selects a row with probability proportional to its weight.
    """
    seed_rows, costs = [], []
    while len(costs) <= k:
        distances = [
            squared_distance("features", double_array_literal(row.features))
            for row in seed_rows
        ]
        weighted_df = points.withColumn(
            "weight", array_min(array(*distances)) if seed_rows else lit(1.0)
        )
        sample_key = try_divide(
            -log1p(-uniform(id_col, purpose=f"seed {len(seed_rows)}", seed=seed)),
            "weight",
        )
        cost, sampled_row = weighted_df.agg(
            F.sum("weight"), min_by(struct(id_col, "features", "weight"), sample_key)
        ).first()
        costs.append(cost)
        if sampled_row is None:
            break
        seed_rows.append(sampled_row)
    rows = [
        (seed_no, row[id_col], row.weight if seed_no > 1 else None, cost)
        for seed_no, row, cost in zip(count(1), seed_rows, costs[1:])
    ]
    schema = f"seed_no int, {points.select(id_col).schema.toDDL()}, distance_sq double, cost_after double"
    return create_local_df(points.sparkSession, rows, schema)
