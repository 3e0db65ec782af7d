"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, explode, lit, sequence, when

from tallyloom.functions.arrays import collect_list_ordered
from tallyloom.functions.batches import per_row, to_matrix
from tallyloom.functions.draws import DEFAULT_SEED, random_int, random_key, uniform
from tallyloom.operators.ranking import with_row_number, top_k
from tallyloom.runtime import (
    repartition_across_cores,
    materialize,
    repartition_if_few_files,
)

_TREE_SCHEMA = (
    "struct<feature array<int>, threshold array<double>, path_length array<double>>"
)


def isolation_forest(
    df: DataFrame,
    id_col: str,
    columns: Sequence[str],
    n_trees: int = 100,
    sample_size: int = 256,
    outlier_percent: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each row's anomaly `score`, with a `label` of -1 for the top `outlier_percent` percent and 1 for the rest.

    As in the original algorithm, each tree is fitted on its own small sample; every row is then scored by all trees.
    The model size depends only on the parameters, not on the row count. The feature columns must be finite.
    """
    points = df.select(id_col, array(*columns).cast("array<double>").alias("features"))
    n_rows = points.count()
    sample_size = min(sample_size, n_rows)
    forest = df.sparkSession.sparkContext.broadcast(
        _fit_forest(points, id_col, n_rows, n_trees, sample_size, seed)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = to_matrix(batch["features"])
            mean_path_length = sum(
                _path_lengths(tree, values) for tree in forest.value
            ) / len(forest.value)
            scores = 2 ** (
                -mean_path_length / (_expected_path_length(sample_size) or 1)
            )
            yield batch.select([id_col]).append_column("score", pa.array(scores))

    schema = df.select(id_col, lit(0.0).alias("score")).schema
    scored = materialize(
        repartition_if_few_files(points).mapInArrow(score_batches, schema)
    )
    ranked = with_row_number(scored, [desc("score"), id_col], "position")
    label = when(col("position") <= n_rows * outlier_percent // 100, -1).otherwise(1)
    return ranked.select(id_col, "score", label.alias("label"))


def _fit_forest(
    points: DataFrame,
    id_col: str,
    n_rows: int,
    n_trees: int,
    sample_size: int,
    seed: int,
) -> list[tuple[np.ndarray, ...]]:
    if not n_rows:
        return []
    # Pre-sample about twice the rows each tree needs, so that only a bounded number of rows is shuffled.
    trees_per_row = 2 * sample_size * n_trees / n_rows
    first_tree = random_int(n_trees, id_col, purpose="first tree", seed=seed)
    candidates = points.filter(
        uniform(id_col, purpose="offer", seed=seed) < trees_per_row
    )
    candidates = candidates.withColumn(
        "tree",
        explode(
            sequence(
                first_tree, first_tree + min(math.ceil(trees_per_row), n_trees) - 1
            )
        ),
    )
    candidates = candidates.withColumn("tree", col("tree") % n_trees)
    sampled_rows = top_k(
        candidates,
        [random_key(id_col, "tree", purpose="sample", seed=seed)],
        sample_size,
        ["tree"],
    )
    samples = repartition_across_cores(
        sampled_rows.groupBy("tree").agg(
            collect_list_ordered("features", "rank_no").alias("sample")
        )
    )

    def fit_seeded_tree(tree_id: int, sample: list) -> dict:
        return _fit_tree(np.array(sample), np.random.default_rng([seed, tree_id]))

    fitted_trees = samples.select(
        "tree", per_row(fit_seeded_tree, _TREE_SCHEMA, "tree", "sample")
    ).collect()
    return [tuple(map(np.array, tree)) for _, tree in sorted(fitted_trees)]


def _expected_path_length(n: int) -> float:
    """Return the average path length needed to isolate one of `n` rows."""
    return (
        2 * (math.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
        if n > 2
        else float(n == 2)
    )


def _fit_tree(sample: np.ndarray, rng: np.random.Generator) -> dict:
    """Fit a complete binary tree in heap order. A node that cannot be split routes all rows to its left child."""
    level, features, thresholds = [(sample, 0)], [], []
    for _ in range(max(1, math.ceil(math.log2(len(sample))))):
        children = []
        for rows, n_splits in level:
            splittable_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
            feature, threshold = 0, math.inf
            if splittable_features.size:
                feature, n_splits = (
                    int(splittable_features[rng.integers(splittable_features.size)]),
                    n_splits + 1,
                )
                threshold = rng.uniform(rows[:, feature].min(), rows[:, feature].max())
            right_mask = rows[:, feature] > threshold
            children += [(rows[~right_mask], n_splits), (rows[right_mask], n_splits)]
            features.append(feature)
            thresholds.append(threshold)
        level = children
    path_lengths = [
        n_splits + _expected_path_length(len(rows)) for rows, n_splits in level
    ]
    return {"feature": features, "threshold": thresholds, "path_length": path_lengths}


def _path_lengths(tree: tuple[np.ndarray, ...], values: np.ndarray) -> np.ndarray:
    feature, threshold, path_length = tree
    row_indices = np.arange(len(values))
    node = np.zeros(len(values), dtype=np.intp)
    for _ in range(len(feature).bit_length()):
        node = 2 * node + 1 + (values[row_indices, feature[node]] > threshold[node])
    return path_length[node - len(feature)]
