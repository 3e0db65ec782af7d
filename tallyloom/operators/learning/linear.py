"""PCA, truncated SVD and recursive feature elimination, each computed in a single pass over the data."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, col

from tallyloom.functions import ColumnOrName
from tallyloom.functions.batches import apply_matrix_udf
from tallyloom.operators.statistics.matrices import qr_r_factor
from tallyloom.runtime import create_local_df


@dataclass(frozen=True)
class Projection:
    """A projection onto orthonormal `axes` (one per row) through `origin`. `shares` are explained variance ratios."""

    origin: np.ndarray
    axes: np.ndarray
    shares: np.ndarray

    def scores(self, vector: ColumnOrName) -> Column:
        """Project a vector column onto the axes."""
        return apply_matrix_udf(
            lambda rows: (rows - self.origin) @ self.axes.T, "array<double>", vector
        )


def _compute_principal_axes(r_factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the right singular vectors and each one's fraction of the total sum of squares.

    Signs are normalized so that each vector's largest-magnitude entry is positive.
    """
    _, singular_values, axes = np.linalg.svd(r_factor, full_matrices=False)
    signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])
    return axes * signs[:, None], singular_values**2 / ((singular_values**2).sum() or 1)


def pca_reduce(
    df: DataFrame,
    vector: ColumnOrName,
    width: int,
    explained_variance: float = 0.95,
    k: int | None = None,
) -> Projection:
    """Fit PCA and return the first `k` principal components.

    Without `k`, return the fewest components that reach `explained_variance`, or none if the data is constant.
    """
    r_factor = qr_r_factor(df, vector, width)
    axes, variance_ratios = _compute_principal_axes(r_factor[1:, 1:])
    if k is None:
        has_variance = np.linalg.norm(r_factor[1:, 1:]) > 1e-13 * np.linalg.norm(
            r_factor
        )
        k = (
            int(np.searchsorted(variance_ratios.cumsum(), explained_variance)) + 1
            if has_variance
            else 0
        )
    return Projection(
        r_factor[0, 1:] / (r_factor[0, 0] or 1), axes[:k], variance_ratios[:k]
    )


def truncated_svd(
    df: DataFrame, vector: ColumnOrName, width: int, k: int
) -> Projection:
    """Return the projection onto the top `k` right singular vectors of the uncentred data."""
    axes, variance_ratios = _compute_principal_axes(
        qr_r_factor(df, vector, width)[:, 1:]
    )
    return Projection(np.zeros(width), axes[:k], variance_ratios[:k])


def select_rfe(
    df: DataFrame,
    vector: ColumnOrName,
    feature_names: Sequence[str],
    label_col: str,
    keep: int,
    step: int,
) -> DataFrame:
    """Select `keep` features by refitting least squares and dropping the `step` smallest absolute coefficients.

    Returns each `measure` with the `last_round` it was included in, its `coefficient` in that round, and `selected`.
    """
    centred_r = qr_r_factor(
        df, array_append(vector, col(label_col)), len(feature_names) + 1
    )[1:, 1:]
    remaining, rows, round_no = list(range(len(feature_names))), [], 0
    while remaining:
        round_no += 1
        solution = np.linalg.lstsq(
            centred_r[:, remaining], centred_r[:, -1], rcond=1e-12
        )[0]
        coefficients = dict(zip(remaining, solution))
        is_final = len(remaining) <= keep
        ranked = sorted(remaining, key=lambda i: (round(abs(coefficients[i]), 13), -i))
        to_remove = ranked if is_final else ranked[: min(step, len(remaining) - keep)]
        rows += [
            (feature_names[i], round_no, coefficients[i], is_final) for i in to_remove
        ]
        remaining = [i for i in remaining if i not in to_remove]
    return create_local_df(
        df.sparkSession,
        rows,
        "measure string, last_round int, coefficient double, selected boolean",
    )
