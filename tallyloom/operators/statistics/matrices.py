"""Multi-column numeric summaries whose size depends on the number of columns, not the number of rows."""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    get,
    lit,
    percentile_approx,
    spark_partition_id,
    sqrt,
    when,
)

from tallyloom.functions import ColumnOrName, as_column
from tallyloom.functions.batches import matrices_by, to_matrix
from tallyloom.functions.numbers import safe_ratio
from tallyloom.operators.columns import melt_measures, append_null_row
from tallyloom.runtime import compute_num_partitions


def column_statistics(
    df: DataFrame, columns: Sequence[str], **aggregates: Column
) -> pd.DataFrame:
    """Aggregate each column's finite values (referenced as `value`) into a pandas DataFrame with a row per column."""
    long_df = melt_measures(df, [], columns)
    rows = (
        long_df.groupBy("measure")
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .collect()
    )
    stats = pd.DataFrame(rows, columns=["measure", *aggregates])
    return stats.set_index("measure").reindex(columns).astype(float)


def qr_r_factor(df: DataFrame, vector: ColumnOrName, n_features: int) -> np.ndarray:
    """Compute the R factor of the QR decomposition of the matrix whose rows are an intercept of 1 and `vector`.

    R is enough to derive least-squares solutions and singular vectors of the whole table, without the precision
    loss of a Gram matrix. Its first row is proportional to the means, and the rest is the factor of the centred
    data. Factors are merged by stacking them and decomposing again, which allows a tree reduction across tasks.
    """

    def merge_factor(factor: np.ndarray, entries: pa.Array) -> np.ndarray:
        return np.linalg.qr(
            np.vstack([factor, to_matrix(entries).reshape(-1, n_features + 1)]),
            mode="r",
        )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = reduce(
            merge_factor, (batch["entries"] for batch in batches), zero_factor
        )
        # Emit the factor as a single row, so that output from different task attempts is never mixed.
        yield pa.record_batch({"entries": [factor.ravel()]})

    zero_factor = np.zeros((n_features + 1, n_features + 1))
    schema = "entries array<double>"
    design_rows = df.select(
        array_prepend(as_column(vector).cast("array<double>"), 1.0).alias("entries")
    )
    factors = design_rows.mapInArrow(reduce_partition, schema).withColumn(
        "task", spark_partition_id()
    )
    n_reducers = math.isqrt(compute_num_partitions(df.sparkSession))
    merged = (
        factors.repartition(n_reducers, "task")
        .mapInArrow(reduce_partition, schema)
        .toArrow()
    )
    return (
        merge_factor(zero_factor, merged["entries"]) if merged.num_rows else zero_factor
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], group_col: str | None = None
) -> DataFrame:
    """Compute the Pearson `correlation` of each pair of columns over the `n` rows where both are finite.

    Each batch is reduced to partial sums by a few matrix products, which is far cheaper than an aggregate per pair.
    Values are first shifted by their column's median to avoid catastrophic cancellation. `group_col` names
    an optional non-null integer column, such as a cluster ID.
    """
    columns = sorted(columns)
    medians = column_statistics(
        df, columns, median=percentile_approx("value", 0.5, 100)
    )["median"].to_numpy()
    a, b = np.triu_indices(len(columns), 1)

    def compute_pair_sums(values: np.ndarray) -> dict[str, np.ndarray]:
        is_finite = np.isfinite(values)
        x = np.where(is_finite, values - medians, 0.0)
        mask = is_finite.astype(float)
        # Entry [i, j] aggregates column j over the rows where column i is also finite.
        pairwise_stats = {
            "sum": mask.T @ x,
            "squares": mask.T @ x**2,
            "low": np.stack(
                [
                    values.min(0, initial=np.inf, where=is_finite & row_mask[:, None])
                    for row_mask in is_finite.T
                ]
            ),
            "high": np.stack(
                [
                    values.max(0, initial=-np.inf, where=is_finite & row_mask[:, None])
                    for row_mask in is_finite.T
                ]
            ),
        }
        sums = {"a": a, "b": b, "n": (mask.T @ mask)[a, b], "products": (x.T @ x)[a, b]}
        for name, matrix in pairwise_stats.items():
            sums |= {f"{name}_a": matrix[b, a], f"{name}_b": matrix[a, b]}
        return {name: column.astype(float) for name, column in sums.items()}

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group_id, values in matrices_by(batches, "group", "values"):
            yield pa.record_batch(
                {"group": np.full(len(a), group_id), **compute_pair_sums(values)}
            )

    vectors = (df if group_col else append_null_row(df)).select(
        (col(group_col) if group_col else lit(0)).cast("bigint").alias("group"),
        array(*columns).cast("array<double>").alias("values"),
    )
    schema = ", ".join(
        [
            "group bigint",
            *[
                f"{name} double"
                for name in compute_pair_sums(np.empty((0, len(columns))))
            ],
        ]
    )

    def centred_sum(products_col: str, left_suffix: str, right_suffix: str) -> Column:
        return F.sum(products_col) - safe_ratio(
            F.sum(f"sum_{left_suffix}") * F.sum(f"sum_{right_suffix}"), F.sum("n")
        )

    has_variance = (F.min("low_a") < F.max("high_a")) & (
        F.min("low_b") < F.max("high_b")
    )
    denominator = sqrt(centred_sum("squares_a", "a", "a")) * sqrt(
        centred_sum("squares_b", "b", "b")
    )
    keys = [col("group").alias(group_col)] if group_col else []
    pair_names = [
        get(lit(columns), col(side).cast("int")).alias(f"column_{side}")
        for side in "ab"
    ]
    return (
        vectors.mapInArrow(reduce_batches, schema)
        .groupBy(*keys, *pair_names)
        .agg(
            F.sum("n").cast("bigint").alias("n"),
            when(
                has_variance, safe_ratio(centred_sum("products", "a", "b"), denominator)
            ).alias("correlation"),
        )
    )
