"""Outlier detection rules. Each adds a column and computes its bounds from the unfiltered input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, size, stddev_pop, when, zip_with

from tallyloom.functions.arrays import double_array_literal
from tallyloom.functions.numbers import finite_or_null
from tallyloom.operators.joins import join_group_summary, join_lookup
from tallyloom.operators.quantiles import QUARTILES, group_quantiles
from tallyloom.operators.statistics.matrices import column_statistics
from tallyloom.operators.statistics.summaries import FENCE_TOLERANCE, iqr_fences
from tallyloom.runtime import materialize


def flag_within_iqr_fences(
    df: DataFrame, value_col: str, output_col: str, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Flag values that lie strictly inside the IQR fences. The flag is false for non-finite values."""
    lower, upper = iqr_fences(iqr_multiplier)
    in_bounds = (col(value_col) > lower + FENCE_TOLERANCE) & (
        col(value_col) < upper - FENCE_TOLERANCE
    )
    with_quartiles = join_group_summary(
        df, group_quantiles(df, [], value_col, QUARTILES)
    )
    return with_quartiles.withColumn(output_col, in_bounds.eqNullSafe(True)).drop(
        *QUARTILES
    )


def count_sigma_outliers(
    df: DataFrame, columns: Sequence[str], output_col: str, sigmas: float = 3
) -> DataFrame:
    """Count each row's finite values more than `sigmas` population standard deviations from their column's mean."""
    max_deviation = when(F.min("value") < F.max("value"), sigmas * stddev_pop("value"))
    bounds = column_statistics(
        df, columns, mean=avg("value"), limit=max_deviation
    ).dropna()
    deviations = zip_with(
        array(*bounds.index),
        double_array_literal(bounds["mean"]),
        lambda value, mean: F.abs(value - mean),
    )
    outlier_flags = zip_with(
        deviations,
        double_array_literal(bounds["limit"]),
        lambda deviation, limit: finite_or_null(deviation) > limit,
    )
    return df.withColumn(output_col, size(F.filter(outlier_flags, lambda flag: flag)))


def flag_within_trim_bounds(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    quantile: float = 0.995,
    margin: float = 1e-6,
) -> DataFrame:
    """Flag values that are positive and below their group's upper quantile. The flag is false for null group keys."""
    cutoffs = materialize(group_quantiles(df, keys, value_col, {"_cut": quantile}))
    in_bounds = (col(value_col) > 0) & (col(value_col) < col("_cut") - margin)
    return (
        join_lookup(df, cutoffs, keys)
        .withColumn(output_col, in_bounds.eqNullSafe(True))
        .drop("_cut")
    )
